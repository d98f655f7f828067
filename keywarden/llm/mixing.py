"""Mix sources to target weights by pivotal rounding of each document's expected copy count.

A source's target determines how often each of its documents should appear, e.g. 1.4 times. Every
document gets the integer part. Rounding each fraction independently would miss the target by a
random amount. Instead, pivotal sampling pairs up fractions and randomly transfers words between
them until one is 0 or 1 (Deville and Tillé, 1998). This preserves both each document's inclusion
probability and the source's total.

Pairing runs as a tree reduction: each node takes a bounded number of fractions and passes at most
one to its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from keywarden.functions.columns import total, union_all
from keywarden.llm.corpus import (
    materialize_result,
    deduplicate_by_key,
    pack_rows,
    row_key,
    unpack_rows,
    words,
)
from keywarden.operators.ordered import with_running_sums
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage

FAN_IN = 256

# Fixed-point scale: fractions are stored as integers to avoid rounding errors.
_UNITS_PER_WORD = 1 << 20

Weights = DataFrame | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is a table ``(source, weight)``, or a sequence assigned round-robin to the sources
    in code point order. The budget, ``budget_share`` of all words, is split by weight. Each target
    is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.

    The result is ``(key, doc_id, source, size, source_size, target, copies, taken)``, with sizes in
    words. Each source's total differs from its target by less than one of its documents. The same
    rows and ``seed`` give the same mix, regardless of partitioning.

    Texts are never truncated. Null is treated as a source and sorts last. Sources without a
    positive weight are not sampled, nor are null or wordless texts, whose size is 0. Rows are
    deduplicated on ``doc_id``, source and text; otherwise ``doc_id`` may be null or non-unique.
    Other columns are ignored, and empty input gives an empty result.
    """

    def build_plan() -> DataFrame:
        size = F.size(words()).cast("bigint")
        sizes = stage(
            docs.select(row_key("source").alias("key"), size.alias("size")).distinct()
        )
        doc_sizes = sizes.rows.withColumn("source", col("key.source"))
        sources = stage(
            doc_sizes.groupBy("source").agg(
                total("size").alias("source_size"), count("*").alias("n")
            ),
            words=total("source_size"),
            largest=F.max("n"),
        )
        budget = budget_share * sources.measures["words"]
        targets = _with_targets(
            _with_weights(sources.rows, weights), budget, max_repeats
        )
        docs_with_targets = skew_join(
            doc_sizes, targets, ["source"], "inner", null_safe=True
        )
        return _round_copies(
            docs_with_targets, sources.measures["largest"] or 0, seed
        ).select(
            "key",
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (col("size") * col("copies")).alias("taken"),
        )

    return materialize_result(docs.sparkSession, build_plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned by :func:`plan_mix`, adding a 1-based ``copy_no``.

    An existing ``copy_no`` column is replaced.
    """
    copy_counts = plan.filter(col("copies") > 0).select("key", "copies")
    rows = deduplicate_by_key(pack_rows(docs, row_key("source"))).join(
        copy_counts, "key"
    )
    repeated = rows.select("row", explode(sequence(lit(1), "copies")).alias("copy_no"))
    return unpack_rows(repeated, copy_no=col("copy_no"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        lookup = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weighted = skew_join(sources, lookup, ["source"], null_safe=True)
        weight = col("weight")
    else:
        sortable = sources.withColumns(
            {"one": lit(1), "is_null": col("source").isNull()}
        )
        weighted = with_running_sums(sortable, "one", ["is_null", "source"])
        weight = get(lit(list(weights)), (col("sum_before") % len(weights)).cast("int"))
    return weighted.select(*sources.columns, greatest(weight, lit(0.0)).alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by raising words per unit weight until uncapped sources absorb the budget."""
    sources, rate = stage(sources).rows, 0.0
    cap = (col("source_size") * max_repeats).cast("double")
    weight = col("weight")
    while True:
        is_capped = (weight > 0) & (cap <= weight * rate)
        # Sum as decimals so that the result doesn't depend on task completion order.
        capped_size, uncapped_weight = sources.agg(
            total("source_size", is_capped),
            total(weight.cast("decimal(38, 18)"), ~is_capped),
        ).first()
        next_rate = (
            (budget - capped_size * max_repeats) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(cap, weight * rate)).drop(
                "weight"
            )
        rate = next_rate


def _round_copies(docs: DataFrame, max_docs_per_source: int, seed: int) -> DataFrame:
    """Add ``copies``, the expected copy count randomly rounded up or down."""

    def draw_uniform(level: int) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), lit(level), "key"), 11) / 2.0**53

    expected = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    capacity = col("size") * _UNITS_PER_WORD
    sort_key = xxhash64(lit(seed), "key")
    rows = docs.withColumns(
        {
            "copies": floor(expected).cast("int"),
            "mass": F.round((expected - floor(expected)) * capacity).cast("bigint"),
            "room": capacity,
            "turn": sort_key,
            "node": pmod(sort_key, ceil(col("n") / FAN_IN)),
        }
    )
    is_fractional = (col("mass") > 0) & (col("mass") < col("room"))
    resolved, level = [rows.filter(~is_fractional)], 0
    while FAN_IN**level < max_docs_per_source:
        pending = rows.filter(is_fractional).withColumn("coin", draw_uniform(level))
        sampled = stage(
            pending.groupBy("source", "node").applyInArrow(
                _pivotal_sample_node, pending.schema
            )
        ).rows
        resolved.append(sampled.filter(~is_fractional))
        rows, level = sampled.withColumn("node", floor(col("node") / FAN_IN)), level + 1
    # Only the last remaining fraction of each source is rounded independently.
    rounds_up = draw_uniform(level) * col("room") < col("mass")
    copies = col("copies") + rounds_up.cast("int")
    return union_all([*resolved, rows.filter(is_fractional)]).withColumn(
        "copies", copies
    )


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("turn")
    masses = pivotal_sample(
        *(node[name].to_pylist() for name in ("mass", "room", "coin"))
    )
    return node.set_column(
        node.schema.get_field_index("mass"), node.field("mass"), [masses]
    )


def pivotal_sample(
    masses: Sequence[int], capacities: Sequence[int], draws: Sequence[float]
) -> list[int]:
    """Transfer mass until at most one item is fractional, preserving each item's expected mass."""
    masses, pivot = list(masses), 0
    for i in range(1, len(masses)):
        gain = min(capacities[pivot] - masses[pivot], masses[i])
        loss = min(masses[pivot], capacities[i] - masses[i])
        delta = gain if draws[i] * (gain + loss) < loss else -loss
        masses[pivot] += delta
        masses[i] -= delta
        if masses[pivot] in (0, capacities[pivot]):
            pivot = i
    return masses
