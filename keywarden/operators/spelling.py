"""Fuzzy matching of misspelled string foreign keys to parent keys."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    lit,
    right,
    sequence,
    sha2,
    struct,
    substr,
    when,
    xxhash64,
)

from keywarden.functions.text import normalize_code
from keywarden.operators.referential import Reference
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage

_DIGEST_LENGTH = 64


def missing_values(child: DataFrame, reference: Reference) -> DataFrame:
    """Return each non-null child ``value`` missing from the parent, with its ``child_rows``."""
    non_null = reference.child_keys(child).filter(col("value").isNotNull())
    return non_null.join(reference.parent_keys, "value", "anti")


def normalized_key_matches(child: DataFrame, reference: Reference) -> DataFrame:
    """Match each missing ``value`` to parent keys, ignoring case, padding and separators.

    ``outcome`` is 'repaired' if exactly one parent row matches, with its key in ``new_value``;
    otherwise it is 'ambiguous' or 'unmatched'.
    """
    normalized = normalize_code(col("value")).alias("_cleaned")
    candidates = reference.parent_keys.groupBy(normalized).agg(
        F.sum("parent_rows").alias("_candidates"), F.min("value").alias("_spelling")
    )
    matches = col("_candidates")
    outcome = (
        when(matches == 1, "repaired")
        .when(matches > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return (
        missing_values(child, reference)
        .select("value", normalized)
        .join(candidates, "_cleaned", "left")
        .select(
            "value",
            when(matches == 1, col("_spelling")).alias("new_value"),
            outcome.alias("outcome"),
        )
    )


def _hash_long_text(text: Column) -> Column:
    """Hash long strings with SHA-256. Unhashed strings are too short to collide with a digest."""
    return when(F.length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _deletion_variants(values: DataFrame, max_pos: Column) -> DataFrame:
    """Generate the single-character deletion variants of each ``value``.

    ``place`` is the deleted position, or 0 for the unchanged value. Deleting any character in a run
    of identical characters gives the same variant, so ``leads_run`` flags the first of each run.
    """
    value, pos = col("value"), col("place")
    variant = concat(left(value, pos - 1), substr(value, pos + 1))
    is_repeat = substr(value, pos, lit(1)) == substr(value, pos - 1, lit(1))
    return (
        values.withColumn("id", _hash_long_text(value))
        .withColumn("place", explode(sequence(lit(0), max_pos)))
        .select(
            "id",
            pos,
            _hash_long_text(variant).alias("variant"),
            ((pos <= 1) | ~is_repeat).alias("leads_run"),
        )
    )


def _blocking_hashes(text: Column, length: Column) -> Column:
    """Return three blocking hashes, each omitting one third of a string of the given ``length``."""
    boundaries = [(length * segment / 3).cast("int") for segment in range(4)]
    return array(
        *(
            xxhash64(length, lit(segment), left(text, start), right(text, length - end))
            for segment, (start, end) in enumerate(pairwise(boundaries))
        )
    )


def _prefilter_candidates(
    parents: DataFrame, missing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both sides to values that could be at edit distance 1 from a value on the other side.

    A single edit affects only one third of the parent key. Blocking on the rest takes three hashes
    per parent instead of one variant per character, and produces no false negatives.
    """
    value, length = col("value"), F.length("value")
    parent_hashes = parents.select(
        value, explode(_blocking_hashes(value, length)).alias("hash")
    )
    missing_hashes = missing.select(
        value, explode(sequence(length - 1, length + 1)).alias("length")
    ).select(value, explode(_blocking_hashes(value, col("length"))).alias("hash"))
    probe_hashes = missing_hashes.select("hash").distinct()
    parent_hits = stage(skew_join(parent_hashes, probe_hashes, ["hash"], "semi")).rows
    missing_hits = skew_join(
        missing_hashes, parent_hits.select("hash").distinct(), ["hash"], "semi"
    )
    return parent_hits.select(value).distinct(), missing_hits.select(value).distinct()


def one_edit_suggestions(child: DataFrame, reference: Reference) -> DataFrame:
    """Suggest parent keys at Levenshtein distance 1 from each missing ``value``.

    Returns its ``child_rows``, the number of ``candidates`` and the smallest as ``suggestion``.

    Two distinct strings are one edit apart if and only if deleting the same position from both, or
    one position from the longer, makes them equal. Parents are therefore indexed and counted by
    ``(place, variant)``. Each candidate matches exactly one index entry, so none is missed and key
    pairs are never enumerated, even when thousands of keys differ only at the same position.
    """
    value = col("value")
    pos = col("place")
    is_run_start = col("leads_run")
    missing = stage(missing_values(child, reference)).rows
    parents, missing_candidates = _prefilter_candidates(reference.parent_keys, missing)

    def build_probe(position: Column, variant_col: str, once_per_run: bool) -> Column:
        return struct(
            position.alias("place"),
            col(variant_col).alias("variant"),
            lit(once_per_run).alias("per_run"),
        )

    is_shortened = col("variant") != col("id")
    substitution = when(is_shortened, build_probe(pos, "variant", False))
    insertion = when(is_shortened & is_run_start, build_probe(lit(0), "variant", False))
    deletion = when(pos > 0, build_probe(pos, "id", True))
    probes = _deletion_variants(missing_candidates, F.length(value) + 1).select(
        "id", inline(array_compact(array(substitution, insertion, deletion)))
    )
    probes = stage(probes).rows
    index_key = ["place", "variant"]
    parent_index = (
        _deletion_variants(parents, F.length(value))
        .join(probes.select(*index_key).distinct(), index_key, "semi")
        .join(parents.withColumn("id", _hash_long_text(value)), "id")
        .groupBy(*index_key)
        .agg(
            struct(count("*").alias("keys"), F.min(value).alias("lowest")).alias("all"),
            struct(
                count_if(is_run_start).alias("keys"),
                F.min(when(is_run_start, value)).alias("lowest"),
            ).alias("leading"),
        )
    )
    stats = when(col("per_run"), col("leading")).otherwise(col("all"))
    matches = (
        probes.join(parent_index, index_key)
        .groupBy("id")
        .agg(
            F.sum(stats["keys"]).alias("candidates"),
            F.min(stats["lowest"]).alias("suggestion"),
        )
    )
    suggestions = missing.withColumn("id", _hash_long_text(value)).join(
        matches, "id", "left"
    )
    return suggestions.fillna(0, "candidates").drop("id")
