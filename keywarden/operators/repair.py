"""Row-level validation results and table repairs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from keywarden.functions.columns import (
    any_null,
    any_of,
    column,
    columns,
    concat_matching_names,
    union_all,
)
from keywarden.operators.census import key_frequencies
from keywarden.operators.entity import pk_violation_rows, with_key_count
from keywarden.operators.referential import (
    ParentLookup,
    Reference,
    broken_references,
    with_parent_counts,
)
from keywarden.operators.skew import skew_join
from keywarden.session import run_concurrently
from keywarden.sources.scratch import stage


def with_failure_reasons(
    df: DataFrame,
    key: Sequence[str],
    references: Mapping[str, Reference],
    row_id: str = "row_id",
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the row's failed checks, or '' if none.

    Reasons are 'pk_null', 'pk_duplicate' (except on a key's first row), and 'NAME_orphan' or
    'NAME_ambiguous' for each named reference. Checks run on the key columns only and are joined
    back by row id, so full rows are shuffled at most once, and never on a skewed key.
    """
    violations = [
        pk_violation_rows(df, key, row_id).select(row_id, "is_null_key", "is_surplus")
    ]
    conditions = {"pk_null": col("is_null_key"), "pk_duplicate": col("is_surplus")}
    if references:
        violations.append(broken_references(df, list(references.values()), row_id))
    for name, reference in references.items():
        is_current_fk = col("fk_column") == reference.column
        conditions[f"{name}_orphan"] = is_current_fk & (col("parent_rows") == 0)
        conditions[f"{name}_ambiguous"] = is_current_fk & (col("parent_rows") > 1)
    reasons = concat_matching_names(
        {label: bool_or(cond) for label, cond in conditions.items()}
    )
    flagged = stage(
        union_all(violations).groupBy(column(row_id)).agg(reasons.alias("reasons"))
    ).rows
    annotated = df.join(flagged, row_id, "left").fillna("", "reasons")
    return annotated.select(*columns(df.columns), "reasons")


def with_failed_columns(df: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Add ``failed_columns``: a comma-separated list of invalid foreign keys, or '' if none.

    No row id is required, which suits streaming micro-batches. Invalid values are computed from
    the key columns alone and broadcast if small enough. The remaining foreign keys share a single
    join, so full rows are shuffled at most once.
    """
    lookups = run_concurrently(
        df.sparkSession, partial(ParentLookup, df, wide=True), references
    )
    count_lookups = {f"_parent_rows_{i}": lookup for i, lookup in enumerate(lookups)}
    shuffle_keys = list(
        dict.fromkeys(
            r.column for r, lookup in zip(references, lookups) if lookup.shuffles
        )
    )
    annotated, values = df, df.select(*columns(shuffle_keys)).distinct()
    for name, lookup in count_lookups.items():
        if lookup.shuffles:
            values = lookup.add_count(values, name)
        else:
            annotated = lookup.add_count(annotated, name)
    if shuffle_keys:
        invalid = values.filter(
            any_of(col(name) != 1 for name in values.columns[len(shuffle_keys) :])
        )
        annotated = skew_join(
            annotated, stage(invalid).rows, shuffle_keys, null_safe=True, like=df
        )
    conditions = {
        ref.column: col(name) != 1 for ref, name in zip(references, count_lookups)
    }
    return annotated.select(
        *columns(df.columns), concat_matching_names(conditions).alias("failed_columns")
    )


def rank_duplicates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Add ``copies`` and ``reject_reason``: 'null_key', 'older_copy', or null for the row to keep.

    The latest row per key by ``order_by`` is kept, with ties broken by the highest row id.
    """
    sort_key = struct(*columns([*order_by, row_id]))
    ranked = with_key_count(df, key, _latest=F.max(sort_key)[row_id])
    is_older = column(row_id) != col("_latest")
    reason = when(any_null(key), "null_key").when(is_older, "older_copy")
    return ranked.withColumn("reject_reason", reason).drop("_latest")


def replace_values(df: DataFrame, name: str, replacements: DataFrame) -> DataFrame:
    """Remap a column using a table of (old, new) values. Unmapped values are left unchanged."""
    mapping = replacements.dropna().toDF(name, "_new")
    updated = skew_join(df, mapping, [name]).withColumn(
        name, coalesce("_new", column(name))
    )
    return updated.drop("_new")


def with_placeholder_parents(
    parent: DataFrame, key: str, child_keys: Iterable[DataFrame]
) -> DataFrame:
    """Append a placeholder row to the parent for each referenced key that is missing.

    Each DataFrame in ``child_keys`` has a single foreign key column. Added rows are flagged with
    ``is_placeholder`` and are null except for the key. This operation is idempotent.
    """
    key_sources = {"_held": parent.select(column(key))}
    key_sources["_wanted"] = union_all(values.toDF(key) for values in child_keys)
    placeholders = (
        key_frequencies(key_sources, [key])
        .filter(column(key).isNotNull() & (col("_held") == 0))
        .select(column(key), lit(True).alias("is_placeholder"))
    )
    return union_all([parent, placeholders]).fillna(False, "is_placeholder")


def recover_references(
    child: DataFrame,
    reference: Reference,
    alternate_key: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Return orphan rows, recovering the parent key where an alternate key uniquely identifies it.

    ``alternate_key`` names columns present in both tables. ``outcome`` is 'recovered' (with the
    parent key in ``new_value``), 'ambiguous' or 'unmatched'.
    """
    df, (parent_rows,) = with_parent_counts(
        child, [reference], [row_id, *alternate_key]
    )
    orphans = df.filter(parent_rows == 0).select(
        *columns([row_id, reference.column, *alternate_key])
    )
    parent_key = column(reference.parent_column)
    candidates = reference.parent.groupBy(*columns(alternate_key)).agg(
        F.min(parent_key).alias("_lowest"), F.max(parent_key).alias("_highest")
    )
    is_unique = col("_lowest") == col("_highest")
    outcome = (
        when(is_unique, "recovered")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
    )
    return skew_join(orphans, candidates, alternate_key, like=child).select(
        *columns(orphans.columns),
        when(is_unique, col("_lowest")).alias("new_value"),
        outcome.alias("outcome"),
    )
