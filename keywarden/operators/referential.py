"""Foreign key checks for a single child table: violation counts and violating rows.

Parents are always aggregated to one row per key first, so duplicate parent keys never fan out child
rows. Counts also pre-aggregate the child before joining; row-level checks use :class:`ParentLookup`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nvl2, when, zeroifnull

from keywarden.functions.columns import (
    any_null,
    any_of,
    column,
    columns,
    total,
    union_all,
)
from keywarden.functions.types import can_compare
from keywarden.model import ForeignKey, KeyTypeError, Tables
from keywarden.operators.census import key_frequencies
from keywarden.operators.skew import fits_broadcast, with_reliable_size, skew_join
from keywarden.session import run_concurrently
from keywarden.sources.scratch import stage

# Assumed size of a column's invalid values, as a fraction of the column. Only used to choose a
# plan; the actual size is measured before broadcasting.
FAILING_SHARE = 0.01


@dataclass(frozen=True, eq=False)
class Reference:
    """A foreign key bound to its parent DataFrame."""

    column: str
    parent: DataFrame
    parent_column: str

    @cached_property
    def parent_keys(self) -> DataFrame:
        """Each distinct non-null ``value`` of the parent column with its ``parent_rows`` count."""
        values = self.parent.select(column(self.parent_column).alias("value"))
        non_null = values.filter(col("value").isNotNull())
        return non_null.groupBy("value").agg(F.count("*").alias("parent_rows"))

    @property
    def repeated_keys(self) -> DataFrame:
        return self.parent_keys.filter(col("parent_rows") > 1)

    def value_in(self, child: DataFrame) -> Column:
        """Return the foreign key as ``value``, validating its type against the parent column."""
        child_type = child.select(column(self.column)).schema[0].dataType
        parent_type = self.parent_keys.schema["value"].dataType
        if not can_compare(child_type, parent_type):
            raise KeyTypeError(
                f"{self.column} ({child_type.simpleString()}) cannot be compared with "
                f"{self.parent_column} ({parent_type.simpleString()})"
            )
        return column(self.column).alias("value")

    def child_keys(
        self, child: DataFrame, by: Sequence[str] = (), **aggs: Column
    ) -> DataFrame:
        """Compute ``child_rows`` and ``aggs`` for each child ``value``, including null."""
        aggregates = {"child_rows": F.count("*"), **aggs}
        return child.groupBy(*columns(by), self.value_in(child)).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def matched(self, child_keys: DataFrame) -> DataFrame:
        """Add ``parent_rows`` to the result of :meth:`child_keys`, with 0 for unmatched keys."""
        parents = self.parent_keys
        if not fits_broadcast(parents) and fits_broadcast(child_keys):
            # A left join cannot broadcast its left side, so prefilter the parent with a semi join.
            parents = parents.join(child_keys, "value", "semi")
        return child_keys.join(parents, "value", "left").fillna(0, "parent_rows")


class ParentLookup:
    """Looks up the parent match count for each row of a child table with minimal shuffling.

    A small parent is broadcast. For a larger parent, the child's invalid values may still be small
    enough, so they are computed first and broadcast instead. A shuffle join is only used when the
    child is too large for that. For a ``wide`` child, precomputing the invalid values is worthwhile
    regardless of their estimated size.
    """

    def __init__(
        self, child: DataFrame, reference: Reference, wide: bool = False
    ) -> None:
        self._value = reference.value_in(child).alias("_value")
        self._values = child.select(self._value)
        self._listed = reference.parent_keys
        self._unlisted_parent_rows = 0
        if self.shuffles and (wide or fits_broadcast(self._values, FAILING_SHARE)):
            counts = reference.matched(reference.child_keys(child)).select(
                "value", "parent_rows"
            )
            self._listed = stage(counts.filter(col("parent_rows") != 1)).rows
            self._unlisted_parent_rows = 1

    @property
    def shuffles(self) -> bool:
        return not fits_broadcast(self._listed)

    def add_count(self, df: DataFrame, name: str) -> DataFrame:
        """Add the parent match count to the child rows in ``df`` as column ``name``."""
        keyed = df.withColumn("_value", self._value)
        lookup = self._listed.toDF("_value", name)
        default_count = nvl2("_value", lit(self._unlisted_parent_rows), lit(0))
        joined = skew_join(keyed, lookup, ["_value"], like=self._values)
        return joined.withColumn(name, coalesce(name, default_count)).drop("_value")


def _build_lookups(
    child: DataFrame, references: Sequence[Reference]
) -> list[ParentLookup]:
    return run_concurrently(
        child.sparkSession, partial(ParentLookup, child), references
    )


def bind_references(
    foreign_keys: Iterable[ForeignKey], tables: Tables
) -> list[Reference]:
    """Bind each foreign key to its parent table."""
    return [
        Reference(fk.column, tables[fk.parent], fk.parent_column) for fk in foreign_keys
    ]


def reference_status(is_null: Column, parent_rows: Column) -> Column:
    """Classify a reference as 'null', 'missing', 'ok' or 'ambiguous'."""
    return (
        when(is_null, "null")
        .when(parent_rows == 0, "missing")
        .when(parent_rows == 1, "ok")
        .otherwise("ambiguous")
    )


def match_status(parent_rows: Column) -> Column:
    """Classify a parent match count as 'orphan', 'ok' or 'ambiguous'."""
    return (
        when(parent_rows == 0, "orphan")
        .when(parent_rows == 1, "ok")
        .otherwise("ambiguous")
    )


def fk_orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Return a single-row count of child rows with no parent, including null foreign keys."""
    reference = Reference(fk, parent, pk)
    unmatched = reference.child_keys(child).join(reference.parent_keys, "value", "anti")
    return unmatched.agg(total("child_rows").alias("orphans"))


def fk_ambiguous_count(
    child: DataFrame, fk: str, parent: DataFrame, pk: str
) -> DataFrame:
    """Return a single-row count of child rows that match multiple parent rows."""
    reference = Reference(fk, parent, pk)
    ambiguous = reference.child_keys(child).join(
        reference.repeated_keys, "value", "semi"
    )
    return ambiguous.agg(total("child_rows").alias("ambiguous"))


def reference_counts(
    child: DataFrame, references: Sequence[Reference], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``orphans`` and ``ambiguous`` per ``fk_column`` and ``by`` group."""
    parent_rows = col("parent_rows")
    return union_all(
        reference.matched(reference.child_keys(child, by))
        .groupBy(*columns(by))
        .agg(
            lit(reference.column).alias("fk_column"),
            total("child_rows").alias("row_count"),
            total("child_rows", parent_rows == 0).alias("orphans"),
            total("child_rows", parent_rows > 1).alias("ambiguous"),
        )
        for reference in references
    )


def with_parent_counts(
    child: DataFrame, references: Sequence[Reference], keep_columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Add one parent match count column per reference.

    Returns a DataFrame with the child's ``keep_columns``, foreign keys and match counts, and a list
    of the count columns in reference order.
    """
    df = child.select(
        *columns([*keep_columns, *(reference.column for reference in references)])
    )
    count_names = [f"_parent_rows_{i}" for i in range(len(references))]
    for name, lookup in zip(count_names, _build_lookups(child, references)):
        df = lookup.add_count(df, name)
    return df, columns(count_names)


def failing_rows_by(
    child: DataFrame,
    references: Sequence[Reference],
    by: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Compute ``row_count`` and ``failing_rows`` (rows with any invalid reference) per group."""
    df, match_counts = with_parent_counts(child, references, [row_id, *by])
    has_violation = any_of(parent_rows != 1 for parent_rows in match_counts)
    return df.groupBy(*columns(by)).agg(
        F.count("*").alias("row_count"), count_if(has_violation).alias("failing_rows")
    )


def _select_reference_details(
    df: DataFrame, reference: Reference, row_id: str
) -> DataFrame:
    return df.select(
        column(row_id),
        lit(reference.column).alias("fk_column"),
        column(reference.column).cast("string").alias("fk_value"),
        "parent_rows",
    )


def broken_references(
    child: DataFrame, references: Sequence[Reference], row_id: str = "row_id"
) -> DataFrame:
    """Return one row per child row and foreign key where ``parent_rows`` is not 1.

    Each foreign key is checked separately, so at most the row id and one key column are shuffled.
    """
    violations = []
    for reference, lookup in zip(references, _build_lookups(child, references)):
        counts = lookup.add_count(
            child.select(*columns([row_id, reference.column])), "parent_rows"
        )
        violations.append(
            _select_reference_details(
                counts.filter(col("parent_rows") != 1), reference, row_id
            )
        )
    return union_all(violations)


def orphan_rows(
    child: DataFrame, references: Sequence[Reference], row_id: str = "row_id"
) -> DataFrame:
    """Return one row per child row and unmatched foreign key; ``reason`` is 'null' or 'missing'."""
    orphans = broken_references(child, references, row_id).filter(
        col("parent_rows") == 0
    )
    reason = when(col("fk_value").isNull(), "null").otherwise("missing")
    return orphans.drop("parent_rows").withColumn("reason", reason)


def ambiguous_rows(
    child: DataFrame, references: Sequence[Reference], row_id: str = "row_id"
) -> DataFrame:
    """Return one row per child row and foreign key where ``parent_rows`` is greater than 1."""
    violations = []
    for reference in references:
        df = child.select(*columns([row_id, reference.column]))
        duplicate_keys = with_reliable_size(reference.repeated_keys).toDF(
            "_value", "parent_rows"
        )
        keyed = df.withColumn("_value", reference.value_in(child))
        matched = skew_join(keyed, duplicate_keys, ["_value"], "inner")
        violations.append(_select_reference_details(matched, reference, row_id))
    return union_all(violations)


def composite_fk_violations(
    child: DataFrame,
    key: Sequence[str],
    parent: DataFrame,
    parent_key: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Return child rows that do not match exactly one parent row on a composite key.

    ``status`` is 'null', 'partly_null', 'ambiguous', 'unknown_member' if the key prefix (all but
    the last column) exists in the parent, or 'unknown_group' otherwise.
    """
    key_prefix = list(key[:-1])
    df = child.select(*columns([row_id, *key]))
    parents = parent.select(*columns(parent_key)).toDF(*key)
    parent_keys = parents.groupBy(*columns(key)).agg(F.count("*").alias("parent_rows"))
    prefixes = (
        parents.select(*columns(key_prefix)).distinct().withColumn("_known", lit(True))
    )
    violations = (
        skew_join(df, parent_keys, key)
        .fillna(0, "parent_rows")
        .filter(col("parent_rows") != 1)
    )
    status = (
        when(~any_of(key_column.isNotNull() for key_column in columns(key)), "null")
        .when(any_null(key), "partly_null")
        .when(col("parent_rows") > 1, "ambiguous")
        .when(col("_known"), "unknown_member")
        .otherwise("unknown_group")
    )
    joined = skew_join(violations, prefixes, key_prefix, like=df)
    return joined.withColumn("status", status).drop("_known")


def copied_key_mismatches(
    child: DataFrame,
    reference: Reference,
    child_col: str,
    parent_col: str,
    row_id: str = "row_id",
) -> DataFrame:
    """Return child rows whose denormalized ``child_col`` differs from the parent's ``parent_col``.

    Only rows with exactly one parent are checked, and the comparison is null-safe. ``kind`` is
    'child_null', 'parent_null' or 'different'.
    """
    unique_parents = (
        reference.parent.groupBy(column(reference.parent_column).alias("value"))
        .agg(
            F.count("*").alias("_rows"), F.min(column(parent_col)).alias("parent_value")
        )
        .filter(col("_rows") == 1)
        .drop("_rows")
    )
    df = child.select(
        column(row_id),
        reference.value_in(child),
        column(child_col).alias("child_value"),
    )
    child_value = col("child_value")
    parent_value = col("parent_value")
    kind = when(child_value.isNull(), "child_null").when(
        parent_value.isNull(), "parent_null"
    )
    return (
        skew_join(df, unique_parents, ["value"], "inner")
        .filter(~child_value.eqNullSafe(parent_value))
        .withColumn("kind", kind.otherwise("different"))
        .withColumnRenamed("value", reference.column)
    )


def childless_parents(
    parent: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    row_id: str = "row_id",
) -> DataFrame:
    """Return parent rows that are unreferenced in at least one child table.

    ``children`` maps each output count column name to a single-column DataFrame of foreign keys.
    """
    child_counts = skew_join(
        parent.select(*columns([row_id, key])), key_frequencies(children, [key]), [key]
    ).fillna(0, list(children))
    return child_counts.filter(any_of(count == 0 for count in columns(children)))


def inherited_errors(
    child: DataFrame, path: Sequence[Reference], row_id: str = "row_id"
) -> DataFrame:
    """Return child rows with a violation at any hop of ``path`` (parent, grandparent, ...).

    ``broken_hop`` is 1-based, ``reason`` is 'null', 'missing' or 'ambiguous', and
    ``culprit_row_id`` identifies the row with the invalid foreign key. The path is evaluated in
    reverse, so the child, usually by far the largest table, is joined only once.
    """
    violations = _with_first_broken_hop(child, path, 1, row_id).filter(
        col("_hop").isNotNull()
    )
    return violations.select(
        column(row_id),
        col("_hop").alias("broken_hop"),
        reference_status(col("_is_null"), col("_matches")).alias("reason"),
        col("_culprit").alias("culprit_row_id"),
    )


def _with_first_broken_hop(
    df: DataFrame,
    path: Sequence[Reference],
    hop: int,
    row_id: str,
    *keep_columns: Column,
) -> DataFrame:
    """Return each row's id, ``keep_columns`` and first violation along ``path`` (nulls if none)."""
    reference, *remaining_path = path
    parent_rows = zeroifnull("parent_rows")
    hop_details = {
        "_hop": lit(hop),
        "_is_null": col("value").isNull(),
        "_matches": parent_rows,
        "_culprit": column(row_id),
    }
    if remaining_path:
        key = column(reference.parent_column).alias("_key")
        parents = (
            _with_first_broken_hop(
                reference.parent, remaining_path, hop + 1, row_id, key
            )
            .groupBy(col("_key").alias("value"))
            .agg(
                F.count("*").alias("parent_rows"),
                *(F.max(n).alias(n) for n in hop_details),
            )
        )
    else:
        parents = reference.parent_keys.withColumns(
            {name: lit(None) for name in hop_details}
        )
    values = df.select(column(row_id), reference.value_in(df), *keep_columns)
    first_violation = {
        name: when(parent_rows != 1, expr).otherwise(col(name))
        for name, expr in hop_details.items()
    }
    return skew_join(values, parents, ["value"]).withColumns(first_violation)
