"""Count violations of every key in a database, using one shuffle per key and no joins.

Counting rules:

* A row with a null in any primary key column counts as one error.
* A key shared by n rows has n - 1 duplicates. Nulls group together, so a row can count as both a
  null key and a duplicate.
* A child row with no matching parent row is an orphan. This includes rows with a null foreign key.
* A child row that matches multiple parent rows counts as one ambiguous reference. A foreign key
  that targets one column of a composite key is checked against that column alone.
* Errors don't cascade: a parent row can be matched even if its own keys are invalid.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    to_json,
    when,
)

from keywarden.functions.columns import any_null, column, columns, total, union_all
from keywarden.functions.types import get_lossless_type_family
from keywarden.model import AuditError, ForeignKey, Schema, TableKeys, Tables
from keywarden.operators.census import key_frequencies
from keywarden.session import run_concurrently
from keywarden.sources.scratch import stage

# Each foreign key adds a count column, so a heavily referenced parent uses several frequency tables.
MAX_REFERRERS = 8
# Spark replans the entire query after each shuffle, so large schemas are audited in batches.
MAX_FREQUENCY_TABLES_PER_QUERY = 12

# Output columns of :func:`key_counts`: the labels that describe a key, followed by its measures.
KEY_LABELS = ("table_name", "foreign_keys", "role", "key_columns", "parent")
_LABELS_TYPE = (
    "array<array<struct<"
    "table_name: string, foreign_keys: int, role: string, key_columns: string, parent: string>>>"
)
# Maps each measure to the expression it sums and the filter it applies to the value classes.
_MEASURES = {
    "row_count": ("rows", "true"),
    "null_rows": ("rows", "is_null"),
    "surplus_rows": ("rows - keys", "_key.role = 'pk' AND holders > 1"),
    "orphans": ("rows", "_key.role = 'fk' AND (is_null OR holders = 0)"),
    "ambiguous": ("rows", "_key.role = 'fk' AND NOT is_null AND holders > 1"),
}
KEY_MEASURES = tuple(_MEASURES)

# Columns that identify a check in :func:`check_log`.
CHECK_LABELS = ("table_name", "check_name", "key_columns", "parent")


@dataclass
class KeyDomain:
    """Key columns of one table, along with the checks that share their frequency table.

    ``owner`` is set if the columns are the primary key of an audited table. If that table has no
    primary key, ``key`` is empty and the domain still provides its row count.
    """

    table: str
    key: tuple[str, ...]
    owner: TableKeys | None = None
    referrers: list[tuple[TableKeys, ForeignKey]] = field(default_factory=list)

    @property
    def value_columns(self) -> list[str]:
        return [f"value_{index}" for index in range(len(self.key))]

    @property
    def count_columns(self) -> list[str]:
        return [
            "own_rows",
            *(f"child_rows_{index}" for index in range(len(self.referrers))),
        ]

    def census(self, tables: Tables, by: Sequence[str] = ()) -> DataFrame:
        """Count the rows per key value in this table and in each referencing column."""
        members = [(self.table, self.key)]
        members += [(child.name, (fk.column,)) for child, fk in self.referrers]
        sources = [
            tables[name].select(*map(column, [*by, *key])) for name, key in members
        ]
        return key_frequencies(
            dict(zip(self.count_columns, sources)), [*by, *self.value_columns]
        )

    @property
    def labels(self) -> list[dict | None]:
        """Key labels for each count column, or None where the key is not audited."""
        keys = [(self.owner, "pk" if self.key else "keyless", ",".join(self.key), "")]
        keys += [(child, "fk", fk.column, fk.target) for child, fk in self.referrers]
        return [
            table
            and dict(zip(KEY_LABELS, (table.name, table.foreign_key_count, *rest)))
            for table, *rest in keys
        ]


DomainFrequencies = tuple[KeyDomain, DataFrame]


def key_domains(tables: Tables, schema: Schema) -> list[KeyDomain]:
    """Group a schema's checks by key domain to avoid counting the same values repeatedly.

    Columns share a frequency table only if the cast to their common type is lossless. Otherwise, a
    foreign key stored as a double could make two large parent keys look like duplicates.
    """
    if not schema:
        raise AuditError("no table is declared")

    def get_type_families(name: str, key: Sequence[str]) -> tuple[str, ...]:
        types = {col.name.lower(): col.dataType for col in tables[name].schema}
        return tuple(
            get_lossless_type_family(types[col_name.lower()]) for col_name in key
        )

    domains = [
        KeyDomain(table.name, tuple(table.primary_key), table) for table in schema
    ]
    lookup = {(d.table, d.key, get_type_families(d.table, d.key)): d for d in domains}
    for table in schema:
        for fk in table.foreign_keys:
            domain_key = (
                fk.parent,
                (fk.parent_column,),
                get_type_families(table.name, [fk.column]),
            )
            if (
                domain_key not in lookup
                or len(lookup[domain_key].referrers) >= MAX_REFERRERS
            ):
                lookup[domain_key] = KeyDomain(fk.parent, (fk.parent_column,))
                domains.append(lookup[domain_key])
            lookup[domain_key].referrers.append((table, fk))
    return domains


def _build_frequency_tables(
    tables: Tables, domains: Sequence[KeyDomain], by: Sequence[str] = ()
) -> list[DomainFrequencies]:
    spark = tables[domains[0].table].sparkSession
    return run_concurrently(
        spark, lambda domain: (domain, domain.census(tables, by)), domains
    )


def _query_in_batches(
    censuses: Sequence[DomainFrequencies],
    query: Callable[[Sequence[DomainFrequencies]], DataFrame],
) -> DataFrame:
    """Apply ``query`` lazily if the frequency tables fit in one batch, or else stage each batch."""
    spark = censuses[0][1].sparkSession
    batch_size = MAX_FREQUENCY_TABLES_PER_QUERY
    if len(censuses) <= batch_size:
        return query(censuses)
    batches = [
        censuses[start : start + batch_size]
        for start in range(0, len(censuses), batch_size)
    ]
    return union_all(
        run_concurrently(spark, lambda batch: stage(query(batch)).rows, batches)
    )


def key_counts(tables: Tables, schema: Schema, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per primary or foreign key, with its table's row count and violation counts.

    ``role`` is 'pk', 'fk', or 'keyless' for the placeholder row of a table with no primary key.
    ``orphans`` includes ``null_rows``. The ``by`` columns must exist in every table; each group
    they define is audited as a separate database.
    """
    return aggregate_key_counts(
        _build_frequency_tables(tables, key_domains(tables, schema), by), by
    )


def aggregate_key_counts(
    censuses: Sequence[DomainFrequencies], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate frequency tables into the output of :func:`key_counts`."""
    return _query_in_batches(censuses, partial(_compute_key_measures, by=by))


def _compute_key_measures(
    censuses: Sequence[DomainFrequencies], by: Sequence[str]
) -> DataFrame:
    # Encode all key labels in a single literal to avoid a join and keep the query plan small.
    labels = from_json(
        lit(json.dumps([domain.labels for domain, _ in censuses])), _LABELS_TYPE
    )
    aggregates = [
        expr(f"zeroifnull(sum({expression}) FILTER (WHERE {condition})) AS {name}")
        for name, (expression, condition) in _MEASURES.items()
    ]
    return (
        _value_classes(censuses, by)
        .select("*", posexplode("rows_per_member").alias("member", "rows"))
        .withColumn("_key", get(get(labels, "_domain"), "member"))
        .filter("_key IS NOT NULL")
        .groupBy(*columns(by), *(f"_key.{name}" for name in KEY_LABELS))
        .agg(*aggregates)
    )


def _value_classes(
    censuses: Sequence[DomainFrequencies], by: Sequence[str]
) -> DataFrame:
    """Aggregate the values of each frequency table into at most six classes.

    Values are classified by ``is_null`` and by ``holders``, their row count in the domain's own
    table (0, 1 or more). Each class records its number of distinct values, ``keys``, and the sum
    of each of the domain's count columns.
    """
    value_dfs = [
        census.select(
            *columns(by),
            lit(index).alias("_domain"),
            any_null(domain.value_columns).alias("is_null"),
            *domain.count_columns,
        )
        for index, (domain, census) in enumerate(censuses)
    ]
    if not by:
        # Add a placeholder row per domain so that empty tables are still reported.
        domain_ids_df = value_dfs[0].sparkSession.range(len(censuses), numPartitions=1)
        value_dfs.append(domain_ids_df.selectExpr("int(id) AS _domain"))
    count_cols = max((domain.count_columns for domain, _ in censuses), key=len)
    classes_df = (
        union_all(value_dfs)
        .groupBy(
            *columns(by), "_domain", "is_null", expr("least(own_rows, 2) AS holders")
        )
        .agg(
            F.count("*").alias("keys"),
            array(*map(F.sum, count_cols)).alias("rows_per_member"),
        )
    )
    # The ungrouped result is tiny, so coalesce it to one partition to avoid downstream shuffles.
    return classes_df if by else classes_df.coalesce(1)


def table_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum :func:`key_counts` per table. Entity error counts are null if there is no primary key."""
    role = F.col("role")
    totals_df = counts_df.groupBy(*columns(by), "table_name", "foreign_keys").agg(
        total("row_count", role != "fk").alias("row_count"),
        F.sum(when(role == "pk", F.col("null_rows"))).alias("null_rows"),
        F.sum(when(role == "pk", F.col("surplus_rows"))).alias("surplus_rows"),
        total("orphans").alias("orphans"),
        total("ambiguous").alias("ambiguous"),
    )
    return totals_df.withColumns(
        {
            "entity_errors": F.col("null_rows") + F.col("surplus_rows"),
            "referential_errors": F.col("orphans") + F.col("ambiguous"),
        }
    )


def check_log(counts_df: DataFrame) -> DataFrame:
    """Unpivot :func:`key_counts` to one row per check, including checks with no violations."""

    def build_checks(**measure_by_check: str) -> Column:
        return array(
            *(
                struct(
                    lit(name).alias("check_name"), F.col(measure).alias("violations")
                )
                for name, measure in measure_by_check.items()
            )
        )

    role = F.col("role")
    checks = when(
        role == "pk", build_checks(pk_null="null_rows", pk_duplicate="surplus_rows")
    ).when(role == "fk", build_checks(fk_orphan="orphans", fk_ambiguous="ambiguous"))
    return counts_df.select("*", inline(checks)).select(
        lower("table_name").alias("table_name"),
        "check_name",
        lower("key_columns").alias("key_columns"),
        lower("parent").alias("parent"),
        "violations",
        "row_count",
    )


def violating_keys(tables: Tables, schema: Schema) -> DataFrame:
    """Return the key values that fail each check in :func:`check_log`.

    ``key_value`` is a JSON array of the key columns cast to strings. This requires no row IDs and
    costs no more than the audit itself.
    """
    domains = [domain for domain in key_domains(tables, schema) if domain.key]
    if not domains:
        raise AuditError("no key is declared")
    censuses = _build_frequency_tables(tables, domains)
    return _query_in_batches(
        censuses, lambda batch: union_all(starmap(_failing_values, batch))
    )


def _failing_values(domain: KeyDomain, census: DataFrame) -> DataFrame:
    is_null = any_null(domain.value_columns)
    own_rows = F.col("own_rows")
    check_structs = []
    for label, count in zip(domain.labels, columns(domain.count_columns)):
        if label is None:
            continue
        if label["role"] == "pk":
            checks = {"pk_null": when(is_null, count), "pk_duplicate": count - 1}
        else:
            matched = ~is_null & (own_rows > 0)
            checks = {
                "fk_orphan": when(~matched, count),
                "fk_ambiguous": when(matched, count),
            }
        for name, violations in checks.items():
            check_labels = {**label, "check_name": name}
            label_cols = (
                lit(check_labels[key].lower()).alias(key) for key in CHECK_LABELS
            )
            check_structs.append(struct(*label_cols, violations.alias("violations")))
    key_strings = array(
        *(value.cast("string") for value in columns(domain.value_columns))
    )
    return (
        census.filter(is_null | (own_rows != 1))
        .select(to_json(key_strings).alias("key_value"), inline(array(*check_structs)))
        .filter(F.col("violations") > 0)
        .select(*CHECK_LABELS, "key_value", "violations")
    )


def entity_error_count(tables: Tables, schema: Schema) -> DataFrame:
    """Count rows, null keys, duplicates and entity errors (nulls plus duplicates) per table."""
    counts_df = table_counts(key_counts(tables, [table.only() for table in schema]))
    return counts_df.select(
        "table_name", "row_count", "null_rows", "surplus_rows", "entity_errors"
    )


def referential_error_count(tables: Tables, schema: Schema) -> DataFrame:
    """Count orphan and ambiguous references per table, summed over its foreign keys."""
    fk_only_schema = [
        TableKeys(table.name, (), table.foreign_keys, table.skipped_keys)
        for table in schema
    ]
    return table_counts(key_counts(tables, fk_only_schema)).select(
        "table_name",
        "row_count",
        "foreign_keys",
        "orphans",
        "ambiguous",
        "referential_errors",
    )
