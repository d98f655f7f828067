"""Build a copy of a database that satisfies all primary and foreign key constraints.

Each table is purged once, in topological order, so children are validated against final parents.
Only tables in a reference cycle are processed repeatedly, until no more rows are rejected.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from keywarden.functions.columns import column, columns, total, union_all
from keywarden.model import (
    AuditError,
    TableComponent,
    Schema,
    TableKeys,
    Tables,
    topological_generations,
    iterate_to_fixed_point,
)
from keywarden.operators.checks import key_counts
from keywarden.operators.entity import pk_violation_rows
from keywarden.operators.graph import reachable
from keywarden.operators.referential import bind_references, orphan_rows
from keywarden.session import run_concurrently
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import ResultStore


def purge(
    tables: Tables,
    schema: Schema,
    store: ResultStore,
    optional: Collection[str] = (),
    row_id: str = "row_id",
) -> DataFrame:
    """Publish each table with invalid rows and their dependents removed.

    Rows with a null primary key and all but the first row per key are removed first. Orphaned rows
    are then removed recursively. Nulls are allowed only in the ``optional`` foreign keys, given as
    'table.column'. Rejected rows are written to ``NAME_rejected``. The copy is audited before it
    is published. Returns the input, rejected and retained row counts per table.
    """
    _require_enforceable(tables, schema, optional, row_id)
    purged_tables: dict[str, DataFrame] = {}
    with store.draft() as draft:

        def purge_component(component: TableComponent) -> None:
            with scratch_scope():
                for name, rejects in _dropped_rows_by_table(
                    component, {**tables, **purged_tables}, optional, row_id
                ).items():
                    df, rejected_name = tables[name], _rejected(name)
                    draft.route(
                        df.join(rejects, row_id, "left"),
                        to=when(col("reject_reason").isNull(), name).otherwise(
                            rejected_name
                        ),
                        tables={
                            name: df.columns,
                            rejected_name: [*df.columns, "reject_reason"],
                        },
                    )

        for components in topological_generations(schema):
            run_concurrently(store.spark, purge_component, components)
            purged_tables.update(
                {
                    table.name: draft.read(table.name)
                    for component in components
                    for table in component
                }
            )
        _require_consistent(purged_tables, schema, optional)
    return _count_outcomes(store, list(purged_tables))


def _require_enforceable(
    tables: Tables, schema: Schema, optional: Collection[str], row_id: str
) -> None:
    primary_keys = {table.name: tuple(table.primary_key) for table in schema}
    for table in schema:
        if row_id.lower() not in map(str.lower, tables[table.name].columns):
            raise AuditError(
                f"{table.name} has no column {row_id} to tell its rows apart"
            )
        for fk in table.foreign_keys:
            if primary_keys.get(fk.parent) != (fk.parent_column,):
                raise AuditError(
                    f"{fk.target} is no whole primary key, so it cannot be enforced"
                )
    foreign_keys = {
        f"{table.name}.{name}" for table in schema for name in table.reference_columns
    }
    if unknown := set(optional) - foreign_keys:
        raise AuditError(
            f"optional foreign keys not found: {', '.join(sorted(unknown))}"
        )


def _rejected(table_name: str) -> str:
    return f"{table_name}_rejected"


def _dropped_rows_by_table(
    component: TableComponent, tables: Tables, optional: Collection[str], row_id: str
) -> dict[str, DataFrame]:
    """Return :func:`_dropped_rows` for each table in the component."""
    remaining, rejects_by_table = dict(tables), {}

    def purge_table(table: TableKeys) -> int:
        df = tables[table.name]
        rejects = stage(_dropped_rows(df, table, remaining, optional, row_id))
        rejects_by_table[table.name] = rejects.rows
        remaining[table.name] = df.join(rejects.rows, row_id, "anti")
        return rejects.row_count

    if len(component) == 1:
        purge_table(*component)
    else:
        iterate_to_fixed_point(component, purge_table)
    return rejects_by_table


def _dropped_rows(
    df: DataFrame,
    table: TableKeys,
    remaining: Tables,
    optional: Collection[str],
    row_id: str,
) -> DataFrame:
    """Return the row ID and ``reject_reason`` ('key' or 'reference') of each rejected row."""
    pk_violations = orphans = df.select(column(row_id)).limit(0)
    if table.primary_key:
        pk_violations = pk_violation_rows(df, table.primary_key, row_id).select(
            column(row_id)
        )
    if table.foreign_keys:
        references = bind_references(table.foreign_keys, {**remaining, table.name: df})
        is_optional = concat(lit(f"{table.name}."), "fk_column").isin(*optional)
        is_violation = ~is_optional | (col("reason") != "null")
        orphans = (
            orphan_rows(df, references, row_id)
            .filter(is_violation)
            .select(column(row_id))
        )
    if table.self_keys:
        valid_pk_rows = df.select(*columns([row_id, *table.key_columns])).join(
            pk_violations, row_id, "anti"
        )
        orphans = _with_descendants(stage(valid_pk_rows).rows, orphans, table, row_id)
    rejects = union_all([pk_violations.withColumn("for_key", lit(True)), orphans])
    reason = when(bool_or("for_key"), "key").otherwise("reference")
    return rejects.groupBy(column(row_id)).agg(reason.alias("reject_reason"))


def _with_descendants(
    valid_pk_rows: DataFrame, rejects: DataFrame, table: TableKeys, row_id: str
) -> DataFrame:
    """Return the IDs of the ``valid_pk_rows`` that are rejected or descend from a rejected row."""
    (key,) = table.primary_key
    child_edges = union_all(
        valid_pk_rows.select(column(fk.column).alias("node"), column(key).alias("next"))
        for fk in table.self_keys
    )
    seeds = valid_pk_rows.join(rejects, row_id, "semi").select(
        column(key).alias("node")
    )
    return valid_pk_rows.join(
        reachable(seeds, child_edges).toDF(key), key, "semi"
    ).select(column(row_id))


def _count_outcomes(store: ResultStore, table_names: list[str]) -> DataFrame:
    outcome = col("reject_reason")
    outcomes = union_all(
        store.latest(stored_name).select(
            lit(name).alias("table_name"), reason.alias("reject_reason")
        )
        for name in table_names
        for stored_name, reason in ((name, lit("kept")), (_rejected(name), outcome))
    )
    table_names_df = store.spark.tvf.explode(lit(table_names)).toDF("table_name")
    return (
        union_all([outcomes, table_names_df])
        .groupBy("table_name")
        .agg(
            count(outcome).alias("rows_in"),
            count_if(outcome == "key").alias("key_drops"),
            count_if(outcome == "reference").alias("reference_drops"),
            count_if(outcome == "kept").alias("rows_kept"),
        )
    )


def _require_consistent(
    tables: Tables, schema: Schema, optional: Collection[str]
) -> None:
    is_optional = concat_ws(".", "table_name", "key_columns").isin(*optional)
    is_pk = col("role") == "pk"
    null_count = col("null_rows")
    errors = (
        total(col("surplus_rows") + col("orphans") + col("ambiguous"))
        + total(null_count, is_pk)
        - total(null_count, is_optional & ~is_pk)
    )
    (error_count,) = key_counts(tables, schema).agg(errors).first()
    if error_count:
        raise AuditError(
            f"the purged copy still has {error_count} key errors; is the row id unique?"
        )
