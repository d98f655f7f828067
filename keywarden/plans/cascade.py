"""Find the rows a cascading delete must remove to avoid creating orphans.

Each table is visited once, in topological order (parents first). Only self-references and cycles
between tables require iteration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, least, lit, nvl2, when

from keywarden.functions.columns import column, columns, total, union_all
from keywarden.model import (
    Schema,
    TableKeys,
    Tables,
    topological_sort,
    referenced_columns,
    iterate_to_fixed_point,
)
from keywarden.operators.graph import longest_path_lengths
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import Staged, stage


def cascade_delete(
    tables: Tables,
    schema: Schema,
    root_table: str,
    condition: Column,
    row_id: str = "row_id",
) -> DataFrame:
    """Simulate a cascading delete of the ``root_table`` rows that match ``condition``.

    Returns ``table_name``, the row id and ``wave``, the cascade depth: 0 for directly deleted rows,
    otherwise one more than the wave that deletes the row's last parent. A child is retained while
    any duplicate of its parent remains, and existing orphans are retained. No data is deleted.
    """
    is_direct_delete = coalesce(condition, lit(False))
    marked_tables: dict[str, DataFrame] = {}
    deleted_keys: dict[str, DataFrame] = {}

    def mark_deletes(table: TableKeys, resolved_key: str | None = None) -> list:
        """Mark the table's rows for deletion, and record which of its keys are fully deleted."""
        df = tables[table.name].select(
            *columns(
                [row_id, *table.reference_columns, *referenced_columns(schema, table)]
            ),
            when(is_direct_delete if table.name == root_table else lit(False), 0).alias(
                "_wave"
            ),
        )
        marked_tables[table.name], progress = (
            _with_parent_waves(df, table, deleted_keys),
            [],
        )
        for key in referenced_columns(schema, table):
            if key != resolved_key:
                staged_keys = _fully_deleted_keys(marked_tables[table.name], key)
                deleted_keys[f"{table.name}.{key}"] = staged_keys.rows
                progress.append((staged_keys.row_count, staged_keys.measures))
        return progress

    for component in topological_sort(schema):
        first_table = component[0]
        parents = {fk.parent for table in component for fk in table.foreign_keys}
        if all(table.name != root_table for table in component) and parents.isdisjoint(
            marked_tables
        ):
            continue
        if len(component) == 1 and not first_table.self_keys:
            mark_deletes(first_table)
        elif (
            len(component) == 1
            and first_table.name == root_table
            and len(first_table.self_keys) == 1
        ):
            (fk,) = first_table.self_keys
            deleted_keys[fk.target] = _cascade_self_references(
                tables[root_table], fk.parent_column, fk.column, is_direct_delete
            )
            mark_deletes(first_table, resolved_key=fk.parent_column)
        else:
            iterate_to_fixed_point(component, mark_deletes)
    wave = col("_wave")
    return union_all(
        df.filter(wave.isNotNull()).select(
            lit(name).alias("table_name"),
            column(row_id),
            wave.cast("int").alias("wave"),
        )
        for name, df in marked_tables.items()
    )


def _with_parent_waves(
    df: DataFrame, table: TableKeys, deleted_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Set each row's wave to the minimum of its own and each deleted parent key's wave plus one."""
    marked_df = df
    for fk in table.foreign_keys:
        if fk.target in deleted_keys:
            parent_waves_df = deleted_keys[fk.target].toDF(fk.column, "_parent_wave")
            marked_df = (
                skew_join(marked_df, parent_waves_df, [fk.column], like=df)
                .withColumn("_wave", least("_wave", col("_parent_wave") + 1))
                .drop("_parent_wave")
            )
    return marked_df


def _fully_deleted_keys(marked_df: DataFrame, key: str) -> Staged:
    """Stage the keys whose rows are all marked for deletion, each with its maximum wave."""
    per_key_df = marked_df.groupBy(column(key).alias("value")).agg(
        F.max("_wave").alias("wave"), bool_and(col("_wave").isNotNull()).alias("gone")
    )
    deleted_df = per_key_df.filter(col("gone") & col("value").isNotNull()).drop("gone")
    return stage(deleted_df, waves=total("wave"))


def _cascade_self_references(
    df: DataFrame, key: str, fk_col: str, is_direct_delete: Column
) -> DataFrame:
    """Return the fully deleted keys of a self-referencing table, each with its maximum wave.

    A key depends on the parents of all its rows that aren't deleted directly, so its wave is the
    length of its longest path along those references. A key that depends on a missing parent is
    never deleted, which is modeled as a self-loop.
    """
    references_df = df.select(
        column(key).alias("node"),
        column(fk_col).alias("next"),
        is_direct_delete.alias("asked"),
    ).filter(col("node").isNotNull())
    keys_df = references_df.groupBy("node").agg(bool_and("asked").alias("outright"))
    dependent_df = references_df.filter(~col("asked")).drop("asked")
    joined_df = skew_join(
        dependent_df.distinct(),
        keys_df.toDF("next", "exists"),
        ["next"],
        like=dependent_df,
    )
    edges_df = joined_df.select("node", nvl2("exists", "next", "node").alias("next"))
    direct_deletes_df = keys_df.filter("outright").select("node", lit(0).alias("steps"))
    return stage(direct_deletes_df.unionByName(longest_path_lengths(edges_df))).rows
