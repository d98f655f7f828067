"""Extract a database subset that is closed under its foreign keys, to reproduce errors on less data.

Each table is visited once, children first, so all required keys are known when a parent is reached.
Only tables in a reference cycle are iterated, until no more rows are added.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from keywarden.functions.columns import column, columns, union_all
from keywarden.model import (
    ForeignKey,
    Schema,
    TableKeys,
    Tables,
    topological_sort,
    referenced_columns,
    iterate_to_fixed_point,
)
from keywarden.operators.graph import reachable
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import ResultStore

# Maps a parent column to the values referenced by extracted child rows, each in a ``node`` column.
RequiredKeys = Mapping[str, list[DataFrame]]


def extract_subset(
    tables: Tables,
    schema: Schema,
    seeds: Mapping[str, Column],
    store: ResultStore,
    row_id: str = "row_id",
) -> DataFrame:
    """Publish the rows that match their table's predicate in ``seeds``, with all their ancestors.

    All duplicates of a parent are included, so each reference matches as many rows in the subset as
    in the full database. References are only followed from child to parent. Returns the
    ``table_name`` and row id of each extracted row.
    """
    fk_values: dict[tuple[str, ForeignKey], DataFrame] = {}

    def select_subset(table: TableKeys) -> DataFrame:
        df = tables[table.name]
        required_keys = defaultdict(list)
        for (_, fk), values_df in fk_values.items():
            if fk.parent == table.name:
                required_keys[fk.parent_column].append(values_df)
        is_seed = coalesce(seeds.get(table.name, lit(False)), lit(False))
        for key in {fk.parent_column for fk in table.self_keys}:
            required_keys[key] = [
                _with_ancestors(df, table, key, is_seed, required_keys[key])
            ]
        return _select_subset_rows(df, is_seed, required_keys)

    def record_fk_values(table: TableKeys, subset_df: DataFrame) -> None:
        for fk in table.foreign_keys:
            fk_values[table.name, fk] = subset_df.select(
                column(fk.column).alias("node")
            )

    def expand_subset(table: TableKeys) -> int:
        references = stage(
            select_subset(table).select(*columns(table.reference_columns))
        )
        record_fk_values(table, references.rows)
        return references.row_count

    with scratch_scope(), store.draft() as draft:
        for component in reversed(topological_sort(schema)):
            # A reference chain can switch to another referenced column only between iterations.
            if len(component) > 1 or (
                component[0].self_keys
                and len(referenced_columns(schema, component[0])) > 1
            ):
                iterate_to_fixed_point(component, expand_subset)
            for table in component:
                record_fk_values(table, draft.write(table.name, select_subset(table)))
    return union_all(
        store.latest(table.name).select(
            lit(table.name).alias("table_name"), column(row_id)
        )
        for table in schema
    )


def _with_ancestors(
    df: DataFrame,
    table: TableKeys,
    key: str,
    is_seed: Column,
    required_dfs: list[DataFrame],
) -> DataFrame:
    """Return the required ``key`` values, plus the in-table ancestors of those and of seed rows."""
    edges_df = union_all(
        df.select(column(key), column(fk.column), is_seed).toDF(
            "node", "next", "is_seed"
        )
        for fk in table.self_keys
        if fk.parent_column == key
    )
    seed_parents_df = edges_df.filter("is_seed").select(col("next").alias("node"))
    return reachable(union_all([seed_parents_df, *required_dfs]), edges_df)


def _select_subset_rows(
    df: DataFrame, is_seed: Column, required_keys: RequiredKeys
) -> DataFrame:
    """Select the seed rows and the rows that match a required key, each exactly once."""
    subset_dfs = [df.filter(is_seed)]
    remaining_df = df.filter(~is_seed)
    for key, required_dfs in required_keys.items():
        values_df = union_all(required_dfs).dropna().distinct().toDF(key)
        subset_dfs.append(skew_join(remaining_df, values_df, [key], "semi", like=df))
        if len(subset_dfs) <= len(required_keys):
            remaining_df = skew_join(remaining_df, values_df, [key], "anti", like=df)
    return union_all(subset_dfs)
