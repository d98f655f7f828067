"""Split tables into loads, using checksums to detect changes since a load was ingested."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from keywarden.functions.columns import columns, union_all
from keywarden.functions.types import supports_equality
from keywarden.model import AuditError, Tables
from keywarden.session import run_concurrently
from keywarden.sources.scratch import stage

LOAD = "_load"


@dataclass(frozen=True)
class Load:
    """The rows of one load by table, and the IDs of any known later loads."""

    load_id: str
    checksum: str
    tables: Tables
    later_ids: Sequence[str] = ()


def single_load(load_id: str, tables: Tables) -> Load:
    """Return all rows of ``tables`` as a single load."""
    tagged_tables = {
        name: df.withColumn(LOAD, lit(load_id)) for name, df in tables.items()
    }
    return Load(load_id, _checksums(tagged_tables).get(load_id, ""), tables)


def changed_loads(tables: Tables, known_checksums: Mapping[str, str]) -> Iterator[Load]:
    """Yield loads that are new or differ from ``known_checksums``, ordered by the ``LOAD`` column.

    Rows are partitioned by load in a single pass, so processing a load reads only its own rows.
    """
    checksums = _checksums(tables)
    changed_ids = [
        load_id
        for load_id, checksum in checksums.items()
        if known_checksums.get(load_id) != checksum
    ]
    if not changed_ids:
        return
    load_col = F.col(LOAD)
    ordered_ids = list(checksums)

    def partition_by_load(df: DataFrame) -> DataFrame:
        cast_df = df.withColumn(LOAD, load_col.cast("string"))
        return stage(cast_df.filter(load_col.isin(changed_ids)), LOAD).rows

    partitioned_dfs = run_concurrently(
        next(iter(tables.values())).sparkSession, partition_by_load, tables.values()
    )
    for load_id in changed_ids:
        load_dfs = (df.filter(load_col == load_id).drop(LOAD) for df in partitioned_dfs)
        later_ids = ordered_ids[ordered_ids.index(load_id) + 1 :]
        yield Load(load_id, checksums[load_id], dict(zip(tables, load_dfs)), later_ids)


def _checksums(tables: Tables) -> dict[str, str]:
    """Return a checksum per load, in load order, from each table's row count and row hash sum."""

    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        hashable_cols = columns(
            field.name
            for field in df.drop(LOAD).schema
            if supports_equality(field.dataType)
        )
        row_hash = xxhash64(*hashable_cols, *(col.isNull() for col in hashable_cols))
        return df.select(
            F.col(LOAD).alias("load"), lit(name).alias("table"), row_hash.alias("hash")
        )

    totals = (
        union_all(hash_rows(name, df) for name, df in tables.items())
        .groupBy("load", "table")
        .agg(count("*"), F.sum(F.col("hash").cast("decimal(20)")))
        .coalesce(1)
        .sortWithinPartitions("load", "table")
    )
    checksums = defaultdict(str)
    for load_id, table, row_count, hash_sum in totals.withColumn(
        "load", expr("string(load)")
    ).collect():
        if not load_id:
            raise AuditError(f"some rows of {table} belong to no load")
        checksums[load_id] += f"{table}:{row_count}:{hash_sum};"
    return dict(checksums)
