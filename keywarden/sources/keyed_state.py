"""Incremental state that supports key lookups without shuffling the stored data.

Each run appends a part, written as a bucketed table. A lookup shuffles only the lookup keys to
match the bucketing, and each task streams its bucket of the state through the join. Spark reads
bucketing metadata only from the catalog, so a part is registered there temporarily while it is
written or opened.

Buckets are sorted by key. Integer keys tend to increase over time, so lookups on them push down a
few range predicates, letting Parquet skip the pages outside those ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from keywarden.functions.columns import any_of, column, union_all
from keywarden.operators.skew import estimated_bytes, fits_broadcast, skew_join
from keywarden.sources import store as stores
from keywarden.sources.filesystem import Folder
from keywarden.sources.scratch import stage
from keywarden.sources.store import Draft, Part, ResultStore

BUCKET_BYTES = 32 << 20

# Maximum range predicates per lookup, and the number of bins used to find the gaps between them.
MAX_RANGES = 32
_GRID_CELLS = 4096

# Unlike the key, its hash is never null, so a plain equi-join can use the buckets.
_HASH = "stored_hash"


@dataclass(frozen=True)
class KeyedState:
    """A state table made up of ``parts`` in a store. Jobs persist the part list in their notes."""

    store: ResultStore
    key: Sequence[str]
    parts: Sequence[Part] = ()

    def write_part(self, draft: Draft, name: str, df: DataFrame) -> Part:
        """Write ``df`` to the draft as table ``name``, bucketed for use as a part of this state."""
        spark, df = df.sparkSession, self._aligned(df)
        if estimated_bytes(df) > BUCKET_BYTES:
            # The estimate can be far too high, so stage the data to get its size before bucketing.
            df = stage(df).rows
        num_buckets = 1 << (estimated_bytes(df) // BUCKET_BYTES).bit_length()
        draft.create(name, df.schema)
        part = draft.tables[name] | {"buckets": num_buckets}
        writer = df.withColumn(_HASH, self._hash).repartition(num_buckets, _HASH).write
        if self.key:
            writer = writer.sortBy(self.key[0])
        with _temporary_table_name(spark) as table:
            writer.bucketBy(num_buckets, _HASH).saveAsTable(
                table, "parquet", path=self._uri(part)
            )
        return part

    def read_part(self, part: Part) -> DataFrame:
        return self.store.read([part])

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows from all parts whose key is in ``lookup_df`` (a null-safe semi join)."""
        keys_df = self._aligned(lookup_df.select(*map(column, self.key)), lenient=True)
        state_df = self.store.read(self.parts)
        if not self.key:
            return state_df
        # Skip range pruning for small state: computing the ranges is slower than reading a bucket.
        in_range = (
            _key_range_predicate(keys_df, self.key[0])
            if estimated_bytes(state_df) > BUCKET_BYTES
            else "true"
        )
        if fits_broadcast(keys_df):
            return skew_join(
                state_df.filter(in_range), keys_df, self.key, "semi", null_safe=True
            )
        # Use array_contains so the struct isn't a join key, or Spark would need buckets on it too.
        key_struct = struct(*map(column, self.key))
        probe_df = keys_df.select(self._hash.alias("_hash"), key_struct.alias("_key"))
        is_match = (F.col(_HASH) == F.col("_hash")) & array_contains(
            array("_key"), key_struct
        )
        pruned_dfs = (self._bucketed(part).filter(in_range) for part in self.parts)
        return union_all(df.join(probe_df, is_match, "semi") for df in pruned_dfs).drop(
            _HASH
        )

    def compacted(
        self, draft: Draft, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> KeyedState:
        """Return the state, compacted into one part with ``merge`` once it hits ``MAX_PARTS``."""
        if len(self.parts) < stores.MAX_PARTS:
            return self
        return replace(
            self,
            parts=[self.write_part(draft, name, merge(self.store.read(self.parts)))],
        )

    @property
    def _hash(self) -> Column:
        return xxhash64(lit(0), *map(column, self.key))

    def _aligned(self, df: DataFrame, lenient: bool = False) -> DataFrame:
        """Cast ``df`` to the state's types, as equal numbers of different widths hash differently.

        If ``lenient``, values that cannot be cast become null.
        """
        schema = (
            StructType.fromJson(self.parts[0]["schema"]) if self.parts else df.schema
        )
        casts = ((column(name), schema[name].dataType) for name in df.columns)
        return df.select(
            *(
                col.try_cast(dtype) if lenient else col.cast(dtype)
                for col, dtype in casts
            )
        )

    def _uri(self, part: Part) -> str:
        return Folder(self.store.spark, f"{self.store.path}/{part['folder']}").uri

    def _bucketed(self, part: Part) -> DataFrame:
        spark = self.store.spark
        schema_ddl = self.read_part(part).schema.toDDL()
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}, {_HASH} bigint) USING parquet "
                f"CLUSTERED BY ({_HASH}) INTO {part['buckets']} BUCKETS LOCATION :location",
                {"location": self._uri(part)},
            )
            return spark.table(table)


def _key_range_predicate(keys: DataFrame, name: str) -> Column:
    """Build a predicate matching nulls and the column's min-max range, minus its widest gaps."""
    if not isinstance(keys.schema[name].dataType, IntegralType):
        return lit(True)
    key = column(name)
    min_max = F.min(key).alias("low"), F.max(key).alias("high")
    bounds = keys.agg(*min_max).first()
    if bounds.low is None:
        return key.isNull()
    bin_id = shiftright(
        key.cast("bigint"), ((bounds.high - bounds.low) // _GRID_CELLS).bit_length()
    )
    bins = sorted(keys.filter(key.isNotNull()).groupBy(bin_id).agg(*min_max).collect())
    gaps_by_width = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].high - bins[i].low
    )
    splits = [0, *sorted(gaps_by_width[: MAX_RANGES - 1]), len(bins)]
    ranges = (
        key.between(bins[start].low, bins[stop - 1].high)
        for start, stop in pairwise(splits)
    )
    return key.isNull() | any_of(ranges)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table = f"keywarden_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
