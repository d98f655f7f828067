"""Apply a repair plan to a working copy of a table's key columns and derive the repair actions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    inline_outer,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from keywarden.functions.columns import column, columns, union_all
from keywarden.model import KeyTypeError, TableKeys
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import Staged, stage

# Sentinel key values for a parent table's unknown member, by data type.
UNKNOWN_MEMBERS = (
    (NumericType, "-1"),
    (StringType, "UNKNOWN"),
    ((DateType, TimestampType, TimestampNTZType), "1900-01-01"),
)

# Metadata columns: generated row number, source row ID, whether the plan inserts the row,
# original keys (for corrected rows) and deletion reason (for deleted rows).
ROW = "_row"
_OWN_ID = "_id"
_ADDED = "_added"
_BEFORE = "_before"
_DELETED_FOR = "_deleted_for"


class WorkingCopy:
    """A snapshot of a table's key columns, staged once, with changed rows in a separate table.

    ``revision`` is incremented on every change.
    """

    def __init__(self, df: DataFrame, table: TableKeys, row_id: str) -> None:
        self.table = table
        self.row_id = row_id
        self.revision = 0
        self._versions: list[Staged] = []
        source_id = column(row_id) if row_id in df.columns else lit(None).cast("bigint")
        self._keys = struct(*columns(table.key_columns))
        numbered_df = df.select(
            *columns(table.key_columns),
            monotonically_increasing_id().alias(ROW),
            source_id.alias(_OWN_ID),
            lit(False).alias(_ADDED),
            when(lit(False), self._keys).alias(_BEFORE),
            lit(None).cast("string").alias(_DELETED_FOR),
        )
        self._original = stage(numbered_df, last_row=F.max(ROW))
        self._last_row = self._original.measures["last_row"] or 0
        self._touched = self._original.rows.limit(0)
        self.live, self.row_count = self._original.rows, self._original.row_count

    def _change(self, changes_df: DataFrame) -> None:
        """Upsert changed or new rows into the change table."""
        combined_df = union_all(
            [self._touched, changes_df.withColumn("_is_new", lit(True))]
        )
        latest = max_by(
            struct(*columns(self._touched.columns)), col("_is_new").isNotNull()
        )
        is_added = col(_ADDED)
        is_deleted = col(_DELETED_FOR).isNotNull()
        version = stage(
            combined_df.groupBy(ROW).agg(latest.alias("_newest")).select("_newest.*"),
            last_row=F.max(ROW),
            growth=count_if(is_added) - count_if(is_deleted),
        )
        self._versions.append(version)
        self._touched, self.revision = version.rows, self.revision + 1
        self._last_row = max(self._last_row, version.measures["last_row"] or 0)
        unchanged_df = self._original.rows.join(version.rows.select(ROW), ROW, "anti")
        self.live = version.rows.filter(~is_deleted).unionByName(unchanged_df)
        self.row_count = self._original.row_count + version.measures["growth"]

    def discard_earlier_versions(self) -> None:
        while len(self._versions) > 1:
            self._versions.pop(0).discard()

    def _unknown(self, name: str) -> Column:
        data_type = self.live.schema[name].dataType
        for type_family, sentinel in UNKNOWN_MEMBERS:
            if isinstance(data_type, type_family):
                return lit(sentinel).cast(data_type).alias(name)
        raise KeyTypeError(
            f"keys of type {data_type.simpleString()} have no unknown member"
        )

    def unknown_member(self, key: str) -> DataFrame:
        """Return a single-row DataFrame with the unknown member value for ``key``."""
        return self.live.sparkSession.range(1, numPartitions=1).select(
            self._unknown(key)
        )

    def spare_value(self, key: str) -> Column | None:
        """Build a per-row surrogate value for ``key``, unless it references another table.

        Strings get the full primary key appended. Numbers are replaced with a hash of the primary
        key, mapped below the unknown member value. Return None for foreign keys and other types.
        """
        data_type = self.live.schema[key].dataType
        if key in self.table.reference_columns:
            return None
        if isinstance(data_type, StringType):
            return concat_ws("/", *columns([key, *self.table.primary_key]))
        if isinstance(data_type, NumericType):
            key_hash = pmod(xxhash64(*columns(self.table.primary_key)), 1 << 30)
            return coalesce((-2 - key_hash).try_cast(data_type), column(key))
        return None

    def keep_one_row_each(
        self, key: str, values_df: DataFrame, allow_delete: bool
    ) -> None:
        """Insert a row for each missing ``value`` and deduplicate the rest, keeping the first row.

        Duplicates are deleted if allowed; otherwise they get a :meth:`spare_value` where one is
        available. The other key columns of an inserted row are set to the unknown member.
        """
        keys_df = values_df.dropna().select(
            col("value").alias(key), lit(True).alias("_wanted")
        )
        survivors_df = stage(
            union_all([self.live.select(column(key), ROW), keys_df])
            .groupBy(column(key))
            .agg(F.min(ROW).alias("_keeper"), bool_or("_wanted").alias("_wanted"))
            .filter("_wanted")
            .drop("_wanted")
        ).rows
        survivor = col("_keeper")
        matched_df = skew_join(
            self.live, survivors_df, [key], "inner", like=self._original.rows
        )
        duplicates_df = matched_df.filter(col(ROW) != survivor).drop("_keeper")
        surrogate = self.spare_value(key)
        if allow_delete:
            duplicates_df = _mark_deleted(duplicates_df, lit(True), "repeated_parent")
        elif surrogate is not None:
            duplicates_df = duplicates_df.withColumns(
                {_BEFORE: coalesce(_BEFORE, self._keys), key: surrogate}
            )
        inserts_df = survivors_df.filter(survivor.isNull()).select(
            column(key),
            *(self._unknown(name) for name in self.table.key_columns if name != key),
            (monotonically_increasing_id() + self._last_row + 1).alias(ROW),
            lit(True).alias(_ADDED),
        )
        self._change(union_all([duplicates_df, inserts_df]))

    def edit(
        self,
        repairs_df: DataFrame,
        reason: str,
        value_mappings: Mapping[str, DataFrame | None],
    ) -> None:
        """Correct each listed row's ``column_name``, or delete it for ``reason`` if none is given.

        ``value_mappings`` must have an entry for every corrected column. A value is replaced with
        its mapped ``new_value``, falling back to the unknown member.
        """
        edits_df = repairs_df.groupBy(ROW).agg(
            collect_set("column_name").alias("_corrected")
        )
        corrected = col("_corrected")
        df = _mark_deleted(
            self.live.join(edits_df, ROW), array_size(corrected) == 0, reason
        )
        old_keys = coalesce(_BEFORE, when(array_size(corrected) > 0, self._keys))
        df = df.withColumn(_BEFORE, old_keys)
        for name, mapping_df in value_mappings.items():
            new_value = self._unknown(name)
            if mapping_df is not None:
                lookup_df = (
                    mapping_df.select("value", "new_value")
                    .dropna()
                    .toDF(name, "_respelled")
                )
                df = skew_join(df, lookup_df, [name], like=self._original.rows)
                new_value = coalesce("_respelled", new_value)
            value = when(array_contains(corrected, name), new_value).otherwise(
                column(name)
            )
            df = df.withColumn(name, value).drop("_respelled")
        self._change(df.drop("_corrected"))

    def actions(self) -> DataFrame:
        """Return the repair actions. A row corrected and then deleted yields only a deletion."""
        old_keys = col(_BEFORE)
        is_added = col(_ADDED)
        is_deleted = col(_DELETED_FOR).isNotNull()
        action = (
            when(is_added & ~is_deleted, "add_parent")
            .when(~is_added & is_deleted, "delete_row")
            .when(~is_deleted & (old_keys != self._keys), "correct_key")
        )
        reason = when(is_added, "missing_parent").when(is_deleted, col(_DELETED_FOR))
        stored_keys = coalesce(when(~is_added, old_keys), self._keys)
        corrections = [
            when(
                (action == "correct_key") & ~old_keys[name].eqNullSafe(column(name)),
                struct(
                    lit(name).alias("column_name"),
                    old_keys[name].cast("string").alias("old_value"),
                    column(name).cast("string").alias("new_value"),
                ),
            )
            for name in self.table.key_columns
        ]
        actions_df = self._touched.filter(action.isNotNull()).select(
            lit(self.table.name).alias("table_name"),
            action.alias("action"),
            reason.alias("reason"),
            col(ROW).alias("row_no"),
            col(_OWN_ID).alias(self.row_id),
            to_json(stored_keys, {"ignoreNullFields": "false"}).alias("row_key"),
            inline_outer(array_compact(array(*corrections))),
        )
        is_reference = col("column_name").isin(self.table.reference_columns)
        correction_reason = when(is_reference, "broken_reference").otherwise(
            "shared_target"
        )
        return actions_df.withColumn("reason", coalesce("reason", correction_reason))


def _mark_deleted(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return df.withColumn(_DELETED_FOR, coalesce(_DELETED_FOR, when(condition, reason)))
