"""Load a fact table with stable surrogate keys, so that each row joins to exactly one parent.

Each parent has a key table with one row per distinct natural key, plus key 0 for the unknown
member. Fact rows with a late-arriving parent get key 0 and are stored in a pending slice. A load
rewrites only that slice, never the resolved rows, and looks up only the keys it uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, grouping, lit, when

from keywarden.functions.columns import any_of, column, columns, union_all
from keywarden.model import ForeignKey, Tables
from keywarden.operators.ordered import with_running_sums
from keywarden.operators.skew import skew_join
from keywarden.plans.loads import LOAD, Load, changed_loads, single_load
from keywarden.session import run_concurrently
from keywarden.sources.keyed_state import KeyedState
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import Draft, ResultStore

UNKNOWN_KEY = 0

_PENDING = "waiting"
_FACT_ROWS = "_fact_rows"


@dataclass(frozen=True)
class SurrogateLoader:
    """Maintains the ``fact`` table in ``store``, adding a surrogate key for each of ``keys``.

    ``keys`` maps each surrogate key column to its foreign key. The column name is also the name of
    its key table. ``row_id`` must uniquely identify each fact row.
    """

    store: ResultStore
    fact: str
    keys: Mapping[str, ForeignKey]
    row_id: str = "row_id"

    def load(self, tables: Tables, load_id: str) -> None:
        """Atomically ingest one load of the fact table and its parents.

        New natural keys get the next surrogate keys in ascending order, and assigned keys never
        change. Replaying a load appends only the rows that were not already ingested.
        """
        self._open(tables)
        load = single_load(load_id, tables)
        if self._checksums().get(load_id) != load.checksum:
            self._take(load)

    def catch_up(self, tables: Tables, load_id: Column) -> None:
        """Ingest new loads and loads with added rows from ``tables``, in ``load_id`` order."""
        self._open(tables)
        tagged_tables = {
            name: df.withColumn(LOAD, load_id) for name, df in tables.items()
        }
        with scratch_scope():
            for load in changed_loads(tagged_tables, self._checksums()):
                self._take(load)

    def facts(self) -> DataFrame:
        return self.store.history(self.fact)

    def key_table(self, name: str) -> DataFrame:
        """Return the natural-to-surrogate key mapping ``name``. Null maps to ``UNKNOWN_KEY``."""
        return self.store.history(name)

    def _checksums(self) -> dict[str, str]:
        return dict(reversed(list(self.store.notes("load"))))

    def _open(self, tables: Tables) -> None:
        if self.fact in self.store:
            return
        unknown_keys = {name: lit(UNKNOWN_KEY).cast("bigint") for name in self.keys}
        one_row = self.store.spark.range(1, numPartitions=1)
        with self.store.draft() as draft:
            draft.create(self.fact, tables[self.fact].withColumns(unknown_keys).schema)
            for name, fk in self.keys.items():
                null_value = lit(None).cast(
                    tables[fk.parent].schema[fk.parent_column].dataType
                )
                unknown_member = one_row.select(
                    unknown_keys[name].alias(name), null_value.alias(fk.column)
                )
                _append_to_key_table(
                    KeyedState(self.store, [fk.column]),
                    draft,
                    name,
                    unknown_member,
                    UNKNOWN_KEY + 1,
                )

    def _take(self, load: Load) -> None:
        facts = load.tables[self.fact]
        if load.load_id in self._checksums():
            facts = facts.join(
                self.facts().select(column(self.row_id)), self.row_id, "anti"
            )
        facts = (
            self.store.latest_slice(self.fact, _PENDING)
            .drop(*self.keys)
            .unionByName(facts)
        )
        is_pending = any_of(
            column(fk.column).isNotNull() & (column(name) == UNKNOWN_KEY)
            for name, fk in self.keys.items()
        )
        with scratch_scope(), self.store.draft() as draft:
            value_counts = self._used_values(load, facts)
            key_tables = run_concurrently(
                self.store.spark,
                lambda name: self._extended(name, load, value_counts[name], draft),
                value_counts,
            )
            keyed_facts, resolved_slice = facts, f"settled-{self.store.version_count()}"
            for key_table, (name, fk) in zip(key_tables, self.keys.items()):
                keyed_facts = _with_surrogate_key(
                    keyed_facts, key_table, fk, value_counts[name]
                )
            draft.route(
                keyed_facts.fillna(UNKNOWN_KEY, list(self.keys)),
                to=lit(self.fact),
                tables={self.fact: keyed_facts.columns},
                slice_of=when(is_pending, _PENDING).otherwise(resolved_slice),
                slices=[_PENDING, resolved_slice],
            )
            draft.notes["load"] = [load.load_id, load.checksum]

    def _used_values(self, load: Load, facts: DataFrame) -> dict[str, DataFrame]:
        """For each key, count the fact rows per value found in the facts or the load's parent.

        All keys are counted in one pass, which is reused for lookups and hot key detection.
        """
        keys = self.keys.items()
        references = (column(fk.column).alias(name) for name, fk in keys)
        parents = (
            load.tables[fk.parent].select(column(fk.parent_column).alias(name))
            for name, fk in keys
        )
        combined = union_all(
            [facts.select(*references, lit(True).alias("_is_fact")), *parents]
        )
        key_cols = columns(self.keys)
        key_indexes = (
            when(grouping(col) == 0, index) for index, col in enumerate(key_cols)
        )
        counts = combined.groupingSets([[col] for col in key_cols], *key_cols).agg(
            count("_is_fact").alias(_FACT_ROWS), coalesce(*key_indexes).alias("_place")
        )
        staged = stage(counts, "_place").rows
        return {
            name: staged.filter(F.col("_place") == index).select(
                column(name).alias(fk.column), _FACT_ROWS
            )
            for index, (name, fk) in enumerate(keys)
        }

    def _extended(
        self, name: str, load: Load, value_counts: DataFrame, draft: Draft
    ) -> DataFrame:
        """Assign surrogate keys to new natural keys and return the mappings this load uses."""
        fk = self.keys[name]
        metadata = next(self.store.notes(f"key_table_{name}"))
        state = KeyedState(self.store, [fk.column], metadata["parts"])
        state = state.compacted(draft, f"{name}_merged", lambda df: df)
        natural_keys = load.tables[fk.parent].select(
            column(fk.parent_column).alias(fk.column)
        )
        existing_mappings = stage(
            state.matching(value_counts.filter(column(fk.column).isNotNull()))
        ).rows
        new_keys = (
            natural_keys.dropna()
            .distinct()
            .join(existing_mappings, fk.column, "anti")
            .withColumn("_one", lit(1))
        )
        numbered = with_running_sums(new_keys, "_one", [fk.column])
        surrogate_key = F.col("sum_before") + metadata["first_free"]
        new_mappings = stage(
            numbered.select(surrogate_key.alias(name), column(fk.column))
        )
        _append_to_key_table(
            state,
            draft,
            name,
            new_mappings.rows,
            metadata["first_free"] + new_mappings.row_count,
        )
        return union_all([existing_mappings, new_mappings.rows])


def _with_surrogate_key(
    facts: DataFrame, key_table: DataFrame, fk: ForeignKey, value_counts: DataFrame
) -> DataFrame:
    # Hot keys are identified by hash, and equal numbers of different widths hash differently.
    (fk_field,) = facts.select(column(fk.column)).schema.toNullable()
    counts = value_counts.withColumn(
        fk.column, column(fk.column).try_cast(fk_field.dataType)
    )
    return skew_join(facts, key_table, [fk.column], like=counts, counted_in=_FACT_ROWS)


def _append_to_key_table(
    state: KeyedState, draft: Draft, name: str, df: DataFrame, next_key: int
) -> None:
    parts = [*state.parts, state.write_part(draft, name, df)]
    draft.notes[f"key_table_{name}"] = {"parts": parts, "first_free": next_key}
