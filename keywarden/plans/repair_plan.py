"""Plan a small set of deletes, key corrections and parent inserts so every table passes its audit.

Finding the minimum is a set-cover problem, so the planner is greedy. It works on copies of the key
columns, prefers repairs that fix the most errors per changed row, and selects only as many as are
needed to bring each table within the threshold:

1. Repair parents. Inserting a missing parent or deduplicating an existing one fixes all rows that
   reference it at once. Rows that share only part of their primary key are not duplicates: they
   are retained, and all but the first are assigned a unique value.
2. Delete rows with a null or duplicate primary key.
3. Repair individual references: correct the spelling if exactly one parent matches, otherwise map
   them to the parent's unknown member. A row is deleted instead if the reference is part of its
   primary key, or if deleting it fixes several references and nothing references the row. A
   reference that is ambiguous only because it targets a partial key is changed as a last resort.

The copies are then audited and the last two steps repeat until all tables pass, so any returned
plan has been verified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from keywarden.functions.columns import any_of, column, columns, count_true, union_all
from keywarden.functions.rates import exceeds_threshold
from keywarden.functions.text import normalize_code
from keywarden.model import (
    DEFAULT_THRESHOLD,
    AuditError,
    ForeignKey,
    Schema,
    TableKeys,
    Tables,
)
from keywarden.operators.checks import KeyDomain, key_counts, key_domains, table_counts
from keywarden.operators.entity import pk_violation_rows
from keywarden.operators.ordered import with_running_sums
from keywarden.operators.referential import bind_references, with_parent_counts
from keywarden.operators.scoring import error_rates
from keywarden.operators.spelling import normalized_key_matches
from keywarden.plans.audit import Declarations, prepare
from keywarden.plans.working_copy import ROW, WorkingCopy
from keywarden.session import run_concurrently
from keywarden.sources.scratch import Staged, stage

_KINDS = _ENTITY, _REFERENTIAL = "entity", "referential"

# A foreign key target: (parent table, parent column).
_Target = tuple[str, str]


def plan_repairs(
    spark: SparkSession,
    database: Tables,
    declarations: Declarations,
    threshold: float = DEFAULT_THRESHOLD,
    row_id: str = "row_id",
    optional: Collection[str] = (),
    thin_partial_keys: bool = False,
) -> DataFrame:
    """Return a repair plan with one row per action, without modifying the database.

    ``action`` is 'delete_row', 'correct_key' (update ``column_name`` from ``old_value`` to
    ``new_value``) or 'add_parent'. ``row_key`` holds the row's key columns as JSON; for a table
    without ``row_id``, the action applies to any one row with those values. Actions on the same
    row of a table share a ``row_no``.

    ``reason`` is 'bad_primary_key', 'broken_reference', 'missing_parent', 'repeated_parent' or
    'shared_target'. Review 'shared_target' actions: when children reference only part of a
    composite key, they re-key valid rows to avoid deleting them, and correcting the declaration is
    usually the better fix. With ``thin_partial_keys`` those rows are deleted instead.

    Nulls in the ``optional`` foreign keys, given as 'table.column', are valid and left unchanged.
    """
    tables, declared_schema = prepare(spark, database, declarations)
    schema = [table for table in declared_schema if table.key_columns]
    if not schema:
        raise AuditError("no key is declared")
    foreign_keys = {
        f"{table.name}.{fk.column}" for table in schema for fk in table.foreign_keys
    }
    if unknown := set(optional) - foreign_keys:
        raise AuditError(
            f"optional foreign keys not found: {', '.join(sorted(unknown))}"
        )
    copies = run_concurrently(
        spark, lambda table: WorkingCopy(tables[table.name], table, row_id), schema
    )
    copies_by_name = {copy.table.name: copy for copy in copies}
    search = _RepairSearch(
        spark, schema, copies_by_name, threshold, optional, thin_partial_keys
    )
    search.audit()
    search.mend_parents()
    while any(search.excess.values()):
        previous_state = search.standing
        search.delete_bad_keys()
        search.mend_references()
        search.audit()
        if search.standing == previous_state:
            if not search.may_correct:
                raise AuditError(
                    f"the repair plan has stalled with these errors: {search.excess}"
                )
            # Fall back to deletes when an unknown member cannot be made unique.
            search.may_correct = False
    return union_all(copy.actions() for copy in copies)


class _RepairSearch:
    """Generates, scores and applies repairs for the tables that failed the last audit.

    ``excess`` holds each failing table's error count above the threshold. A candidate repair is a
    row with the ``table_name`` it benefits, its ``gain`` towards passing, its ``cost`` in rows
    changed, and a numeric tiebreaker.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: Schema,
        copies: Mapping[str, WorkingCopy],
        threshold: float,
        optional: Collection[str],
        thin_partial_keys: bool,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.copies = copies
        self.threshold = threshold
        self.optional = optional
        self.thin_partial_keys = thin_partial_keys
        self.with_unknown_member: set[_Target] = set()
        self.may_correct = True
        self.excess: dict[str, dict[str, float]] = {}
        self._audits: dict[tuple, Row] = {}

    @property
    def tables(self) -> Tables:
        return {name: copy.live for name, copy in self.copies.items()}

    @property
    def standing(self) -> tuple:
        """The excess errors and row counts, compared between iterations to detect progress."""
        return self.excess, [copy.row_count for copy in self.copies.values()]

    def audit(self) -> None:
        """Audit the working copies and record the excess errors of each failing table.

        Results are cached until the table or one of its parents changes.
        """

        def cache_key(table: TableKeys) -> tuple:
            names = [table.name, *(fk.parent for fk in table.foreign_keys)]
            return table.name, *(self.copies[name].revision for name in names)

        stale = {
            table.name: table
            for table in self.schema
            if cache_key(table) not in self._audits
        }
        if stale:
            is_optional = concat_ws(".", "table_name", "key_columns").isin(
                *self.optional
            )
            allowed_nulls = when(
                is_optional & (col("role") == "fk"), col("null_rows")
            ).otherwise(0)
            counts = key_counts(self.tables, list(stale.values()))
            counts = counts.withColumn("orphans", col("orphans") - allowed_nulls)
            rates = error_rates(table_counts(counts))
            failure_flags = {
                kind: exceeds_threshold(col(f"{kind}Error"), self.threshold)
                for kind in _KINDS
            }
            for row in rates.withColumns(failure_flags).collect():
                self._audits[cache_key(stale[row.table_name])] = row
        results = [self._audits[cache_key(table)] for table in self.schema]
        self.excess = {
            kind: {
                row.table_name: row[f"{kind}_errors"]
                - self._allowance(row.table_name, kind)
                for row in results
                if row[kind]
            }
            for kind in _KINDS
        }

    def mend_parents(self) -> None:
        """Ensure exactly one parent row for the key values that cause the most violations."""
        failing = self._failing(_REFERENTIAL)
        if not failing:
            return
        referenced_domains = [
            domain for domain in key_domains(self.tables, failing) if domain.referrers
        ]
        domains = {
            f"value_of_{index}": domain
            for index, domain in enumerate(referenced_domains)
        }
        selected = self._choose(
            union_all(
                self._parent_moves(domain, name) for name, domain in domains.items()
            ),
            self.excess[_REFERENTIAL],
            grown=collect_set("adds_to"),
        )
        tables_with_inserts = [
            table for table in self.schema if table.name in selected.measures["grown"]
        ]
        target_values = [
            ((domain.table, *domain.key), selected.rows.select(n))
            for n, domain in domains.items()
        ]
        self._give_one_parent_each(
            target_values,
            [fk for table in tables_with_inserts for fk in table.foreign_keys],
        )
        for name, fixed_errors in _sum_per_table(selected.rows, "gain").items():
            self.excess[_REFERENTIAL][name] = max(
                self.excess[_REFERENTIAL][name] - fixed_errors, 0
            )
        self._finish(selected)

    def delete_bad_keys(self) -> None:
        """Delete rows with a null or duplicate primary key, prioritizing keys that are both."""
        failing = self._failing(_ENTITY)
        if not failing:
            return
        candidates, excess = self._weigh(self._deletion_moves, failing, _ENTITY)
        failing = [table for table in failing if table.name in excess]
        # The next step may delete rows too, and a smaller table is allowed fewer errors.
        excess_with_margin = {
            name: errors + 2 * self.threshold * self.excess[_REFERENTIAL].get(name, 0)
            for name, errors in excess.items()
        }
        selected = self._choose(candidates, excess_with_margin)
        self._for_each(
            failing,
            lambda copy: copy.edit(
                _repairs_for_table(selected, copy.table), "bad_primary_key", {}
            ),
        )
        self._finish(selected)

    def mend_references(self) -> None:
        """Correct individual foreign key violations, or delete the rows that contain them."""
        failing = self._failing(_REFERENTIAL)
        if not failing:
            return
        candidates, excess = self._weigh(self._reference_moves, failing, _REFERENTIAL)
        failing = [table for table in failing if table.name in excess]
        selected = self._choose(
            candidates,
            excess,
            corrected=collect_set(concat("table_name", lit("."), "column_name")),
        )
        corrected_fks = {
            table.name: [
                fk
                for fk in table.foreign_keys
                if f"{table.name}.{fk.column}" in selected.measures["corrected"]
            ]
            for table in failing
        }

        def apply_repairs(copy: WorkingCopy) -> None:
            corrections = self._spellings(
                copy.table.name, corrected_fks[copy.table.name]
            )
            copy.edit(
                _repairs_for_table(selected, copy.table),
                "broken_reference",
                corrections,
            )

        self._for_each(failing, apply_repairs)
        self._give_one_parent_each(
            [], [fk for keys in corrected_fks.values() for fk in keys]
        )
        self._finish(selected)

    def _parent_moves(self, domain: KeyDomain, value_column: str) -> DataFrame:
        """Return the cost and gain of ensuring a single parent, per child table and key value."""
        values = (
            domain.census(self.tables)
            .toDF(value_column, *domain.count_columns)
            .dropna()
        )
        value = col(value_column)
        parent_count = col("own_rows")
        if isinstance(values.schema[value_column].dataType, StringType):
            # Inserting a placeholder for a misspelled value would create near-duplicate parent keys.
            normalized_keys = values.filter(parent_count > 0).select(
                normalize_code(value).alias("known")
            )
            is_misspelled = (parent_count == 0) & (
                normalize_code(value) == col("known")
            )
            values = values.join(normalized_keys, is_misspelled, "anti")
        gains = [
            struct(lit(child.name).alias("table_name"), col(count_column).alias("gain"))
            for (child, _), count_column in zip(
                domain.referrers, domain.count_columns[1:]
            )
        ]
        candidates = values.filter(parent_count != 1).select(
            inline(array(*gains)),
            F.abs(parent_count - 1).alias("cost"),
            lit(False).alias("last_resort"),
            xxhash64(value).alias(ROW),
            when(parent_count == 0, domain.table).alias("adds_to"),
            value,
        )
        unused_value = self.copies[domain.table].spare_value(*domain.key)
        if self._is_protected(domain.table, *domain.key) and unused_value is None:
            candidates = candidates.filter(col("adds_to").isNotNull())
        return candidates.filter(col("gain") >= col("cost"))

    def _is_protected(self, parent: str, parent_column: str) -> bool:
        """Return whether rows sharing a ``parent_column`` value are valid and must be retained."""
        return not self.thin_partial_keys and self.copies[parent].table.primary_key != (
            parent_column,
        )

    def _deletion_moves(self, table: TableKeys) -> DataFrame:
        errors = count_true(columns(["is_null_key", "is_surplus"]))
        pk_violations = pk_violation_rows(
            self.tables[table.name], table.primary_key, ROW
        )
        # Deleting a row also lowers the number of errors the table is allowed.
        return _build_row_repairs(
            pk_violations, table, errors, gain=errors - self.threshold
        )

    def _reference_moves(self, table: TableKeys) -> DataFrame:
        references = bind_references(table.foreign_keys, self.tables)
        df, parent_counts = with_parent_counts(
            self.tables[table.name], references, [ROW]
        )
        violations, partial_key_ambiguities = [], []
        for fk, parent_count in zip(table.foreign_keys, parent_counts):
            is_allowed_null = column(fk.column).isNull() & (
                f"{table.name}.{fk.column}" in self.optional
            )
            violations.append((fk.column, ~is_allowed_null & (parent_count != 1)))
            if self._is_protected(fk.parent, fk.parent_column):
                partial_key_ambiguities.append(parent_count > 1)
        violation_count = count_true(is_invalid for _, is_invalid in violations)
        deletion_gain = violation_count - self.threshold * table.foreign_key_count
        immutable_columns = table.primary_key if self.may_correct else table.key_columns
        should_delete = any_of(
            is_invalid for name, is_invalid in violations if name in immutable_columns
        )
        if all(
            fk.parent != table.name
            for other in self.schema
            for fk in other.foreign_keys
        ):
            should_delete |= deletion_gain > 1
        invalid_columns = array_compact(
            array(*(when(is_invalid, name) for name, is_invalid in violations))
        )
        return _build_row_repairs(
            df.filter(violation_count > 0),
            table,
            errors=when(should_delete, violation_count).otherwise(1),
            gain=when(should_delete, deletion_gain).otherwise(1.0),
            corrected=explode_outer(when(~should_delete, invalid_columns)),
            last_resort=count_true(partial_key_ambiguities) == violation_count,
        )

    def _spellings(
        self, table_name: str, foreign_keys: Sequence[ForeignKey]
    ) -> dict[str, DataFrame | None]:
        """Return spelling corrections per column, or None if it is non-string or has multiple parents."""
        df = self.tables[table_name]
        fk_columns = [fk.column for fk in foreign_keys]
        corrections = dict.fromkeys(fk_columns)
        for reference in bind_references(foreign_keys, self.tables):
            is_string = isinstance(df.schema[reference.column].dataType, StringType)
            if is_string and fk_columns.count(reference.column) == 1:
                corrections[reference.column] = normalized_key_matches(df, reference)
        return corrections

    def _give_one_parent_each(
        self,
        target_values: Iterable[tuple[_Target, DataFrame]],
        unknown_member_fks: Iterable[ForeignKey],
    ) -> None:
        """Ensure one parent row per target value and per unknown member of the given foreign keys.

        An unknown member is itself a row, so its foreign keys recursively need unknown members.
        """
        values_by_target = defaultdict(list)
        for target, df in target_values:
            values_by_target[target].append(df)
        pending = list(unknown_member_fks)
        while pending:
            fk = pending.pop()
            target = (fk.parent, fk.parent_column)
            parent = self.copies[fk.parent]
            if target not in self.with_unknown_member:
                self.with_unknown_member.add(target)
                values_by_target[target].append(parent.unknown_member(fk.parent_column))
                pending += parent.table.foreign_keys

        def ensure_unique_parents(copy: WorkingCopy) -> None:
            for (name, key), parts in values_by_target.items():
                if name == copy.table.name:
                    values = union_all(part.toDF("value") for part in parts)
                    copy.keep_one_row_each(
                        key, values, not self._is_protected(name, key)
                    )

        self._for_each(self.schema, ensure_unique_parents)

    def _weigh(
        self,
        find_candidates: Callable[[TableKeys], DataFrame],
        tables: Schema,
        kind: str,
    ) -> tuple[DataFrame, dict[str, float]]:
        """Return candidate repairs for all errors of ``kind``, and the excess errors per table."""
        candidates = stage(
            union_all(run_concurrently(self.spark, find_candidates, tables))
        ).rows
        excess = {
            name: errors - self._allowance(name, kind)
            for name, errors in _sum_per_table(candidates, "errors").items()
            if errors * 100.0 / self._base(name, kind) > self.threshold * 100
        }
        return candidates, excess

    def _choose(
        self, candidates: DataFrame, excess: Mapping[str, float], **measures: Column
    ) -> Staged:
        """Select repairs by descending gain-to-cost ratio until each table's excess is covered."""
        gain = col("gain")
        prior_gain = col("sum_before")
        table_name = col("table_name")
        required_gain = coalesce(
            *(when(table_name == n, errors) for n, errors in excess.items()), lit(0)
        )
        eligible = candidates.filter((gain > 0) & table_name.isin(*excess))
        ranked = eligible.withColumn("rank", -gain / col("cost"))
        cumulative = with_running_sums(
            ranked, "gain", ["last_resort", "rank", ROW], ["table_name"]
        )
        return stage(
            cumulative.filter((prior_gain < required_gain) | (prior_gain == 0)),
            **measures,
        )

    def _base(self, table_name: str, kind: str) -> int:
        """Return the error rate denominator: the table's row count or reference count."""
        copy = self.copies[table_name]
        return copy.row_count * (1 if kind == _ENTITY else copy.table.foreign_key_count)

    def _allowance(self, table_name: str, kind: str) -> float:
        return self.threshold * self._base(table_name, kind)

    def _failing(self, kind: str) -> list[TableKeys]:
        return [table for table in self.schema if table.name in self.excess[kind]]

    def _for_each(
        self, tables: Schema, update_fn: Callable[[WorkingCopy], None]
    ) -> None:
        run_concurrently(
            self.spark, update_fn, [self.copies[table.name] for table in tables]
        )

    def _finish(self, selected: Staged) -> None:
        selected.discard()
        for copy in self.copies.values():
            copy.discard_earlier_versions()


def _build_row_repairs(
    df: DataFrame,
    table: TableKeys,
    errors: Column,
    gain: Column,
    corrected: Column | None = None,
    last_resort: Column | bool = False,
) -> DataFrame:
    """Build candidate repairs that each correct one column, or delete the row if none is given."""
    corrected = lit(None).cast("string") if corrected is None else corrected
    return df.select(
        lit(table.name).alias("table_name"),
        errors.alias("errors"),
        gain.alias("gain"),
        lit(1).alias("cost"),
        lit(last_resort).alias("last_resort"),
        ROW,
        corrected.alias("column_name"),
    )


def _repairs_for_table(selected: Staged, table: TableKeys) -> DataFrame:
    return selected.rows.filter(col("table_name") == table.name)


def _sum_per_table(repairs: DataFrame, value_column: str) -> dict[str, float]:
    return dict(repairs.groupBy("table_name").sum(value_column).collect())
