"""Data model for key constraints, and the validation errors raised before an audit reads rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

DEFAULT_THRESHOLD = 0.01


class AuditError(ValueError):
    """The declared keys cannot be checked against the given tables."""


class MissingTableError(AuditError):
    """A declared table is not in the database."""


class KeyTypeError(AuditError):
    """A key's type does not support equality or is not comparable with the referenced column."""


def check_threshold(threshold: float) -> None:
    """Raise ``AuditError`` if the threshold is negative or NaN."""
    if not threshold >= 0:
        raise AuditError(
            f"the threshold must be a fraction of 0 or more, not {threshold}"
        )


@dataclass(frozen=True)
class ForeignKey:
    """A single child column that references a column of a parent table."""

    column: str
    parent: str
    parent_column: str

    @property
    def target(self) -> str:
        return f"{self.parent}.{self.parent_column}"


@dataclass(frozen=True)
class TableKeys:
    """The primary and foreign keys of a table.

    ``skipped_keys`` are foreign keys that do not reference a primary-key column. They are not
    checked, but still count toward the table's references when its error rate is computed.
    """

    name: str
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    skipped_keys: tuple[ForeignKey, ...] = ()

    @property
    def foreign_key_count(self) -> int:
        return len(self.foreign_keys) + len(self.skipped_keys)

    @property
    def reference_columns(self) -> list[str]:
        """The distinct columns of the checked foreign keys."""
        return list(dict.fromkeys(fk.column for fk in self.foreign_keys))

    @property
    def key_columns(self) -> list[str]:
        """The distinct columns read by the checks, primary key first."""
        return list(dict.fromkeys([*self.primary_key, *self.reference_columns]))

    @property
    def self_keys(self) -> list[ForeignKey]:
        """The self-referencing foreign keys."""
        return [fk for fk in self.foreign_keys if fk.parent == self.name]

    @property
    def outward_keys(self) -> list[ForeignKey]:
        """The foreign keys that reference other tables."""
        return [fk for fk in self.foreign_keys if fk.parent != self.name]

    def only(self, *fk_columns: str) -> TableKeys:
        """Return a copy with the same primary key and only the given foreign keys, in that order."""
        fks_by_column = {fk.column: fk for fk in self.foreign_keys}
        selected_fks = tuple(fks_by_column[name] for name in fk_columns)
        return replace(self, foreign_keys=selected_fks, skipped_keys=())


Schema = Sequence[TableKeys]

# A strongly connected component of the foreign-key graph: tables that reference each other,
# directly or transitively. Most components contain a single table.
TableComponent = list[TableKeys]


def referenced_columns(schema: Schema, table: TableKeys) -> list[str]:
    """Return the columns of ``table`` referenced by the schema's foreign keys."""
    foreign_keys = (fk for child in schema for fk in child.foreign_keys)
    return list(
        dict.fromkeys(
            fk.parent_column for fk in foreign_keys if fk.parent == table.name
        )
    )


def topological_generations(schema: Schema) -> list[list[TableComponent]]:
    """Group the schema into generations of mutually independent components, parents first."""
    parents = {table.name: [fk.parent for fk in table.foreign_keys] for table in schema}
    components: dict[frozenset[str], TableComponent] = defaultdict(list)
    for table in schema:
        ancestors, frontier = {table.name}, {table.name}
        while (
            frontier := {
                parent for name in frontier for parent in parents.get(name, ())
            }
            - ancestors
        ):
            ancestors |= frontier
        components[frozenset(ancestors)].append(table)
    # Tables in a component share one ancestor set, which includes the tables themselves.
    # A child component's set is larger than its parent's.
    by_size = groupby(sorted(components, key=len), key=len)
    return [
        [components[ancestors] for ancestors in ancestor_sets]
        for _, ancestor_sets in by_size
    ]


def topological_sort(schema: Schema) -> list[TableComponent]:
    """Sort the schema's components so that each follows the components it references."""
    return [
        component
        for generation in topological_generations(schema)
        for component in generation
    ]


def iterate_to_fixed_point(
    component: TableComponent, visit: Callable[[TableKeys], object]
) -> None:
    """Call ``visit`` on each table until two consecutive passes return the same results."""
    previous = None
    while (current := [visit(table) for table in component]) != previous:
        previous = current
