"""Infer keys for a database that has no declarations, then audit it.

Profiling alone gives false positives: a weight and a timestamp can be unique together, and small
integers match any sequential ID. So the data only determines the candidates, and schema conventions
choose among them: key columns come first in a table, and a foreign key is named after its target.
The result is a proposal, written as a declaration file for someone who knows the database to review.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from keywarden.model import (
    DEFAULT_THRESHOLD,
    AuditError,
    ForeignKey,
    Schema,
    TableKeys,
    Tables,
)
from keywarden.operators.discovery import candidate_foreign_keys, candidate_keys
from keywarden.plans.audit import run_audit
from keywarden.session import run_concurrently
from keywarden.sources.filesystem import Folder
from keywarden.sources.store import ResultStore
from keywarden.sources.tables import open_tables

# Primary key search limits: the number of leading columns to consider, and the maximum key width.
LEADING_COLUMNS = 4
MAX_KEY_COLUMNS = 3


def audit_undeclared(
    database: Tables,
    store: ResultStore,
    ignored: Collection[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Infer the keys, publish them as a declaration file, and audit the database against it.

    The file's path is recorded in the store's 'declarations' note.
    """
    tables = open_tables(store.spark, database, list(database))
    text = format_declarations(infer_schema(store.spark, tables, ignored), tables)
    with store.draft() as draft:
        folder = Folder(store.spark, f"{store.path}/{draft.folder}")
        folder.write_text("keys.txt", text)
        draft.notes["declarations"] = f"{folder.path}/keys.txt"
    return run_audit(tables, next(store.notes("declarations")), store, threshold)


def infer_schema(
    spark: SparkSession,
    tables: Tables,
    ignored: Collection[str] = (),
    tolerance: float = 0.15,
) -> list[TableKeys]:
    """Infer each table's most likely keys, allowing a violation rate of up to ``tolerance``.

    ``ignored`` lists columns to exclude, such as row numbers that storage already keeps unique.
    """
    eligible_cols = {
        name: _key_like_columns(df, ignored) for name, df in tables.items()
    }
    inferred_keys = run_concurrently(
        spark,
        lambda t: _infer_primary_key(tables[t], eligible_cols[t], tolerance),
        tables,
    )
    primary_keys = dict(zip(tables, inferred_keys))
    name_matches = [
        (child, ForeignKey(name, parent, key[0]))
        for child in tables
        for name in eligible_cols[child]
        for parent, key in primary_keys.items()
        if key and (name,) != primary_keys[child] and (child, name) != (parent, key[0])
        if _is_named_after(name, parent, key[0])
    ]
    # When tables share a key column, treat the one with the shortest primary key as the parent.
    name_matches.sort(key=lambda pair: len(primary_keys[pair[1].parent]))
    foreign_keys = {}
    for child, fk in _filter_by_containment(tables, name_matches, tolerance):
        if (fk.parent, fk.parent_column) not in foreign_keys:
            foreign_keys.setdefault((child, fk.column), fk)
    return [
        TableKeys(
            name,
            key,
            tuple(
                foreign_keys[name, c]
                for c in eligible_cols[name]
                if (name, c) in foreign_keys
            ),
        )
        for name, key in primary_keys.items()
    ]


def format_declarations(schema: Schema, tables: Tables) -> str:
    """Format ``schema`` as a declaration file, including non-key columns with simple names."""
    lines = []
    for table in schema:
        if not all(map(_is_simple_identifier, [table.name, *table.key_columns])):
            raise AuditError(
                f"a declaration file cannot name {table.name} and its keys"
            )
        entries = (
            name
            + "(pk)" * (name in table.primary_key)
            + "".join(
                f"(fk:{fk.target})" for fk in table.foreign_keys if fk.column == name
            )
            for name in filter(_is_simple_identifier, tables[table.name].columns)
        )
        lines.append(f"{table.name} ({', '.join(entries)})\n")
    return "".join(lines)


def _is_simple_identifier(name: str) -> bool:
    return name.replace("_", "a").isalnum()


def _key_like_columns(df: DataFrame, ignored: Collection[str]) -> list[str]:
    def is_key_type(data_type: DataType) -> bool:
        is_integral_decimal = isinstance(data_type, DecimalType) and not data_type.scale
        return is_integral_decimal or isinstance(
            data_type, (IntegralType, StringType, DateType)
        )

    names = (field.name for field in df.schema if is_key_type(field.dataType))
    return [
        name for name in names if name not in ignored and _is_simple_identifier(name)
    ]


def _infer_primary_key(
    df: DataFrame, eligible_cols: Sequence[str], tolerance: float
) -> tuple[str, ...]:
    """Return the passing candidate key whose last column comes earliest in the table.

    Ties prefer a single-column key, then the key with the fewest duplicate rows.
    """
    if not eligible_cols:
        return ()
    candidates_df = candidate_keys(
        df, eligible_cols[:LEADING_COLUMNS], MAX_KEY_COLUMNS, tolerance
    )
    passing_keys = (
        candidates_df.filter("passes")
        .select(split("key_columns", ","), "surplus_rows")
        .collect()
    )
    ranked_keys = (
        (eligible_cols.index(key[-1]), len(key) > 1, duplicates, len(key), key)
        for key, duplicates in passing_keys
    )
    return tuple(min(ranked_keys, default=[()])[-1])


def _is_named_after(name: str, parent: str, target: str) -> bool:
    """Return whether ``name`` is or ends in ``target``. A bare 'id' needs the table name prefix."""
    name, parent, target = name.lower(), parent.lower(), target.lower()
    stems = [parent, parent.removesuffix("s")]
    suffixes = [f"{stem}_id" for stem in stems] if target == "id" else [target]
    return any(f"_{name}".endswith(f"_{suffix}") for suffix in suffixes)


def _filter_by_containment(
    tables: Tables, candidates: Sequence[tuple[str, ForeignKey]], tolerance: float
) -> list[tuple[str, ForeignKey]]:
    """Keep the (child, foreign key) pairs whose values exist in the parent, within tolerance."""
    if not candidates:
        return []
    child_cols = [(child, fk.column) for child, fk in candidates]
    parent_cols = list(
        dict.fromkeys((fk.parent, fk.parent_column) for _, fk in candidates)
    )
    matches_df = candidate_foreign_keys(
        tables, child_cols, parent_cols, round(100 * (1 - tolerance))
    )
    contained_pairs = {
        tuple(row) for row in matches_df.select("child", "parent").collect()
    }
    return [
        (child, fk)
        for child, fk in candidates
        if (f"{child}.{fk.column}", fk.target) in contained_pairs
    ]
