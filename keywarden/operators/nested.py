"""Check keys inside the structs and arrays of nested documents, addressed by a dotted path.

A path yields one *item* for every value it reaches, including nulls. A null struct yields a null
item; a null or empty array yields none. Items are then validated like the rows of a flat table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    explode,
    expr,
    flatten,
    lit,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from keywarden.functions.columns import column, total, union_all
from keywarden.functions.rates import percent
from keywarden.model import DEFAULT_THRESHOLD, AuditError
from keywarden.operators.referential import Reference
from keywarden.operators.scoring import threshold_verdict


@dataclass(frozen=True)
class PathKey:
    """A path whose items must be non-null and unique, across all documents or within each one."""

    path: str
    per_document: bool = False


def audit_paths(
    documents: DataFrame,
    keys: Sequence[PathKey],
    references: Sequence[Reference] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``(path, role, items, errors, error_rate, OK)`` for each key and reference.

    The ``column`` of a reference is its path. Each check reads only its own leaf field, and
    per-document keys are checked without a shuffle.
    """
    checks = [(key.path, "pk", _key_errors(documents, key)) for key in keys]
    checks += [
        (ref.column, "fk", _reference_errors(documents, ref)) for ref in references
    ]
    if not checks:
        raise AuditError("no key is declared")
    totals = union_all(
        counts.agg(
            lit(path).alias("path"),
            lit(role).alias("role"),
            *(total(name).alias(name) for name in ("items", "errors")),
        )
        for path, role, counts in checks
    )
    metrics = totals.withColumn("error_rate", percent(col("errors"), col("items")))
    return threshold_verdict(metrics, threshold, ["error_rate"])


def explode_path(documents: DataFrame, path: str) -> DataFrame:
    """Explode a path into one row per item, in a ``value`` column."""
    df, value = documents, None
    for name, array_depth in _resolve_path(documents.schema, path):
        value = column(name) if value is None else value[name]
        for _ in range(array_depth):
            df = df.select(explode(value).alias("value"))
            value = col("value")
    return df.select(value.alias("value"))


def _resolve_path(data_type: DataType, path: str) -> list[tuple[str, int]]:
    """Return the name and array nesting depth of each field along a path."""
    segments = []
    for name in path.split("."):
        fields = data_type.fields if isinstance(data_type, StructType) else ()
        field = next((f for f in fields if f.name.lower() == name.lower()), None)
        if field is None:
            raise AuditError(f"the documents have no field {name} on the path {path}")
        data_type, array_depth = field.dataType, 0
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
            array_depth = array_depth + 1
        segments.append((field.name, array_depth))
    return segments


def _flatten_items(documents: DataFrame, path: str) -> Column:
    """Return each document's items as a flat array."""
    value, depth = None, 0
    for name, array_depth in _resolve_path(documents.schema, path):
        value = column(name) if value is None else value[name]
        depth = depth + array_depth
        while depth > 1:
            value = flatten(array_compact(value))
            depth = depth - 1
    return value if depth else array(value)


def _key_errors(documents: DataFrame, key: PathKey) -> DataFrame:
    if key.per_document:
        flattened = documents.select(_flatten_items(documents, key.path).alias("own"))
        num_items, num_non_null, num_distinct = (
            array_size(arr)
            for arr in ("own", array_compact("own"), array_distinct("own"))
        )
        return flattened.select(
            num_items.alias("items"),
            (2 * num_items - num_non_null - num_distinct).alias("errors"),
        )
    counts = (
        explode_path(documents, key.path)
        .groupBy("value")
        .agg(count("*").alias("items"))
    )
    return counts.withColumn("errors", expr("items - 1 + if(value IS NULL, items, 0)"))


def _reference_errors(documents: DataFrame, reference: Reference) -> DataFrame:
    child = explode_path(documents, reference.column).toDF(reference.column)
    return reference.matched(reference.child_keys(child)).selectExpr(
        "child_rows AS items", "if(parent_rows = 1, 0, child_rows) AS errors"
    )
