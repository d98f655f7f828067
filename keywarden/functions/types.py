"""Checks for supported key types and type compatibility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from keywarden.functions.columns import any_of

# Spark widens types within each of these families without parsing values.
_SPARK_TYPE_FAMILIES = (
    NumericType,
    (StringType, CharType, VarcharType),
    (DateType, TimestampType, TimestampNTZType),
)

# Numeric and string type names used in relational catalog exports.
SQL_TYPE_FAMILIES = (
    ("smallint", "integer", "bigint", "numeric"),
    ("char", "varchar", "text"),
)


def supports_equality(data_type: DataType) -> bool:
    """Return whether Spark can group and join on the type: no maps or variants at any depth."""
    if isinstance(data_type, ArrayType):
        return supports_equality(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(supports_equality(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def can_compare(left: DataType, right: DataType) -> bool:
    """Return whether two types can be safely compared for equality.

    Comparing strings with numbers is unsafe: '01' would match 1, and 'x' would fail mid-job.
    """
    if not (supports_equality(left) and supports_equality(right)):
        return False
    if isinstance(left, NullType) or isinstance(right, NullType):
        return True
    return left.simpleString() == right.simpleString() or any(
        isinstance(left, family) and isinstance(right, family)
        for family in _SPARK_TYPE_FAMILIES
    )


def get_lossless_type_family(data_type: DataType) -> str:
    """Return a family name shared by types that widen losslessly to a common type."""
    return (
        "integer" if isinstance(data_type, IntegralType) else data_type.simpleString()
    )


def same_sql_family(left: Column, right: Column) -> Column:
    """Return true if two lowercase SQL type names are both numeric or both string types."""
    return any_of(
        left.isin(*family) & right.isin(*family) for family in SQL_TYPE_FAMILIES
    )
