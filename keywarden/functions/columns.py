"""Column and DataFrame helpers shared by the operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def column(name: str) -> Column:
    """Return a column by its exact name, quoted to allow keywords, dots and spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Return the named columns in order, without duplicates."""
    return [column(name) for name in dict.fromkeys(names)]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def any_null(names: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return any_of(col.isNull() for col in columns(names))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), lit(0)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 instead of null for empty input."""
    amount = column(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
