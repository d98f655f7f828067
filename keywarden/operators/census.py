"""Key frequencies: how often each key value occurs in each of several tables.

These frequencies support all count-based key checks without a join. The key columns of the parent
table and all referencing tables are unioned and aggregated once, with parallelism scaled to the
data. Hot keys are pre-aggregated map-side, so even a value on a third of all rows is shuffled as
one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keywarden.operators.grouping import aggregate_by


def key_frequencies(sources: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Return one row per distinct key, including nulls, with one count column per source.

    Each source must contain only the key columns, in order; ``key`` gives their output names.
    """
    tagged_dfs = (
        df.selectExpr("*", str(index)) for index, df in enumerate(sources.values())
    )
    union_df = reduce(lambda acc, df: acc.union(df), tagged_dfs).toDF(*key, "_source")
    count_exprs = [
        expr(f"count_if(_source = {index})").alias(name)
        for index, name in enumerate(sources)
    ]
    return aggregate_by(union_df, key, *count_exprs)
