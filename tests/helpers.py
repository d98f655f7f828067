"""Test helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    struct = StructType.fromDDL(schema)
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(struct.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, so that comparisons ignore order but count duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    column_names, rows = run_sql(data_dir, query)
    assert result.columns == column_names
    actual = to_multiset(result)
    expected = to_multiset(rows)
    extra = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert actual == expected, f"only from Spark: {extra}; only from SQL: {missing}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Count input and shuffle-read records for the block's jobs. Counts are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, and those read no records.
        if tracker.getStageInfo(stage_id):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                scanned=attempt.inputRecords(), shuffled=attempt.shuffleReadRecords()
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
