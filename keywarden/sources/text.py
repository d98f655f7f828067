"""Read text files into DataFrames with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, line_id, line_text)``.

    ``file_name`` is the file's full path and ``line_id`` is the 1-based line number. Lines are
    numbered within each split and offset by the line count of the file's preceding splits, which
    avoids sorting a large file in a single task.
    """
    split_keys = ["file_name", "_split_start"]
    lines = spark.read.text(str(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split_start"),
        col("value").alias("line_text"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("_split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, (cumulative_count - col("count")).alias("_earlier_lines"))
    )
    numbered_lines = lines.withColumn(
        "_order", monotonically_increasing_id()
    ).withColumn(
        "_number", row_number().over(Window.partitionBy(*split_keys).orderBy("_order"))
    )
    return numbered_lines.join(offsets, split_keys).select(
        "file_name",
        (col("_earlier_lines") + col("_number")).alias("line_id"),
        "line_text",
    )
