"""Stage intermediate tables in shared storage so that they survive executor loss.

Loops and plans that reuse a result materialize it in the cluster's shared checkpoint folder. This
truncates the lineage and gives Spark accurate size statistics, so that the next join broadcasts
the result only if it really is small.
"""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from keywarden.sources.filesystem import UniqueFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_ACCUMULATED_PARTS = 16

_scope: ContextVar[list[UniqueFolder]] = ContextVar("scratch_scope")
_local_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if sc.applicationId not in _local_folders:
        folder = UniqueFolder(spark, f"file:{tempfile.gettempdir()}", "keywarden")
        folder.create()
        folder.remove_on_exit()
        _local_folders.setdefault(sc.applicationId, folder.path)
    return _local_folders[sc.applicationId]


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a uniquely named folder under this application's subfolder of the shared folder."""
    parent = f"{get_shared_folder(spark).rstrip('/')}/keywarden-{spark.sparkContext.applicationId}"
    return UniqueFolder(spark, parent, prefix)


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    measures: dict[str, Any]
    folder: UniqueFolder

    def discard(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def stage(rows: DataFrame, *partition_by: str, **measures: Column) -> Staged:
    """Materialize ``rows`` in the shared folder, computing the given aggregates in the same pass.

    The table is deleted when the enclosing :func:`scratch_scope` exits or, if there is none, when
    the application exits.
    """
    spark, scope = rows.sparkSession, _scope.get(None)
    folder = create_scratch_folder(spark, "stage")
    if scope is not None:
        scope.append(folder)
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    observed_df = rows.observe(observation, count("*").alias("_rows"), *metric_exprs)
    observed_df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    if scope is None:
        folder.remove_on_exit()
    metrics = dict(observation.get)
    row_count = metrics.pop("_rows")
    log.info(
        "Staged %d rows of %s in %s", row_count, ", ".join(rows.columns), folder.path
    )
    return Staged(
        spark.read.schema(rows.schema).parquet(folder.path), row_count, metrics, folder
    )


class StagedUnion:
    """A union of staged tables, filtered by ``kept``, that accumulates results across iterations.

    All parts are read in a single scan, so the query plan doesn't grow with each iteration. Adding
    a part may compact the earlier parts and delete their files.
    """

    def __init__(self, first: Staged, kept: Column | str = "true") -> None:
        self._parts, self._kept = [first], kept
        self.rows = first.rows.filter(kept)

    def add(self, part: Staged) -> None:
        if len(self._parts) >= _MAX_ACCUMULATED_PARTS:
            old_parts, self._parts = self._parts, [stage(self.rows)]
            for old_part in old_parts:
                old_part.discard()
        self._parts.append(part)
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        self.rows = reader.parquet(*(p.folder.path for p in self._parts)).filter(
            self._kept
        )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables staged inside the block when it exits.

    A lazy result may still read staged tables, so write or collect results inside the block.
    """
    staged_folders: list[UniqueFolder] = []
    token = _scope.set(staged_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in staged_folders:
            folder.remove()


def stage_result(compute: Callable[[], DataFrame]) -> Staged:
    """Stage the result of ``compute`` and delete any intermediate tables that it staged."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, compute())
