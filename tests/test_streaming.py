"""Tests for streaming jobs, run one micro-batch at a time with a simulated crash after each."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from keywarden import AuditError, ParquetDatabase, Reference, TableKeys
from keywarden.jobs import carrier, streams
from keywarden.operators.changes import ChangeLog
from keywarden.streaming import monitors, parents, routing
from keywarden.streaming.replay import BATCH_BYTES_SETTING, backfill
from tests.helpers import to_multiset, make_df, settings


def timestamp_at(hours):
    return datetime(2025, 1, 1) + timedelta(hours=hours)


class FileStreamSource:
    """A streaming source backed by a directory that batches are appended to as Parquet files."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, rows):
        make_df(self.spark, self.schema, rows).coalesce(1).write.parquet(
            self.folder, "append"
        )


def run_with_crash(start_query, store):
    """Run a query, delete its last checkpoint commit, and restart it to replay that batch."""
    start_query().awaitTermination()
    commits_dir = Path(store.path, "stream", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress["batchId"] == last_batch_id


@pytest.fixture
def references(spark):
    return [Reference("k", make_df(spark, "k int", [1, 2, 2, None]), "k")]


def test_reference_counts_accumulate_across_batches(spark, tmp_path, store, references):
    source = FileStreamSource(spark, tmp_path / "in", "k int")
    for batch, expected in [
        ([1, 2, None], (3, 1, 1, 66.6)),
        ([1, 1, 9], (6, 2, 1, 50.0)),
    ]:
        source.deliver(batch)
        run_with_crash(
            lambda: monitors.monitor_references(source.stream, references, store), store
        )
        assert to_multiset(store.latest("reference_counts")) == to_multiset(
            [("k", *expected)]
        )


def test_monitor_supports_processing_time_trigger(spark, tmp_path, store, references):
    source = FileStreamSource(spark, tmp_path / "in", "k int")
    query = monitors.monitor_references(
        source.stream, references, store, every="100 milliseconds"
    )
    try:
        for batch in ([1], [9]):
            source.deliver(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(store.latest("reference_counts")) == to_multiset(
        [("k", 2, 1, 0, 50.0)]
    )


@pytest.fixture
def counted_backfill(spark, tmp_path, store, references):
    """Create a four-file table and provide a function that backfills it and returns the row count."""
    source = FileStreamSource(
        spark, tmp_path / "t.parquet", "k int, seen timestamp_ntz"
    )
    for hour in range(4):
        source.deliver([(1, timestamp_at(hour)), (9, timestamp_at(hour + 0.5))])

    def run_backfill(
        start_query=partial(
            monitors.monitor_references, references=references, store=store
        )
    ):
        backfill(ParquetDatabase(spark, tmp_path), "t", "seen", start_query, store)
        return store.latest("reference_counts").first().row_count

    return run_backfill


def test_backfill_sizes_batches_in_bytes(spark, tmp_path, store, counted_backfill):
    file_size = max(ParquetDatabase(spark, tmp_path).files("t").values())
    with settings(spark, {BATCH_BYTES_SETTING: file_size}):
        assert counted_backfill() == 8
    counts = [
        store.latest("reference_counts", offset).first().row_count
        for offset in range(4)
    ]
    assert counts == [8, 6, 4, 2]


def test_interrupted_backfill_resumes_from_checkpoint(
    store, references, counted_backfill
):
    def start_once(stream):
        if "reference_counts" in store:
            raise InterruptedError
        return monitors.monitor_references(stream, references, store)

    with pytest.raises(InterruptedError):
        counted_backfill(start_once)
    assert counted_backfill() == counted_backfill() == 8


def test_backfill_rejects_rewritten_source_files(spark, tmp_path, counted_backfill):
    counted_backfill()
    rewritten_df = make_df(
        spark, "k int, seen timestamp_ntz", [(1, timestamp_at(0))] * 9
    )
    rewritten_df.write.parquet(str(tmp_path / "t.parquet"), "overwrite")
    with pytest.raises(AuditError, match="changed or gone"):
        counted_backfill()


def test_late_rows_update_their_event_time_window(spark, tmp_path, store, references):
    source = FileStreamSource(spark, tmp_path / "in", "k int, seen timestamp_ntz")
    for batch in (
        [(1, timestamp_at(0.5)), (1, timestamp_at(9000))],
        [(9, timestamp_at(0.9)), (1, None)],
    ):
        source.deliver(batch)
        run_with_crash(
            lambda: monitors.monitor_hourly_errors(
                source.stream, "seen", references, store
            ),
            store,
        )
    assert to_multiset(store.latest("hourly_verdicts")) == to_multiset(
        [
            (timestamp_at(0), 2, 1, 50.0, "N"),
            (timestamp_at(9000), 1, 0, 0.0, "Y"),
            (None, 1, 0, 0.0, "Y"),
        ]
    )


def test_duplicates_are_counted_across_batches(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path / "in", "a int, b int")
    table = TableKeys("t", ("a", "b"))
    for batch, expected in [
        ([(1, 1), (1, 2), (None, None)], (3, 1, 0, 33.3, "N")),
        ([(1, 1), (2, 2), (2, 2), (None, None), (1, None)], (8, 3, 3, 75.0, "N")),
    ]:
        source.deliver(batch)
        run_with_crash(
            lambda: monitors.monitor_primary_key(source.stream, table, store), store
        )
        assert to_multiset(store.latest("QM")) == to_multiset([("t", *expected)])


def test_rows_are_routed_exactly_once_including_duplicates(
    spark, tmp_path, store, references
):
    source = FileStreamSource(spark, tmp_path / "in", "note string, k int")
    for batch in ([("a", 1), ("b", 2), ("b", 2)], [("a", 1), ("c", None)]):
        source.deliver(batch)
        run_with_crash(
            lambda: routing.quarantine_stream(source.stream, references, store), store
        )
    assert to_multiset(store.history("accepted")) == to_multiset([("a", 1)] * 2)
    assert to_multiset(store.history("quarantine")) == to_multiset(
        [("b", 2, "k")] * 2 + [("c", None, "k")]
    )


def test_key_is_accepted_from_earliest_batch_only(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path / "in", "row_id int, k int")
    for batch in ([(11, 1), (12, 1), (13, None)], [(1, 1), (3, 2), (2, 2), (4, None)]):
        source.deliver(batch)
        run_with_crash(
            lambda: routing.enforce_unique_key(source.stream, ["k"], store), store
        )
    assert to_multiset(store.history("accepted")) == to_multiset([(11, 1), (2, 2)])
    assert to_multiset(store.history("rejected")) == to_multiset(
        [(12, 1, "duplicate"), (1, 1, "duplicate"), (3, 2, "duplicate")]
        + [(13, None, "null_key"), (4, None, "null_key")]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_replayed_scans_are_accepted_or_rejected_exactly_once(
    spark, awkward_dir, store
):
    (scans_df,) = carrier.read(spark, awkward_dir, "scans")
    for _ in range(2):
        results = streams.stream_enforce_unique_key(
            spark, awkward_dir, store.path
        ).collect()
    scan_no_by_row_id = dict(scans_df.select("row_id", "scan_no").dropna().collect())
    assert {row.scan_no: row.rejected_copies + 1 for row in results} == Counter(
        scan_no_by_row_id.values()
    )
    assert all(scan_no_by_row_id[row.row_id] == row.scan_no for row in results)
    rejected_df = store.history("rejected").drop("reject_reason")
    assert to_multiset(store.history("accepted")) + to_multiset(
        rejected_df
    ) == to_multiset(scans_df)


def test_alerts_are_deferred_until_parent_stream_passes_deadline(
    spark, tmp_path, store
):
    child_source = FileStreamSource(
        spark, tmp_path / "children", "row_id int, k int, seen timestamp_ntz"
    )
    parent_source = FileStreamSource(
        spark, tmp_path / "parents", "k int, seen timestamp_ntz"
    )

    def process_and_get_alert_ids(child_rows, parent_rows):
        child_source.deliver(child_rows)
        parent_source.deliver(parent_rows)
        reference = Reference("k", parent_source.stream, "k")
        grace_period = timedelta(hours=24)
        run_with_crash(
            lambda: parents.monitor_late_parents(
                child_source.stream, reference, "seen", grace_period, store
            ),
            store,
        )
        return sorted(alert.row_id for alert in store.history("alerts").collect())

    first_child_batch = [
        (1, 1, timestamp_at(0)),
        (2, 2, timestamp_at(0)),
        (3, None, timestamp_at(0)),
    ]
    assert (
        process_and_get_alert_ids(
            first_child_batch, [(7, timestamp_at(-9000)), (None, timestamp_at(24))]
        )
        == []
    )
    second_child_batch = [
        (4, 7, timestamp_at(30)),
        (5, 8, timestamp_at(30)),
        (6, 2, timestamp_at(30)),
    ]
    assert process_and_get_alert_ids(
        second_child_batch, [(1, timestamp_at(24)), (2, timestamp_at(24.5))]
    ) == [2, 3]
    for _ in range(2):
        alerts_df = parents.flush_pending_children(store)
        assert to_multiset(alerts_df) == to_multiset(
            [
                (2, 2, timestamp_at(24)),
                (3, None, timestamp_at(24)),
                (5, 8, timestamp_at(54)),
            ]
        )


@pytest.mark.usefixtures("any_compaction")
def test_violations_open_and_close_on_parent_changes(spark, tmp_path, store):
    source = FileStreamSource(
        spark, tmp_path / "in", "change_id bigint, op string, row_id int, k int"
    )
    reference = Reference(
        "k", make_df(spark, "row_id int, k int", [(1, 10), (2, 20), (3, 20)]), "k"
    )
    child_df = make_df(spark, "k int", [10, 10, 20, 30, None])
    change_log = ChangeLog(["k"])
    for batch, expected in [
        ([(2, "U", 3, 30), (5, "D", 1, None)], [(10, 0, 2, "orphan")]),
        ([(4, "U", 1, 10), (2, "U", 3, 30)], [(10, 0, 2, "orphan")]),
        ([(6, "I", 1, 10), (7, "U", 9, 20)], [(20, 2, 1, "ambiguous")]),
    ]:
        source.deliver(batch)
        run_with_crash(
            lambda: parents.track_parent_changes(
                source.stream, change_log, child_df, reference, store
            ),
            store,
        )
        assert to_multiset(parents.get_open_violations(store)) == to_multiset(expected)
