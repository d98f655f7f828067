"""Rerunning a stateful job after appending rows gives the same result as a single full run."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keywarden import AuditError
from keywarden.jobs import audits, carrier, repairs, streams
from keywarden.jobs.catalog import get_reference_sql
from tests.helpers import assert_matches_sql, to_multiset, run_sql

# A mid-month timestamp at which one feed's parcels for the day are only partially loaded.
CUT_SQL = """
    SELECT max(loaded_at) FROM parcels WHERE month(loaded_at) = 2 AND day(loaded_at) < 20
    GROUP BY feed, loaded_at::DATE ORDER BY count(DISTINCT loaded_at) DESC, 1 LIMIT 1
"""


@pytest.fixture
def whole_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def run_twice(spark, whole_dir, tmp_path, store):
    """Run a job on one initial file per table, then add two per incremental table and rerun it."""

    def run(job, *incremental_tables):
        pending, [(cutoff,)] = {}, run_sql(whole_dir, CUT_SQL)[1]
        for name in [
            *(table.name for table in carrier.CARRIER_SCHEMA),
            "account_changes",
        ]:
            rows = pq.read_table(f"{whole_dir}/{name}.parquet")
            table_dir = tmp_path / name
            if name in incremental_tables:
                has_loaded_at = "loaded_at" in rows.schema.names
                is_initial = (
                    pc.less(rows["loaded_at"], cutoff)
                    if has_loaded_at
                    else pc.equal(pc.bit_wise_and(rows["change_id"], 1), 0)
                )
                rows, pending[table_dir] = rows.filter(is_initial), rows.filter(
                    pc.invert(is_initial)
                )
                assert len(rows) and len(pending[table_dir])
            table_dir.mkdir()
            pq.write_table(rows, table_dir / "first.parquet")
        job(spark, str(tmp_path), store.path)
        for table_dir, rows in pending.items():
            pq.write_table(rows[:5], table_dir / "second.parquet")
            pq.write_table(rows[5:], table_dir / "third file.parquet")
        return job(spark, str(tmp_path), store.path)

    return run


@pytest.mark.parametrize(
    ("job", "growing"),
    [
        (streams.stream_fk_audit, "scans"),
        (streams.stream_pk_audit, "parcels"),
        (streams.stream_hourly_verdicts, "scans"),
        (streams.stream_quarantine, "scans"),
        (streams.stream_parent_changes, "account_changes"),
        (audits.audit_incremental, "scans shipments"),
        (repairs.load_with_surrogate_keys, "scans"),
    ],
)
def test_second_run_processes_appended_rows(run_twice, whole_dir, job, growing):
    assert_matches_sql(
        run_twice(job, *growing.split()), whole_dir, get_reference_sql(job)
    )


def test_keys_stay_unique_across_runs(run_twice, whole_dir):
    keys_df = run_twice(streams.stream_enforce_unique_key, "scans")
    duplicates_sql = (
        "SELECT scan_no, count(*) - 1 FROM scans WHERE scan_no IS NOT NULL GROUP BY ALL"
    )
    assert to_multiset(keys_df.drop("row_id")) == to_multiset(
        run_sql(whole_dir, duplicates_sql)[1]
    )


def test_new_rows_are_rejected_after_alerts_are_finalized(run_twice):
    with pytest.raises(AuditError, match="shipments grew"):
        run_twice(streams.stream_wait_for_parent, "shipments")


def test_quality_gate_reevaluates_days_with_new_rows(
    spark, run_twice, whole_dir, tmp_path, store
):
    verdicts_df = run_twice(audits.gate_load_batches, "parcels", "shipments")
    assert_matches_sql(verdicts_df, whole_dir, audits.GATE_LOAD_BATCHES_SQL)
    assert to_multiset(store.latest("verdicts", back=1)) - to_multiset(verdicts_df)
    (parcels_df,) = carrier.read(spark, whole_dir, "parcels")
    assert to_multiset(store.history("published")) + to_multiset(
        store.history("held")
    ) == to_multiset(parcels_df)

    (tmp_path / "parcels" / "first.parquet").unlink()
    with pytest.raises(AuditError, match="2025-02.*pass whole days"):
        audits.gate_load_batches(spark, str(tmp_path), store.path)
