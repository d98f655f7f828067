"""A resumable audit that checkpoints each table and skips completed tables on restart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keywarden.model import DEFAULT_THRESHOLD, AuditError, Tables
from keywarden.operators.checks import check_log, key_counts, table_counts
from keywarden.operators.scoring import REPORT_COLUMNS, build_report
from keywarden.plans.audit import CHECK_LOG, KEY_COUNTS, REPORT, Declarations, prepare
from keywarden.sources.store import ResultStore

RUN = "finished_in_run"


def resume_audit(
    database: Tables,
    declarations: Declarations,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
    max_tables: int | None = None,
) -> DataFrame | None:
    """Audit the tables that have no counts in ``store`` yet, saving the counts after each table.

    The report is published and returned only once all tables are complete; its ``finished_in_run``
    column identifies the run that audited each table. ``max_tables`` limits this run to fit a
    maintenance window. A store tracks a single audit, so use a new store to start from scratch.
    """
    tables, schema = prepare(store.spark, database, declarations)
    finished = dict(store.notes("finished"))
    if not set(finished) <= {repr(table) for table in schema}:
        raise AuditError(
            f"the audit in {store.path} was started with other declarations"
        )
    run_number = max(finished.values(), default=0) + 1
    pending = [table for table in schema if repr(table) not in finished]
    for table in pending[:max_tables]:
        with store.draft() as draft:
            draft.write(
                KEY_COUNTS, key_counts(tables, [table]).withColumn(RUN, lit(run_number))
            )
            draft.notes["finished"] = [repr(table), run_number]
    if max_tables is not None and len(pending) > max_tables:
        return None
    counts = store.history(KEY_COUNTS).coalesce(1)
    report = build_report(table_counts(counts, [RUN]), threshold, ["tableName", RUN])
    store.publish(
        {REPORT: report.select(*REPORT_COLUMNS, RUN), CHECK_LOG: check_log(counts)}
    )
    return store.latest(REPORT)
