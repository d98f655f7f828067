"""CLI for auditing or repairing a database from its key declarations and running built-in jobs."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from keywarden.jobs.catalog import JOBS
from keywarden.model import DEFAULT_THRESHOLD, AuditError, Tables
from keywarden.operators.checks import violating_keys
from keywarden.plans.audit import audit_catalog, audit_jdbc, prepare, run_audit
from keywarden.plans.purge import purge
from keywarden.plans.repair_plan import plan_repairs
from keywarden.session import build_session
from keywarden.sources.jdbc import JdbcDatabase
from keywarden.sources.scratch import scratch_scope
from keywarden.sources.store import ResultStore
from keywarden.sources.tables import CatalogDatabase, ParquetDatabase

log = logging.getLogger("keywarden")

SUCCESS, TABLES_FAILED, NOT_RUN = 0, 1, 2

Command = Callable[[Namespace], int]


def _cmd_audit(options: Namespace) -> int:
    """audit a database and replace its report QM; exits with 1 if any table fails"""
    audit_fn = (
        audit_catalog if options.catalog else audit_jdbc if options.jdbc else run_audit
    )
    report_df = audit_fn(
        _open_database(options),
        options.declarations,
        _open_store(options),
        options.threshold,
    )
    _show_all(report_df.orderBy("tableName"))
    return SUCCESS if report_df.filter("OK = 'N'").isEmpty() else TABLES_FAILED


def _cmd_violations(options: Namespace) -> int:
    """store the key values that fail each check, as table 'violating_keys'"""
    store = _open_store(options)
    tables, schema = prepare(store.spark, _open_database(options), options.declarations)
    return _publish_result(store, "violating_keys", violating_keys(tables, schema))


def _cmd_plan(options: Namespace) -> int:
    """store few changes that would make every table pass, as table 'repair_plan'"""
    store = _open_store(options)
    database = _open_database(options)
    repair_args = options.threshold, options.row_id, options.optional
    actions_df = plan_repairs(store.spark, database, options.declarations, *repair_args)
    return _publish_result(store, "repair_plan", actions_df)


def _cmd_purge(options: Namespace) -> int:
    """store a copy of the database on which every key could be enforced"""
    store = _open_store(options)
    tables, schema = prepare(store.spark, _open_database(options), options.declarations)
    _show_all(purge(tables, schema, store, options.optional, options.row_id))
    return SUCCESS


def _cmd_run(options: Namespace) -> int:
    """run a ready-made job and store what it returns, as table 'result'"""
    store = _open_store(options)
    job = JOBS[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        store.spark,
        options.data,
        **({"output_dir": store.path} if accepts_output_dir else {}),
    )
    return _publish_result(store, "result", result_df)


def _cmd_jobs(_: Namespace) -> int:
    """list the ready-made jobs"""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
    return SUCCESS


def _open_store(options: Namespace) -> ResultStore:
    return ResultStore(build_session(), options.output)


def _open_database(options: Namespace) -> Tables:
    spark = build_session()
    if options.catalog:
        return CatalogDatabase(spark, options.catalog)
    if options.jdbc:
        return JdbcDatabase(
            spark, options.jdbc, _read_properties(options.jdbc_properties)
        )
    return ParquetDatabase(spark, options.parquet)


def _read_properties(path: Path | None) -> dict[str, str]:
    lines = path.read_text().splitlines() if path else []
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, value in pairs}


def _show_all(summary_df: DataFrame) -> None:
    summary_df.show(summary_df.count(), truncate=False)


def _publish_result(store: ResultStore, name: str, df: DataFrame) -> int:
    store.publish({name: df})
    store.latest(name).show()
    print(f"All rows are in {store.location(name)}")
    return SUCCESS


def _build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where results are kept"
    )
    database_parser = ArgumentParser(add_help=False)
    database_parser.add_argument(
        "declarations", help="the file that declares the tables' keys"
    )
    source_group = database_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--parquet", metavar="FOLDER", help="a folder of Parquet tables"
    )
    source_group.add_argument(
        "--catalog", metavar="DATABASE", help="a database of Spark's catalog"
    )
    source_group.add_argument("--jdbc", metavar="URL", help="a relational database")
    database_parser.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        type=Path,
        help="lines of name=value, such as the user",
    )
    threshold_parser = ArgumentParser(add_help=False)
    threshold_parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the share of errors that a table may have (default: %(default)s)",
    )
    row_id_parser = ArgumentParser(add_help=False)
    row_id_parser.add_argument(
        "--row-id",
        default="row_id",
        help="a column that tells rows apart (default: %(default)s)",
    )
    nullable_parser = ArgumentParser(add_help=False)
    nullable_parser.add_argument(
        "--optional",
        metavar="TABLE.COLUMN",
        nargs="+",
        default=[],
        help="keys that may be null",
    )

    parser = ArgumentParser(
        "keywarden",
        description="Audit and repair primary and foreign keys.",
        epilog="Every command exits with 2 if it cannot run.",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log each table that is written"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add_command("audit", _cmd_audit, database_parser, output_parser, threshold_parser)
    add_command("violations", _cmd_violations, database_parser, output_parser)
    add_command(
        "plan",
        _cmd_plan,
        database_parser,
        output_parser,
        threshold_parser,
        row_id_parser,
        nullable_parser,
    )
    add_command(
        "purge",
        _cmd_purge,
        database_parser,
        output_parser,
        row_id_parser,
        nullable_parser,
    )
    run_parser = add_command("run", _cmd_run, output_parser)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", metavar="FOLDER", required=True, help="the carrier's tables"
    )
    add_command("jobs", _cmd_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO if options.verbose else logging.WARNING)
    try:
        with scratch_scope():
            return options.command(options)
    except AuditError as error:
        print(f"keywarden: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception exits with 1, the same code as a completed audit with failed tables.
        log.exception("The run failed")
    return NOT_RUN
