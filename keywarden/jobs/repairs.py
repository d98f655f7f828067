"""Jobs that write repaired copies of the carrier's tables or suggest repairs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keywarden.functions.times import truncate_to_month
from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    PARCELS,
    SCANS,
    SHIPMENTS,
    ACCOUNT_FK,
    SHIPMENT_FK,
    read_declaration_file,
    get_output_store,
    read,
    read_child,
    write_result,
)
from keywarden.operators.changes import LAST_CHANGE, active_rows, status_changes
from keywarden.operators.entity import with_key_status
from keywarden.operators.referential import Reference
from keywarden.operators.repair import recover_references
from keywarden.operators.spelling import one_edit_suggestions
from keywarden.plans import cleanup, key_updates
from keywarden.plans.repair_plan import plan_repairs
from keywarden.plans.surrogates import SurrogateLoader
from keywarden.sources.tables import ParquetDatabase


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept shipments that pass every key check and quarantine the rest with failure reasons."""
    table_keys = SHIPMENTS.only("account_no", "depot_code")
    shipments, (account_ref, depot_ref) = read_child(spark, data_dir, table_keys)
    routed_shipments = cleanup.quarantine_rows(
        shipments,
        table_keys.primary_key,
        {"account": account_ref, "depot": depot_ref},
        get_output_store(spark, output_dir),
    )
    return routed_shipments.select("row_id", "destination", "reasons")


QUARANTINE_BAD_ROWS_SQL = """
    WITH judged AS (
        SELECT row_id, shipment_no,
            row_number() OVER (PARTITION BY shipment_no ORDER BY row_id) AS copy,
            (SELECT count(*) FROM accounts p WHERE p.account_no = s.account_no) AS account_rows,
            (SELECT count(*) FROM depots p WHERE p.depot_code = s.depot_code) AS depot_rows
        FROM shipments s
    )
    SELECT row_id, if(reasons = '', 'accepted', 'quarantine') AS destination, reasons
    FROM (
        SELECT row_id, concat_ws(
            ',',
            if(shipment_no IS NULL, 'pk_null', NULL),
            if(copy > 1, 'pk_duplicate', NULL),
            if(account_rows = 0, 'account_orphan', NULL),
            if(account_rows > 1, 'account_ambiguous', NULL),
            if(depot_rows = 0, 'depot_orphan', NULL),
            if(depot_rows > 1, 'depot_ambiguous', NULL)
        ) AS reasons
        FROM judged
    )
"""


def keep_latest_per_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate parcels by primary key, keeping the most recently loaded row."""
    (parcels,) = read(spark, data_dir, "parcels")
    store = get_output_store(spark, output_dir)
    return cleanup.keep_latest(parcels, PARCELS.primary_key, ["loaded_at"], store)


KEEP_LATEST_PER_KEY_SQL = """
    SELECT *, count(*) OVER same_key AS copies
    FROM parcels WHERE shipment_no IS NOT NULL AND piece_no IS NOT NULL
    WINDOW same_key AS (PARTITION BY shipment_no, piece_no)
    QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, row_id DESC) = 1
"""


def add_placeholder_parents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a placeholder for each missing account so that joins do not drop its child rows."""
    accounts, *child_tables = read(
        spark, data_dir, "accounts", "agreements", "shipments", "scans"
    )
    fk_dfs = [child.select("account_no") for child in child_tables]
    fk_dfs.append(accounts.select("parent_account_no"))
    store = get_output_store(spark, output_dir)
    merged = cleanup.merge_placeholders(accounts, "account_no", fk_dfs, store)
    return merged.select("row_id", "account_no", "status", "is_placeholder")


ADD_PLACEHOLDER_PARENTS_SQL = """
    SELECT row_id, account_no, status, false AS is_placeholder FROM accounts
    UNION ALL
    SELECT NULL, account_no, NULL, true
    FROM (
        SELECT account_no FROM agreements UNION SELECT account_no FROM shipments
        UNION SELECT account_no FROM scans UNION SELECT parent_account_no FROM accounts
    ) ANTI JOIN accounts USING (account_no)
    WHERE account_no IS NOT NULL
"""


def repair_text_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair scan depot codes that differ from a known code only in case, padding or separators."""
    scans, (depot_ref,) = read_child(spark, data_dir, SCANS.only("depot_code"))
    repair_log = cleanup.repair_reference_formatting(
        scans, depot_ref, get_output_store(spark, output_dir)
    )
    return repair_log.withColumnsRenamed(
        {"depot_code": "old_code", "new_value": "new_code"}
    )


REPAIR_TEXT_FOREIGN_KEYS_SQL = f"""
    SELECT s.row_id, s.depot_code AS old_code,
        if(count(d.row_id) = 1, min(d.depot_code), NULL) AS new_code,
        ['unmatched', 'repaired', 'ambiguous'][least(count(d.row_id), 2) + 1] AS outcome
    FROM (FROM scans ANTI JOIN depots USING (depot_code) WHERE depot_code IS NOT NULL) s
    LEFT JOIN depots d
        ON {sql.normalize_code_sql("d.depot_code")} = nullif({sql.normalize_code_sql("s.depot_code")}, '')
    GROUP BY s.row_id, s.depot_code
"""


def suggest_parents_for_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a shipment waybill at edit distance 1 for each unmatched parcel waybill."""
    parcels, shipments = read(spark, data_dir, "parcels", "shipments")
    suggestions = one_edit_suggestions(
        parcels, Reference("waybill", shipments, "waybill")
    )
    return suggestions.withColumnsRenamed(
        {"value": "waybill", "child_rows": "orphan_rows"}
    )


# The built-in edit distance counts bytes, so match substitution, insertion and deletion explicitly.
SUGGEST_PARENTS_FOR_TYPOS_SQL = """
    WITH missing AS (
        SELECT waybill, count(*) AS orphan_rows FROM parcels ANTI JOIN shipments USING (waybill)
        WHERE waybill IS NOT NULL GROUP BY ALL
    ),
    cuts AS (SELECT waybill AS o, unnest(range(length(waybill) + 1)) AS i FROM missing),
    near AS (
        SELECT DISTINCT o AS waybill, s.waybill AS candidate
        FROM cuts JOIN shipments s ON starts_with(s.waybill, left(o, i))
        WHERE substr(o, i + 2) IN (substr(s.waybill, i + 2), substr(s.waybill, i + 1))
            OR substr(o, i + 1) = substr(s.waybill, i + 2)
    )
    SELECT waybill, orphan_rows, count(candidate) AS candidates, min(candidate) AS suggestion
    FROM missing LEFT JOIN near USING (waybill) GROUP BY ALL
"""


def recover_lost_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the shipment by waybill for parcels with a null or unmatched shipment number."""
    parcels, (shipment_ref,) = read_child(spark, data_dir, PARCELS)
    recovered = recover_references(parcels, shipment_ref, ["waybill"])
    return recovered.withColumnRenamed("new_value", "new_shipment_no")


RECOVER_LOST_REFERENCES_SQL = """
    SELECT p.row_id, p.shipment_no, p.waybill,
        if(count(DISTINCT s.shipment_no) = 1, min(s.shipment_no), NULL) AS new_shipment_no,
        ['unmatched', 'recovered', 'ambiguous'][least(count(DISTINCT s.shipment_no), 2) + 1]
            AS outcome
    FROM (FROM parcels ANTI JOIN shipments USING (shipment_no)) p
    LEFT JOIN shipments s ON s.waybill = p.waybill
    GROUP BY p.row_id, p.shipment_no, p.waybill
"""


def apply_account_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the accounts, then validate the primary key."""
    accounts, changes = read(spark, data_dir, "accounts", "account_changes")
    store = get_output_store(spark, output_dir)
    merged = cleanup.merge_changes(accounts, changes, ACCOUNT_CHANGES, store)
    updated_accounts = merged.select("row_id", *ACCOUNT_CHANGES.values, LAST_CHANGE)
    return with_key_status(updated_accounts, ACCOUNTS.primary_key)


APPLY_ACCOUNT_CHANGES_SQL = f"""
    SELECT *,
        CASE WHEN account_no IS NULL THEN 'null'
             WHEN count(*) OVER (PARTITION BY account_no) > 1 THEN 'repeated'
             ELSE 'ok' END AS key_status
    FROM ({sql.CHANGED_ACCOUNTS})
"""


def preview_account_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shipments whose foreign key status the pending account changes would alter."""
    shipments, accounts, changes = read(
        spark, data_dir, "shipments", "accounts", "account_changes"
    )
    updated_accounts = active_rows(ACCOUNT_CHANGES.merge(accounts, changes))
    return status_changes(
        shipments, Reference("account_no", accounts, "account_no"), updated_accounts
    )


VIOLATIONS_AFTER_CHANGES_SQL = f"""
    SELECT row_id, account_no,
        ['orphan', 'ok', 'ambiguous'][least(rows_before, 2) + 1] AS status_before,
        ['orphan', 'ok', 'ambiguous'][least(rows_after, 2) + 1] AS status_after,
        CASE 1 WHEN rows_before THEN 'broken' WHEN rows_after THEN 'mended' ELSE 'still_failing' END
            AS effect
    FROM (
        SELECT row_id, account_no,
            (SELECT count(*) FROM accounts a WHERE a.account_no = s.account_no) AS rows_before,
            (
                SELECT count(*) FROM ({sql.CHANGED_ACCOUNTS}) a WHERE a.account_no = s.account_no
            ) AS rows_after
        FROM shipments s
    )
    WHERE status_before <> status_after
"""


def build_repair_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Write a small set of deletes, updates and parent inserts that would make every table pass.

    The audit counts an account with a null parent as an orphan. To leave such accounts unchanged,
    include 'accounts.parent_account_no' in ``optional``.
    """
    declaration_lines = read_declaration_file(spark, data_dir, "current")
    actions = plan_repairs(
        spark, ParquetDatabase(spark, data_dir), declaration_lines, optional=optional
    )
    return write_result(actions, "repair_plan", output_dir)


def cascade_key_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the account changes and cascade new account numbers to all referencing rows."""
    fk_columns = {"accounts": "parent_account_no"}
    fk_columns |= dict.fromkeys(["agreements", "shipments", "scans"], "account_no")
    changes, *table_dfs = read(spark, data_dir, "account_changes", *fk_columns)
    tables = dict(zip(fk_columns, table_dfs))
    store = get_output_store(spark, output_dir)
    updates = key_updates.cascade_key_updates(
        tables, "accounts", "account_no", fk_columns, changes, ACCOUNT_CHANGES, store
    )
    return updates.withColumnsRenamed(
        {"old_key": "old_account_no", "new_key": "new_account_no"}
    )


CASCADE_KEY_UPDATES_SQL = f"""
    WITH changed AS ({sql.CHANGED_ACCOUNTS}),
    referring AS (
        SELECT account_no FROM agreements UNION ALL SELECT account_no FROM shipments
        UNION ALL SELECT account_no FROM scans UNION ALL SELECT parent_account_no FROM changed
    )
    SELECT row_id, a.account_no AS old_account_no, c.account_no AS new_account_no,
        CASE
            WHEN c.account_no IS NULL THEN 'null_key'
            WHEN (SELECT count(*) FROM accounts WHERE account_no = a.account_no) > 1
                THEN 'shared_old'
            WHEN (SELECT count(*) FROM changed WHERE account_no = c.account_no) > 1
                THEN 'shared_new'
            ELSE 'cascaded'
        END AS outcome,
        (SELECT count(*) FROM referring WHERE account_no = a.account_no) AS child_rows
    FROM accounts a JOIN changed c USING (row_id)
    WHERE a.account_no IS NOT NULL AND a.account_no IS DISTINCT FROM c.account_no
"""


def load_with_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the scans in monthly batches with stable surrogate keys for accounts and shipments."""
    table_names = ["accounts", "shipments", "scans"]
    store = get_output_store(spark, output_dir)
    loader = SurrogateLoader(
        store, "scans", {"account_key": ACCOUNT_FK, "shipment_key": SHIPMENT_FK}
    )
    loader.catch_up(
        dict(zip(table_names, read(spark, data_dir, *table_names))),
        truncate_to_month(col("loaded_at")),
    )
    return loader.facts().select("row_id", *loader.keys)


LOAD_WITH_SURROGATE_KEYS_SQL = """
    WITH numbers AS (
        SELECT 'account' AS kind, account_no AS number, loaded_at FROM accounts
        UNION ALL SELECT 'shipment', shipment_no, loaded_at FROM shipments
    ),
    keys AS (
        SELECT kind, number, row_number() OVER (
            PARTITION BY kind ORDER BY date_trunc('month', min(loaded_at)), number
        ) AS key
        FROM numbers WHERE number IS NOT NULL GROUP BY kind, number
    )
    SELECT row_id, coalesce(a.key, 0) AS account_key, coalesce(s.key, 0) AS shipment_key
    FROM scans
    LEFT JOIN keys a ON a.kind = 'account' AND a.number = account_no
    LEFT JOIN keys s ON s.kind = 'shipment' AND s.number = shipment_no
"""
