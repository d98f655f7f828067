"""Jobs that traverse multi-hop foreign key relationships."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keywarden.functions.text import normalize_email, normalize_identifier
from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    ACCOUNTS,
    DEPOTS,
    PARCELS,
    SCANS,
    SHIPMENTS,
    get_output_store,
    read,
    read_tables,
)
from keywarden.operators import hierarchy
from keywarden.plans.cascade import cascade_delete
from keywarden.plans.cleanup import remap_foreign_keys
from keywarden.plans.extract import extract_subset
from keywarden.plans.purge import purge

CASCADING_KEYS = (
    ACCOUNTS.only("parent_account_no"),
    SHIPMENTS.only("account_no"),
    PARCELS,
    SCANS.only("shipment_no"),
)
ENFORCEABLE_KEYS = (
    DEPOTS,
    ACCOUNTS,
    SHIPMENTS.only("account_no", "depot_code"),
    PARCELS,
    SCANS,
)

# Each account with its parent row count, and the parent's row ID if the match is unique.
_OWNER_LINKS = """
    links AS (
        SELECT a.row_id, a.account_no, a.parent_account_no, count(p.row_id) AS owners,
            if(owners = 1, min(p.row_id), NULL) AS owner
        FROM accounts a LEFT JOIN accounts p ON p.account_no = a.parent_account_no
        GROUP BY a.row_id, a.account_no, a.parent_account_no
    )
"""


def check_account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each account's parent chain and report where it ends or breaks."""
    (accounts,) = read(spark, data_dir, "accounts")
    return hierarchy.chain_ends(accounts, "account_no", "parent_account_no")


ACCOUNT_CHAIN_CHECK_SQL = f"""
    WITH RECURSIVE {_OWNER_LINKS},
    walks AS (
        SELECT row_id,
            CASE WHEN parent_account_no IS NULL THEN 'root'
                 WHEN owners = 0 THEN 'orphan'
                 ELSE 'ambiguous' END AS outcome,
            0 AS hops, row_id AS end_row_id
        FROM links WHERE owner IS NULL
        UNION ALL
        SELECT l.row_id, outcome, hops + 1, end_row_id
        FROM walks w JOIN links l ON l.owner = w.row_id
    )
    SELECT row_id, account_no, coalesce(outcome, 'cycle') AS outcome, hops, end_row_id
    FROM links LEFT JOIN walks USING (row_id)
"""


def find_account_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts in parent reference cycles, which single-hop checks accept as valid."""
    (accounts,) = read(spark, data_dir, "accounts")
    return hierarchy.reference_cycles(accounts, "account_no", "parent_account_no")


ACCOUNT_CYCLES_SQL = f"""
    WITH RECURSIVE {_OWNER_LINKS},
    ancestors AS (
        SELECT row_id, owner FROM links
        UNION
        SELECT a.row_id, l.owner FROM ancestors a JOIN links l ON l.row_id = a.owner
    )
    SELECT own.row_id, own.account_no, own.parent_account_no,
        min(other.account_no) AS cycle_id, count(*)::INT AS cycle_length
    FROM links own JOIN ancestors a USING (row_id) JOIN links other ON other.row_id = a.owner
    GROUP BY ALL HAVING bool_or(other.row_id = own.row_id)
"""


def cluster_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate accounts linked by a shared tax reference or email."""
    (accounts,) = read(spark, data_dir, "accounts")
    alternate_keys = [
        normalize_identifier(col("tax_ref")),
        normalize_email(col("email")),
    ]
    return hierarchy.duplicate_clusters(accounts, "account_no", alternate_keys)


DUPLICATE_ACCOUNT_CLUSTERS_SQL = f"""
    WITH RECURSIVE cleaned AS (
        SELECT row_id,
            translate(trim(tax_ref, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS tax,
            translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS mail
        FROM accounts
    ),
    linked AS (
        SELECT a.row_id, b.row_id AS other FROM cleaned a JOIN cleaned b USING (tax) WHERE tax <> ''
        UNION
        SELECT a.row_id, b.row_id FROM cleaned a JOIN cleaned b USING (mail)
        WHERE mail <> '' AND NOT ends_with(mail, '.invalid')
    ),
    joined AS (
        FROM linked
        UNION
        SELECT j.row_id, l.other FROM joined j JOIN linked l ON l.row_id = j.other
    )
    SELECT own.row_id, own.account_no, min(other) AS cluster_id, count(*) AS cluster_rows,
        count(DISTINCT member.account_no) AS cluster_keys
    FROM accounts own JOIN joined USING (row_id) JOIN accounts member ON member.row_id = other
    GROUP BY ALL HAVING cluster_rows > 1
"""


def consolidate_duplicate_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a surviving account per duplicate cluster and remap shipments and scans to it."""
    accounts, shipments, scans = read(spark, data_dir, "accounts", "shipments", "scans")
    clusters = cluster_duplicate_accounts(spark, data_dir)
    key_mapping = hierarchy.survivor_key_mapping(accounts, "account_no", clusters)
    child_tables = {"shipments": shipments, "scans": scans}
    return remap_foreign_keys(
        child_tables, key_mapping, get_output_store(spark, output_dir)
    )


CONSOLIDATE_DUPLICATE_ACCOUNTS_SQL = f"""
    SELECT account_no, min(account_no) OVER (PARTITION BY cluster_id) AS survivor,
        (SELECT count(*) FROM shipments s WHERE s.account_no = c.account_no) AS shipments_rows,
        (SELECT count(*) FROM scans s WHERE s.account_no = c.account_no) AS scans_rows
    FROM ({DUPLICATE_ACCOUNT_CLUSTERS_SQL}) c
    WHERE (SELECT count(*) FROM accounts a WHERE a.account_no = c.account_no) = 1
    QUALIFY account_no <> survivor
"""


def analyze_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row that a cascading delete of the closed accounts would remove."""
    tables = read_tables(spark, data_dir, CASCADING_KEYS)
    return cascade_delete(tables, CASCADING_KEYS, "accounts", col("status") == "closed")


CASCADE_DELETE_IMPACT_SQL = """
    WITH RECURSIVE matches AS (
        SELECT 'accounts' AS child, c.row_id, 'accounts' AS parent, p.row_id AS parent_row
        FROM accounts c JOIN accounts p ON p.account_no = c.parent_account_no
        UNION ALL
        SELECT 'shipments', c.row_id, 'accounts', p.row_id
        FROM shipments c JOIN accounts p USING (account_no)
        UNION ALL
        SELECT 'parcels', c.row_id, 'shipments', p.row_id
        FROM parcels c JOIN shipments p USING (shipment_no)
        UNION ALL
        SELECT 'scans', c.row_id, 'shipments', p.row_id
        FROM scans c JOIN shipments p USING (shipment_no)
    ),
    marked (table_name, row_id, wave) USING KEY (table_name, row_id) AS (
        SELECT 'accounts', row_id, 0 FROM accounts WHERE status = 'closed'
        UNION ALL
        SELECT m.child, m.row_id, max(p.wave) + 1
        FROM matches m
        LEFT JOIN recurring.marked p ON p.table_name = m.parent AND p.row_id = m.parent_row
        WHERE (m.child, m.row_id) NOT IN (SELECT (table_name, row_id) FROM recurring.marked)
            AND EXISTS (FROM marked)
        GROUP BY m.child, m.row_id HAVING count(p.wave) = count(*)
    )
    FROM marked
"""


def purge_until_consistent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the database without invalid rows or their transitive dependents."""
    tables = read_tables(spark, data_dir, ENFORCEABLE_KEYS)
    store = get_output_store(spark, output_dir)
    return purge(
        tables, ENFORCEABLE_KEYS, store, optional=["accounts.parent_account_no"]
    )


_UNIQUELY_KEYED = ", ".join(f"""
    keyed_{table.name} AS (
        FROM {table.name} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in table.primary_key)}
        QUALIFY row_id = min(row_id) OVER (PARTITION BY {", ".join(table.primary_key)})
    )""" for table in ENFORCEABLE_KEYS)
_FATES = sql.union(f"""
    SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_in,
        (SELECT count(*) FROM keyed_{table.name}) AS keyed,
        (SELECT count(*) FROM kept_{table.name}) AS rows_kept
    """ for table in ENFORCEABLE_KEYS)
PURGE_UNTIL_CONSISTENT_SQL = f"""
    WITH RECURSIVE {_UNIQUELY_KEYED},
    kept_depots AS (FROM keyed_depots),
    lost AS (
        SELECT account_no FROM keyed_accounts a
        WHERE NOT EXISTS (FROM kept_depots d WHERE d.depot_code = a.depot_code)
            OR parent_account_no NOT IN (SELECT account_no FROM keyed_accounts)
        UNION
        SELECT a.account_no FROM keyed_accounts a JOIN lost ON a.parent_account_no = lost.account_no
    ),
    kept_accounts AS (FROM keyed_accounts ANTI JOIN lost USING (account_no)),
    kept_shipments AS (
        FROM keyed_shipments
        SEMI JOIN kept_accounts USING (account_no) SEMI JOIN kept_depots USING (depot_code)
    ),
    kept_parcels AS (FROM keyed_parcels SEMI JOIN kept_shipments USING (shipment_no)),
    kept_scans AS (
        FROM keyed_scans SEMI JOIN kept_shipments USING (shipment_no)
        SEMI JOIN kept_accounts USING (account_no) SEMI JOIN kept_depots USING (depot_code)
    )
    SELECT table_name, rows_in, rows_in - keyed AS key_drops, keyed - rows_kept AS reference_drops,
        rows_kept
    FROM ({_FATES})
"""


def extract_referential_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: str = "partner",
) -> DataFrame:
    """Write one feed's scans and all their ancestor rows, to reproduce its errors on a subset."""
    schema = [table for table in ENFORCEABLE_KEYS if table is not PARCELS]
    tables = read_tables(spark, data_dir, schema)
    store = get_output_store(spark, output_dir)
    return extract_subset(tables, schema, {"scans": col("feed") == feed}, store)


EXTRACT_CLOSED_SUBSET_SQL = """
    WITH RECURSIVE own_scans AS (FROM scans WHERE feed = 'partner'),
    own_shipments AS (FROM shipments SEMI JOIN own_scans USING (shipment_no)),
    senders AS (SELECT account_no FROM own_scans UNION ALL SELECT account_no FROM own_shipments),
    own_accounts AS (
        FROM accounts SEMI JOIN senders USING (account_no)
        UNION
        SELECT p.* FROM own_accounts c JOIN accounts p ON p.account_no = c.parent_account_no
    ),
    children AS (
        SELECT 'scans' AS table_name, row_id, depot_code FROM own_scans
        UNION ALL SELECT 'shipments', row_id, depot_code FROM own_shipments
        UNION ALL SELECT 'accounts', row_id, depot_code FROM own_accounts
    )
    SELECT table_name, row_id FROM children
    UNION ALL SELECT 'depots', row_id FROM depots SEMI JOIN children USING (depot_code)
"""
