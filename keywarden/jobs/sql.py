"""DuckDB SQL fragments shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from keywarden.model import ForeignKey, Schema, TableKeys

# Each scan with its number of parent rows in shipments, accounts and depots.
SCANS_WITH_PARENT_COUNTS = """
    SELECT s.*,
        (SELECT count(*) FROM shipments p WHERE p.shipment_no = s.shipment_no) AS shipment_rows,
        (SELECT count(*) FROM accounts p WHERE p.account_no = s.account_no) AS account_rows,
        (SELECT count(*) FROM depots p WHERE p.depot_code = s.depot_code) AS depot_rows
    FROM scans s
"""

# Each scan with its number of foreign key violations.
SCAN_FAILURES = f"""
    SELECT *,
        (shipment_rows <> 1)::INT + (account_rows <> 1)::INT + (depot_rows <> 1)::INT AS failures
    FROM ({SCANS_WITH_PARENT_COUNTS})
"""

# One row per scan and foreign key.
SCAN_REFERENCES = f"""
    SELECT row_id, loaded_at,
        unnest(['shipment_no', 'account_no', 'depot_code']) AS fk_column,
        unnest([shipment_no::VARCHAR, account_no::VARCHAR, depot_code]) AS fk_value,
        unnest([shipment_rows, account_rows, depot_rows]) AS parent_rows
    FROM ({SCANS_WITH_PARENT_COUNTS})
"""

# The accounts after applying the full change log.
CHANGED_ACCOUNTS = """
    SELECT row_id, account_no, parent_account_no, depot_code, status, NULL::BIGINT AS last_change_id
    FROM accounts WHERE row_id NOT IN (SELECT row_id FROM account_changes)
    UNION ALL
    SELECT DISTINCT row_id, account_no, parent_account_no, depot_code, status, change_id
    FROM account_changes c
    WHERE op <> 'D'
        AND change_id = (SELECT max(change_id) FROM account_changes o WHERE o.row_id = c.row_id)
"""

_SPACE = r"[ \t\r]*"
_NAME = r"[\p{L}\p{N}_]+"
_TAG = rf"\((pk|fk:{_SPACE}{_NAME}{_SPACE}\.{_SPACE}{_NAME}{_SPACE})\)"
_ENTRY = rf"{_SPACE}{_NAME}({_SPACE}{_TAG})*{_SPACE}"
_LINE = rf"{_SPACE}{_NAME}{_SPACE}\({_ENTRY}(,{_ENTRY})*\){_SPACE}"

# CTEs that parse the estate's declarations. "tags" preserves the original case; "keys" (declared
# keys) and "listed" (catalog columns) are lowercased and deduplicated.
ESTATE_CTES = rf"""
    tokens AS (
        SELECT line_id, db_name, found[1] AS table_name,
            unnest(found[2:]) AS token, generate_subscripts(found[2:], 1) AS place
        FROM (
            SELECT *,
                regexp_extract_all(regexp_replace(line_text, '\(', ' '), '{_TAG}|{_NAME}') AS found
            FROM estate_declarations WHERE regexp_full_match(line_text, '{_LINE}')
        )
    ),
    tagged AS (
        SELECT line_id, db_name, table_name,
            (count(*) FILTER (token LIKE '(%') OVER so_far)::INT AS position,
            last(if(token LIKE '(%', NULL, token) IGNORE NULLS) OVER so_far AS column_name,
            token[2:3] AS role,
            regexp_extract_all(token, '{_NAME}')[2] AS parent_table,
            regexp_extract_all(token, '{_NAME}')[3] AS parent_column
        FROM tokens
        WINDOW so_far AS (PARTITION BY line_id ORDER BY place)
        QUALIFY token LIKE '(%'
    ),
    tags AS (
        FROM tagged
        UNION ALL BY NAME
        SELECT DISTINCT line_id, db_name, table_name, 0 AS position
        FROM tokens ANTI JOIN tagged USING (line_id)
    ),
    keys AS (
        SELECT DISTINCT db_name, lower(table_name) AS table_name, lower(column_name) AS column_name,
            role, lower(parent_table) AS parent_table, lower(parent_column) AS parent_column
        FROM tags
    ),
    listed AS (
        SELECT DISTINCT db_name, lower(table_name) AS table_name, lower(column_name) AS column_name
        FROM estate_columns
    )
"""


def union(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _parent_count_sql(fk: ForeignKey) -> str:
    return f"(SELECT count(*) FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"


def _failing(table: TableKeys, fk: ForeignKey, condition: str) -> str:
    return f"(SELECT count(*) FROM {table.name} c WHERE {_parent_count_sql(fk)} {condition})"


def counts(schema: Schema) -> str:
    """Build a query that returns one row of violation counts per table."""
    queries = []
    for table in schema:
        null_count = duplicate_count = "NULL::BIGINT"
        if table.primary_key:
            has_null = " OR ".join(f"{name} IS NULL" for name in table.primary_key)
            distinct_keys = (
                f"SELECT DISTINCT {', '.join(table.primary_key)} FROM {table.name}"
            )
            null_count = f"count(*) FILTER ({has_null})"
            duplicate_count = f"count(*) - (SELECT count(*) FROM ({distinct_keys}))"
        orphan_count, ambiguous_count = (
            " + ".join(
                [
                    "0::BIGINT",
                    *(_failing(table, fk, condition) for fk in table.foreign_keys),
                ]
            )
            for condition in ("= 0", "> 1")
        )
        queries.append(f"""
            SELECT '{table.name}' AS table_name, {table.foreign_key_count} AS foreign_keys,
                count(*) AS row_count, {null_count} AS null_rows, {duplicate_count} AS surplus_rows,
                {orphan_count} AS orphans, {ambiguous_count} AS ambiguous
            FROM {table.name}
        """)
    return f"""
        SELECT *, null_rows + surplus_rows AS entity_errors,
            orphans + ambiguous AS referential_errors
        FROM ({union(queries)})
    """


def checks_sql(schema: Schema) -> str:
    """Build a query that returns one row per check with its violation count."""

    def build_key_query(
        table_keys: TableKeys, key: str, parent: str, **metrics: str
    ) -> str:
        return f"""
            SELECT table_name, unnest({list(metrics)}) AS check_name, '{key}' AS key_columns,
                '{parent}' AS parent, unnest([{", ".join(metrics.values())}]) AS violations,
                row_count
            FROM ({counts([table_keys])})
        """

    queries = []
    for table in schema:
        if table.primary_key:
            metrics = {"pk_null": "null_rows", "pk_duplicate": "surplus_rows"}
            queries.append(
                build_key_query(
                    table.only(), ",".join(table.primary_key), "", **metrics
                )
            )
        for fk in table.foreign_keys:
            metrics = {"fk_orphan": "orphans", "fk_ambiguous": "ambiguous"}
            queries.append(
                build_key_query(table.only(fk.column), fk.column, fk.target, **metrics)
            )
    return union(queries)


def violating_keys(schema: Schema) -> str:
    """Build a query that returns one row per check and violating key value."""

    def build_check_query(
        table: str, check: str, key: Sequence[str], parent: str, count_expr: str
    ) -> str:
        return f"""
            SELECT '{table}' AS table_name, '{check}' AS check_name,
                '{",".join(key)}' AS key_columns, '{parent}' AS parent,
                to_json([{", ".join(f"{name}::VARCHAR" for name in key)}])::VARCHAR AS key_value,
                {count_expr} AS violations
            FROM {table} c GROUP BY {", ".join(key)}
        """

    queries = []
    for table in schema:
        key = table.primary_key
        null_count = (
            f"count(*) FILTER ({' OR '.join(f'{name} IS NULL' for name in key)})"
        )
        queries.append(build_check_query(table.name, "pk_null", key, "", null_count))
        queries.append(
            build_check_query(table.name, "pk_duplicate", key, "", "count(*) - 1")
        )
        for fk in table.foreign_keys:
            for check, condition in (("fk_orphan", "= 0"), ("fk_ambiguous", "> 1")):
                violation_count = (
                    f"count(*) FILTER ({_parent_count_sql(fk)} {condition})"
                )
                queries.append(
                    build_check_query(
                        table.name, check, [fk.column], fk.target, violation_count
                    )
                )
    return f"FROM ({union(queries)}) WHERE violations > 0"


def normalize_code_sql(code: str) -> str:
    without_separators = rf"regexp_replace({code}, '[ \t\xA0-]', '', 'g')"
    return f"translate({without_separators}, '{ascii_lowercase}', '{ascii_uppercase}')"


def percent_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, ({numerator}) * 0, ({numerator})::DOUBLE * 100 / ({denominator}))"


def truncate_rate_sql(rate: str) -> str:
    return f"floor({rate} * 10) / 10"


def rates_sql(counts_query: str) -> str:
    """Extend a counts query with untruncated ``entity`` and ``referential`` error rates."""
    return f"""
        SELECT *, table_name AS tableName, {percent_sql("entity_errors", "row_count")} AS entity,
            {percent_sql("referential_errors", "row_count * foreign_keys")} AS referential
        FROM ({counts_query})
    """


def report_sql(
    counts_query: str, threshold: float = 0.01, leading: str = "tableName"
) -> str:
    """Build a report query with truncated error rates and a pass/fail flag from a counts query."""
    return f"""
        SELECT {leading}, {truncate_rate_sql("entity")} AS entityError,
            {truncate_rate_sql("referential")} AS referentialError,
            if(greatest(entity, referential) > {threshold}::DOUBLE * 100, 'N', 'Y') AS OK
        FROM ({rates_sql(counts_query)})
    """
