"""Jobs for the declaration files and catalog exports of thousands of other carrier databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    estate_declarations,
    read_estate_lines,
    get_output_store,
    read,
)
from keywarden.operators import declarations, estate
from keywarden.sources.scratch import stage


def parse_declarations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per declared key column in each database and quarantine malformed lines."""
    lines = read_estate_lines(spark, data_dir)
    store = get_output_store(spark, output_dir)
    store.publish(
        {
            "declarations": declarations.parse_declarations(lines),
            "malformed_lines": declarations.malformed_lines(lines),
        }
    )
    return store.latest("declarations")


PARSE_DECLARATIONS_SQL = f"WITH {sql.ESTATE_CTES} FROM tags"


def find_declaration_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed lines, duplicate table declarations and tables with no primary key."""
    return declarations.declaration_problems(read_estate_lines(spark, data_dir))


DECLARATION_PROBLEMS_SQL = rf"""
    WITH {sql.ESTATE_CTES},
    readable AS (
        SELECT DISTINCT line_id, min(line_id) OVER own_table AS first_line,
            count(*) FILTER (role = 'pk') OVER own_table AS key_tags
        FROM tags WINDOW own_table AS (PARTITION BY db_name, lower(table_name))
    )
    SELECT line_id, db_name,
        CASE WHEN first_line IS NULL AND regexp_matches(line_text, '[^ \t\r]') THEN 'malformed'
             WHEN line_id > first_line THEN 'repeated_table'
             WHEN key_tags = 0 THEN 'no_primary_key' END AS problem,
        line_text
    FROM estate_declarations LEFT JOIN readable USING (line_id)
    WHERE problem IS NOT NULL
"""


def list_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog columns, with names normalized to lowercase."""
    (catalog,) = read(spark, data_dir, "estate_columns")
    return estate.distinct_catalog_columns(catalog)


CATALOG_COLUMNS_SQL = f"WITH {sql.ESTATE_CTES} FROM listed"


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all declarations against the catalog, including tables without keys."""
    (catalog,) = read(spark, data_dir, "estate_columns")
    return estate.resolve_keys(estate_declarations(spark, data_dir), catalog)


RESOLVE_KEYS_SQL = f"""
    WITH {sql.ESTATE_CTES}
    SELECT *,
        CASE WHEN (db_name, table_name) NOT IN (SELECT (db_name, table_name) FROM listed)
                THEN 'missing_table'
             WHEN role IS NULL OR (db_name, table_name, column_name) IN (FROM listed) THEN 'ok'
             ELSE 'missing_column' END AS status
    FROM keys
"""


def resolve_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declared key columns, flagging those whose table or column is not in the catalog."""
    parent = concat_ws(".", "parent_table", "parent_column").alias("parent")
    keys = resolve_keys(spark, data_dir).filter(col("role").isNotNull())
    return keys.select("db_name", "table_name", "column_name", "role", parent, "status")


RESOLVE_DECLARED_KEYS_SQL = f"""
    SELECT db_name, table_name, column_name, role,
        if(role = 'pk', '', parent_table || '.' || parent_column) AS parent, status
    FROM ({RESOLVE_KEYS_SQL}) WHERE role IS NOT NULL
"""


def validate_fk_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each foreign key targets an existing primary key column, so it can be audited."""
    return estate.validate_fk_targets(stage(resolve_keys(spark, data_dir)).rows)


VALIDATE_FK_TARGETS_SQL = f"""
    WITH {sql.ESTATE_CTES},
    existing AS (FROM keys SEMI JOIN listed USING (db_name, table_name, column_name)),
    judged AS (
        SELECT * EXCLUDE (role),
            CASE WHEN (db_name, parent_table) NOT IN (SELECT (db_name, table_name) FROM keys)
                    THEN 'undeclared_parent'
                 WHEN (db_name, parent_table, parent_column) NOT IN (
                    SELECT (db_name, table_name, column_name) FROM keys WHERE role = 'pk'
                 ) THEN 'not_a_key'
                 WHEN (db_name, parent_table, parent_column) NOT IN (FROM listed)
                    THEN 'missing_target' END AS reason,
            (
                SELECT count(*)::INT FROM existing p
                WHERE p.role = 'pk' AND p.db_name = c.db_name AND p.table_name = c.parent_table
            ) AS parent_key_size
        FROM existing c WHERE role = 'fk'
    )
    SELECT db_name, table_name, column_name, parent_table, parent_column,
        if(reason IS NULL, 'ok', 'invalid_target') AS status, reason, parent_key_size
    FROM judged
"""


def suggest_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely current name of each declared key column missing from the catalog."""
    (catalog,) = read(spark, data_dir, "estate_columns")
    declared_cols = declarations.mentioned_columns(read_estate_lines(spark, data_dir))
    return estate.renamed_columns(
        stage(resolve_keys(spark, data_dir)).rows, declared_cols, catalog
    )


SUGGEST_RENAMED_COLUMNS_SQL = f"""
    WITH {sql.ESTATE_CTES},
    missing AS (
        SELECT DISTINCT db_name, table_name, column_name FROM ({RESOLVE_KEYS_SQL})
        WHERE status = 'missing_column'
    ),
    mentioned AS (
        SELECT db_name, lower(table_name) AS table_name, lower(token) AS column_name FROM tokens
    ),
    undeclared AS (FROM listed ANTI JOIN mentioned USING (db_name, table_name, column_name))
    SELECT m.*, count(u.column_name) AS candidates, min(u.column_name) AS suggestion
    FROM missing m LEFT JOIN undeclared u ON u.db_name = m.db_name AND u.table_name = m.table_name
        AND regexp_full_match(u.column_name, format('[^_]*_{{0}}|{{0}}_[^_]*', m.column_name))
    GROUP BY ALL
"""


def find_fk_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data type mismatches between foreign keys and their targets, using only metadata."""
    (catalog,) = read(spark, data_dir, "estate_columns")
    return estate.fk_type_mismatches(estate_declarations(spark, data_dir), catalog)


FK_TYPE_MISMATCHES_SQL = f"""
    WITH {sql.ESTATE_CTES}
    SELECT DISTINCT k.* EXCLUDE (role),
        lower(c.data_type) AS child_type, lower(p.data_type) AS parent_type,
        [child_type, parent_type] <@ ['smallint', 'integer', 'bigint', 'numeric']
            OR [child_type, parent_type] <@ ['char', 'varchar', 'text'] AS comparable
    FROM keys k
    JOIN estate_columns c ON c.db_name = k.db_name
        AND lower(c.table_name) = k.table_name AND lower(c.column_name) = k.column_name
    JOIN estate_columns p ON p.db_name = k.db_name
        AND lower(p.table_name) = k.parent_table AND lower(p.column_name) = k.parent_column
    WHERE child_type <> parent_type
"""


def compute_declaration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audit coverage per database, counting declared, undeclared and missing tables."""
    lines, (catalog,) = read_estate_lines(spark, data_dir), read(
        spark, data_dir, "estate_columns"
    )
    return estate.declaration_coverage(
        declarations.parse_declarations(lines), catalog, lines
    )


DECLARATION_COVERAGE_SQL = f"""
    WITH {sql.ESTATE_CTES},
    tables AS (
        SELECT db_name,
            (db_name, table_name) IN (SELECT (db_name, table_name) FROM listed) AS is_listed,
            (db_name, table_name) IN (SELECT (db_name, table_name) FROM keys) AS is_declared,
            (db_name, table_name) IN (
                SELECT (db_name, table_name) FROM keys NATURAL JOIN listed WHERE role = 'pk'
            ) AS is_keyed
        FROM (SELECT db_name, table_name FROM keys UNION SELECT db_name, table_name FROM listed)
    )
    SELECT db_name,
        count(*) FILTER (is_listed) AS listed_tables,
        count(*) FILTER (is_declared) AS declared_tables,
        count(*) FILTER (is_listed AND NOT is_declared) AS undeclared_tables,
        count(*) FILTER (is_declared AND NOT is_listed) AS absent_tables,
        count(*) FILTER (is_keyed) AS keyed_tables,
        count(*) FILTER (is_listed AND is_declared AND NOT is_keyed) AS keyless_tables
    FROM (SELECT db_name FROM estate_declarations UNION SELECT db_name FROM estate_columns)
    LEFT JOIN tables USING (db_name)
    GROUP BY ALL
"""

_TABLE_REFERENCES = f"""
    {sql.ESTATE_CTES},
    tables AS (SELECT DISTINCT db_name, table_name FROM keys),
    refs AS (
        SELECT DISTINCT db_name, table_name, parent_table FROM keys
        WHERE role = 'fk' AND (db_name, parent_table) IN (FROM tables)
    )
"""


def compute_table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort each database's tables, parents first, and detect dependency cycles."""
    return estate.table_load_order(estate_declarations(spark, data_dir))


TABLE_LOAD_ORDER_SQL = f"""
    WITH RECURSIVE {_TABLE_REFERENCES},
    edges AS (FROM refs WHERE table_name <> parent_table),
    ancestors AS (
        FROM edges
        UNION
        SELECT a.db_name, a.table_name, e.parent_table
        FROM ancestors a JOIN edges e ON e.db_name = a.db_name AND e.table_name = a.parent_table
    ),
    endless AS (
        SELECT db_name, table_name FROM ancestors
        WHERE (db_name, parent_table, parent_table) IN (FROM ancestors)
    ),
    walks AS (
        SELECT db_name, table_name, table_name AS reached, 0 AS steps
        FROM tables ANTI JOIN endless USING (db_name, table_name)
        UNION
        SELECT w.db_name, w.table_name, e.parent_table, steps + 1
        FROM walks w JOIN edges e ON e.db_name = w.db_name AND e.table_name = w.reached
    )
    SELECT db_name, table_name, coalesce(parents, 0)::INT AS parents, load_level
    FROM tables
    NATURAL LEFT JOIN (SELECT db_name, table_name, count(*) AS parents FROM edges GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT db_name, table_name, max(steps) AS load_level FROM walks GROUP BY ALL)
"""


def find_downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's direct and transitive dependents, which its key errors can affect."""
    return estate.table_dependents(estate_declarations(spark, data_dir))


TABLE_DEPENDENTS_SQL = f"""
    WITH RECURSIVE {_TABLE_REFERENCES},
    paths (db_name, table_name, dependent_table, hops)
    USING KEY (db_name, table_name, dependent_table) AS (
        SELECT db_name, parent_table, table_name, 1 FROM refs
        UNION ALL
        SELECT DISTINCT p.db_name, p.table_name, r.table_name, hops + 1
        FROM paths p JOIN refs r ON r.db_name = p.db_name AND r.parent_table = p.dependent_table
        WHERE (p.db_name, p.table_name, r.table_name) NOT IN (
            SELECT (db_name, table_name, dependent_table) FROM recurring.paths
        )
    )
    FROM paths
"""
