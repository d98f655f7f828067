"""Jobs that load and audit SQL dumps of the regional routing databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keywarden.jobs import sql
from keywarden.jobs.carrier import get_output_store, read_repartitioned
from keywarden.model import ForeignKey, TableKeys
from keywarden.operators.dumps import DumpLayout
from keywarden.plans.dumps import audit_dumps, load_dumps

ROUTING_LAYOUT = DumpLayout(
    tables={
        "trips": ("i", "trip_no", "distance_km"),
        "trip_stops": ("i", "trip_no", "stop_no", "dwell_min"),
    },
    enforced_key="i",
)
ROUTING_SCHEMA = (
    TableKeys("trips", ("trip_no",)),
    TableKeys(
        "trip_stops",
        ("trip_no", "stop_no"),
        (ForeignKey("trip_no", "trips", "trip_no"),),
    ),
)


def load_dump_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the SQL dumps into typed tables and return the outcome of every INSERT statement."""
    lines = read_repartitioned(spark, data_dir, "dump_lines", "line_id")
    return load_dumps(lines, ROUTING_LAYOUT, get_output_store(spark, output_dir))


LOAD_DUMP_TABLES_SQL = r"""
    WITH inserts AS (
        SELECT line_id, dump_name,
            regexp_replace(
                trim(regexp_replace(line_text, '[ \t\r]+', ' ', 'g'), ' '),
                ' ?([(),;]) ?', '\1', 'g'
            ).translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
        FROM dump_lines WHERE tidy LIKE 'insert%'
    ),
    split AS (
        SELECT line_id, split_part(tidy, ' ', 3) AS table_name,
            string_split(regexp_extract(tidy, '\((.*)\)', 1), ',') AS tokens,
            [TRY_CAST(token AS INT) FOR token IN tokens] AS v
        FROM inserts
        WHERE regexp_full_match(tidy, 'insert into \w+ values\((null|-?\d+)(,(null|-?\d+))*\);')
    ),
    well_formed AS (
        SELECT line_id, table_name, v[1] AS i, v[2] AS trip_no,
            if(table_name = 'trips', v[3], NULL) AS distance_km,
            if(table_name = 'trips', NULL, v[3]) AS stop_no, v[4] AS dwell_min
        FROM split
        WHERE (table_name, len(tokens)) IN (('trips', 3), ('trip_stops', 4))
            AND list_count(v) = len([token FOR token IN tokens IF token <> 'null'])
    )
    SELECT line_id, dump_name,
        CASE WHEN table_name IS NULL THEN 'malformed'
             WHEN i IS NULL OR line_id > min(line_id) OVER (PARTITION BY dump_name, table_name, i)
                THEN 'refused'
             ELSE 'loaded' END AS outcome,
        well_formed.* EXCLUDE (line_id)
    FROM inserts LEFT JOIN well_formed USING (line_id)
"""


def load_dump_and_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the SQL dumps and write a key audit report for each routing database."""
    lines = read_repartitioned(spark, data_dir, "dump_lines", "line_id")
    return audit_dumps(
        lines, ROUTING_LAYOUT, ROUTING_SCHEMA, get_output_store(spark, output_dir)
    )


LOAD_DUMP_AND_AUDIT_SQL = sql.report_sql(
    f"""
    WITH loaded AS (FROM ({LOAD_DUMP_TABLES_SQL}) WHERE outcome = 'loaded'),
    judged AS (
        SELECT *, table_name = 'trip_stops' AS is_stop, (
            SELECT count(*) FROM loaded p
            WHERE p.table_name = 'trips' AND p.dump_name = c.dump_name AND p.trip_no = c.trip_no
        ) AS parent_rows
        FROM loaded c
    )
    SELECT dump_name, table_name, 1 AS foreign_keys, count(i) AS row_count,
        count(i) FILTER (trip_no IS NULL OR (is_stop AND stop_no IS NULL))
            + count(i) - count(DISTINCT [trip_no, stop_no]) FILTER (i IS NOT NULL) AS entity_errors,
        count(i) FILTER (is_stop AND parent_rows <> 1) AS referential_errors
    FROM (SELECT DISTINCT dump_name, unnest(['trips', 'trip_stops']) AS table_name FROM dump_lines)
    LEFT JOIN judged USING (dump_name, table_name)
    GROUP BY ALL
    """,
    leading="dump_name, tableName, row_count",
)
