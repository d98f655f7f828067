"""Load SQL dumps from multiple databases together, and audit each dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from keywarden.functions.columns import union_all
from keywarden.model import DEFAULT_THRESHOLD, Schema
from keywarden.operators.checks import key_counts, table_counts
from keywarden.operators.dumps import DumpLayout, classify_inserts, parse_inserts
from keywarden.operators.scoring import build_report
from keywarden.plans.audit import write_report
from keywarden.sources.scratch import scratch_scope, stage
from keywarden.sources.store import ResultStore

QUARANTINE = "quarantine"


def load_dumps(
    lines_df: DataFrame, layout: DumpLayout, store: ResultStore
) -> DataFrame:
    """Create or replace the layout's tables from SQL dump lines. Bad lines never fail the load.

    ``lines_df`` has ``line_id``, ``line_text`` and the layout's dump column. Malformed or rejected
    inserts go to the 'quarantine' table with their raw text. Returns every insert as stored, with
    its ``outcome``.
    """
    lineage_cols = ["line_id", layout.dump_column]
    output_cols = [*lineage_cols, "outcome", "table_name", *layout.value_columns]
    with scratch_scope(), store.draft() as draft:
        classified_df = classify_inserts(
            stage(parse_inserts(lines_df, layout)).rows, layout
        )
        is_loaded = col("outcome") == "loaded"
        draft.route(
            classified_df.withColumn("line_text", when(~is_loaded, col("line_text"))),
            to=when(is_loaded, col("table_name")).otherwise(QUARANTINE),
            tables={
                **{
                    name: [*lineage_cols, *cols] for name, cols in layout.tables.items()
                },
                QUARANTINE: [*output_cols, "line_text"],
            },
        )
    loaded_dfs = [
        store.latest(name).withColumns(
            {"outcome": lit("loaded"), "table_name": lit(name)}
        )
        for name in layout.tables
    ]
    return union_all([*loaded_dfs, store.latest(QUARANTINE)]).select(*output_cols)


def audit_dumps(
    lines_df: DataFrame,
    layout: DumpLayout,
    schema: Schema,
    store: ResultStore,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Load the dumps and replace the report: one row per dump and table, including empty tables.

    All dumps are audited in one pass, with the dump name included in every key, so a single large
    dump is distributed across the cluster as well as many small ones are.
    """
    dump_col = layout.dump_column
    load_dumps(lines_df, layout, store)
    tables = {name: store.latest(name) for name in layout.tables}
    counts_df = table_counts(key_counts(tables, schema, [dump_col]), [dump_col])
    table_names = lit([table.name for table in schema])
    expected_df = (
        lines_df.select(dump_col)
        .distinct()
        .withColumn("table_name", explode(table_names))
    )
    all_counts_df = expected_df.join(
        counts_df, [dump_col, "table_name"], "left"
    ).fillna(0)
    has_key = col("table_name").isin(
        [table.name for table in schema if table.primary_key]
    )
    all_counts_df = all_counts_df.withColumn(
        "entity_errors", when(has_key, col("entity_errors"))
    )
    return write_report(
        build_report(all_counts_df, threshold, [dump_col, "tableName", "row_count"]),
        store,
    )
