"""Fast approximate checks for deciding where exact checks are worth the cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keywarden.functions.columns import union_all
from keywarden.jobs.carrier import (
    PARCELS,
    SCANS,
    SHIPMENTS,
    get_output_store,
    read,
    read_child,
    read_tables,
    write_result,
)
from keywarden.operators import sketches
from keywarden.operators.bloom import build_key_filter, screen_missing_values
from keywarden.plans.incremental import estimate_load
from keywarden.session import run_concurrently
from keywarden.sources.tables import ParquetDatabase, open_tables

SAMPLE_FRACTION = 0.05

KEY_HOLDERS = {
    "account_no": ("accounts", "agreements", "scans", "shipments"),
    "shipment_no": ("parcels", "scans", "shipments"),
}


def approx_entity_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate duplicate key counts from persisted sketches, updated incrementally per batch."""
    schema = [table.only() for table in (SHIPMENTS, PARCELS, SCANS)]
    batch = read_tables(spark, data_dir, schema)
    return estimate_load(
        batch, str(data_dir), schema, get_output_store(spark, output_dir)
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen for orphan scans using persisted Bloom filters of the parent keys.

    Some orphans may be missed, but valid references are never flagged.
    """
    scans, references = read_child(spark, data_dir, SCANS)
    store = get_output_store(spark, output_dir)
    filter_refs = {f"{reference.column}_filter": reference for reference in references}
    bloom_filters = run_concurrently(
        spark, lambda ref: build_key_filter(ref.parent, ref.parent_column), references
    )
    store.publish(dict(zip(filter_refs, bloom_filters)))
    return union_all(
        run_concurrently(
            spark,
            lambda name: screen_missing_values(
                scans, filter_refs[name].column, store.latest(name)
            ),
            filter_refs,
        )
    )


def sampled_fk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate referential errors by checking a 5% sample of scans against full parent tables."""
    return sketches.sampled_reference_errors(
        *read_child(spark, data_dir, SCANS), SAMPLE_FRACTION
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys referenced by enough scans that one invalid parent would fail the audit."""
    return sketches.frequent_values(*read_child(spark, data_dir, SCANS))


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fan-out quantiles (scans per key value) for each foreign key."""
    (scans,) = read(spark, data_dir, "scans")
    return sketches.fanout_quantiles(scans, [fk.column for fk in SCANS.foreign_keys])


def approx_key_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate pairwise key overlap from persisted sketches, without joining the tables."""
    table_names = [name for key_tables in KEY_HOLDERS.values() for name in key_tables]
    tables = open_tables(spark, ParquetDatabase(spark, data_dir), table_names)
    summaries = sketches.value_summaries(tables, KEY_HOLDERS)
    return sketches.estimate_overlaps(
        write_result(summaries, "value_summaries", output_dir)
    )
