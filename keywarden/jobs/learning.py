"""Jobs that train models on the carrier's key errors. Each saves its model for later runs.

SQL cannot reproduce model output, so the queries here cover only the other columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from keywarden.functions.text import normalize_code
from keywarden.functions.times import to_calendar_date, seconds_between
from keywarden.jobs import sql
from keywarden.jobs.carrier import (
    SCANS,
    estate_declarations,
    get_output_store,
    read,
    read_child,
    write_result,
)
from keywarden.learning import anomalies, classifier, key_roles, rules, triage
from keywarden.operators.referential import failing_rows_by
from keywarden.sources.scratch import stage

FIRST_TEST_DAY = date(2025, 3, 1)
# One in this many account groups, or scans, is held out for testing.
TEST_EVERY = 3

RULE_ATTRIBUTES = ("feed", "device", "depot_code", "load_date")


def learn_key_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a key role classifier on declared tables and predict roles for undeclared ones."""
    (catalog,) = read(spark, data_dir, "estate_columns")
    declarations = estate_declarations(spark, data_dir)
    features = stage(key_roles.extract_column_features(catalog, declarations)).rows
    model = key_roles.fit_key_roles(features, get_output_store(spark, output_dir))
    return key_roles.predict_key_roles(model, features)


KEY_ROLE_LABELS_SQL = f"""
    WITH {sql.ESTATE_CTES},
    firsts AS (
        SELECT db_name, lower(table_name) AS table_name, min(line_id) AS line FROM tags GROUP BY ALL
    )
    SELECT db_name, table_name, column_name,
        CASE WHEN line IS NULL THEN 'unlabelled' WHEN line % 5 = 0 THEN 'test' ELSE 'train' END
            AS split,
        if(line IS NULL, NULL, coalesce(max(role), 'none')) AS label
    FROM listed NATURAL LEFT JOIN firsts NATURAL LEFT JOIN keys
    GROUP BY db_name, table_name, column_name, line
"""


def _fit_and_predict_outcome(
    examples: DataFrame, outcome: str, output_dir: str | None
) -> DataFrame:
    examples = stage(examples).rows
    model = triage.fit_outcome(
        examples, outcome, get_output_store(examples.sparkSession, output_dir)
    )
    return triage.predict_outcome(model, examples)


def learn_orphan_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a scan orphaned at load time will match a late-arriving shipment."""
    scans, (shipment_ref,) = read_child(spark, data_dir, SCANS.only("shipment_no"))
    loaded_at = col("loaded_at")
    upload_delay_hours = seconds_between(col("scanned_at"), loaded_at) / 3600
    features = {
        "feed": col("feed"),
        "device": col("device"),
        "scan_type": col("scan_type"),
        "upload_delay": classifier.magnitude_bucket(upload_delay_hours),
        "account_length": length(col("account_no").cast("string")),
        "depot_length": length(normalize_code(col("depot_code"))),
        "has_piece": col("piece_no").isNotNull(),
    }
    split = when(to_calendar_date(loaded_at) < lit(FIRST_TEST_DAY), "train").otherwise(
        "test"
    )
    orphans = triage.build_orphan_examples(
        scans.drop("remarks"), shipment_ref, "loaded_at", features
    )
    predictions = _fit_and_predict_outcome(
        orphans.withColumn("split", split), "recovered", output_dir
    )
    return predictions.select("row_id", "split", "recovered", "probability")


ORPHAN_LABELS_SQL = """
    SELECT s.row_id, if(s.loaded_at < '2025-03-01', 'train', 'test') AS split,
        count(p.row_id) > 0 AS recovered
    FROM scans s LEFT JOIN shipments p USING (shipment_no) WHERE shipment_no IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (p.loaded_at <= s.loaded_at) = 0
"""


def learn_copy_or_collision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify accounts that share a number as duplicates to merge or collisions to renumber."""
    (accounts,) = read(spark, data_dir, "accounts")
    pairs = triage.build_duplicate_pairs(
        accounts,
        "account_no",
        witness="tax_ref",
        texts=["account_name", "email"],
        codes=["parent_account_no", "depot_code", "status", "feed"],
    )
    split = (
        when(col("same_entity").isNull(), "unlabelled")
        .when(col("first_row_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    predictions = _fit_and_predict_outcome(
        pairs.withColumn("split", split), "same_entity", output_dir
    )
    return predictions.select(
        "row_id", "first_row_id", "split", "same_entity", "probability"
    )


PAIR_LABELS_SQL = """
    SELECT row_id, first_row_id,
        CASE WHEN same_entity IS NULL THEN 'unlabelled' WHEN first_row_id % 3 = 0 THEN 'test'
             ELSE 'train' END AS split,
        same_entity
    FROM (
        SELECT row_id, first(row_id) OVER copies AS first_row_id,
            nullif(tax_ref, '') = nullif(first(tax_ref) OVER copies, '') AS same_entity
        FROM accounts WHERE account_no IS NOT NULL
        WINDOW copies AS (PARTITION BY account_no ORDER BY row_id)
    )
    WHERE row_id <> first_row_id
"""


def _with_load_date(scans: DataFrame) -> DataFrame:
    return scans.withColumn("load_date", to_calendar_date(col("loaded_at")))


def learn_batch_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a baseline scan failure rate per feed and flag anomalous days."""
    scans, references = read_child(spark, data_dir, SCANS)
    daily_counts = stage(
        failing_rows_by(_with_load_date(scans), references, ["feed", "load_date"])
    ).rows
    baselines = write_result(
        anomalies.fit_baselines(daily_counts, "feed"), "baselines", output_dir
    )
    return anomalies.flag_anomalies(daily_counts, baselines, "feed")


DAILY_COUNTS_SQL = f"""
    SELECT feed, loaded_at::DATE AS load_date, count(*) AS row_count,
        count(*) FILTER (failures > 0) AS failing_rows
    FROM ({sql.SCAN_FAILURES}) GROUP BY ALL
"""


def learn_error_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a few interpretable rules that explain scan failures by feed, device, depot and day."""
    scans, references = read_child(spark, data_dir, SCANS)
    is_held_out = col("held_out")
    split_scans = _with_load_date(scans).withColumn(
        "held_out", pmod(xxhash64("row_id"), TEST_EVERY) == 0
    )
    segment_counts = stage(
        failing_rows_by(split_scans, references, [*RULE_ATTRIBUTES, "held_out"])
    ).rows
    error_rules = rules.learn_rules(
        segment_counts.filter(~is_held_out), RULE_ATTRIBUTES
    )
    return write_result(
        rules.evaluate_rules(segment_counts, error_rules, is_held_out),
        "error_rules",
        output_dir,
    )
