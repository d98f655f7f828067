"""Classify columns as primary keys, foreign keys or non-keys using only catalog metadata.

The features capture naming conventions rather than specific names: ``invoice_id`` is probably the
primary key of table ``invoice``, and probably a foreign key in other tables of the same database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count_if,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from keywarden.learning import classifier
from keywarden.operators.estate import DATABASE, mark_key_columns
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage
from keywarden.sources.store import ResultStore

ROLES = ["none", "pk", "fk"]

# Column name suffixes that suggest an identifier.
IDENTIFIER_WORDS = ("id", "no", "key", "code", "ref", "num", "number", "uuid")

# One in this many declared tables is held out for testing.
TEST_SPLIT_MODULUS = 5

_FEW = 4


def extract_column_features(
    catalog_df: DataFrame, declarations_df: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Return the features (``traits``), ``split`` and ``label`` of each catalog column.

    ``split`` and ``label`` come from the key declarations. ``split`` is 'train' or 'test', assigned
    per table; columns of undeclared tables are 'unlabelled' and have a null label. The features
    never depend on the declarations.
    """
    table_key = [*by, "table_name"]
    column_name = col("column_name")
    columns_df = catalog_df.groupBy(
        *by,
        lower("table_name").alias("table_name"),
        lower(column_name).alias("column_name"),
    ).agg(
        F.min("ordinal").alias("ordinal"), F.min(lower("data_type")).alias("data_type")
    )
    staged = stage(
        mark_key_columns(columns_df, declarations_df, by).withColumns(
            {
                "ending": substring_index(column_name, "_", -1),
                "stem": regexp_extract(column_name, r"(?s)\A(.*)_", 1),
            }
        )
    )
    stem, suffix = col("stem"), col("ending")
    is_identifier = suffix.isin(*IDENTIFIER_WORDS)
    is_own_table_id = is_identifier & ((stem == col("table_name")) | (stem == ""))
    first_lines_df = declarations_df.groupBy(
        *by, lower("table_name").alias("table_name")
    ).agg(F.min("line_id").alias("first_line"))
    table_stats_df = staged.rows.groupBy(*table_key).agg(
        bool_or(is_own_table_id).alias("has_own_key"),
        count_if(is_identifier).alias("identifiers"),
    )
    table_stems_df = table_stats_df.select(
        *by, col("table_name").alias("stem"), lit(True).alias("is_table")
    )
    enriched_df = staged.rows
    for lookup_df, join_keys in (
        (table_stats_df.join(first_lines_df, table_key, "left"), table_key),
        (table_stems_df, [*by, "stem"]),
    ):
        enriched_df = skew_join(enriched_df, lookup_df, join_keys, like=staged.rows)

    name_pattern = (
        when(is_own_table_id, "own_table")
        .when(col("is_table"), "other_table")
        .when(is_identifier, "identifier")
        .otherwise("plain")
    )
    capped_ordinal = least("ordinal", lit(_FEW))
    has_own_key = col("has_own_key")
    is_declared = col("first_line").isNotNull()
    role = when(col("is_pk"), "pk").when(col("is_fk"), "fk").otherwise("none")
    split = (
        when(~is_declared, "unlabelled")
        .when(col("first_line") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return enriched_df.select(
        *table_key,
        column_name,
        split.alias("split"),
        when(is_declared, role).alias("label"),
        classifier.build_features(
            {
                "naming": name_pattern,
                "setting": struct(name_pattern, has_own_key),
                "place": struct(name_pattern, has_own_key, capped_ordinal),
                "company": struct(
                    name_pattern, has_own_key, least("identifiers", lit(_FEW))
                ),
                "type": col("data_type"),
                "short_name": when(
                    (name_pattern == "identifier") & ~stem.contains("_"), column_name
                ),
            }
        ),
    )


def fit_key_roles(features_df: DataFrame, store: ResultStore) -> PipelineModel:
    """Train the key role classifier on the 'train' split and publish the model."""
    role_index = array_position(lit(ROLES), col("label")) - 1
    train_df = features_df.filter(col("split") == "train")
    return classifier.fit(train_df, role_index, store, len(ROLES))


def predict_key_roles(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Replace ``traits`` with each column's ``predicted`` role."""
    predictions_df = classifier.classify(model, features_df)
    predicted_role = get(lit(ROLES), col("likeliest"))
    return predictions_df.withColumn("predicted", predicted_role).drop(
        "chances", "likeliest"
    )
