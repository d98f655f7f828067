"""Triage key violations: predict which orphans will resolve and which duplicates to merge or rekey."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, nullif, struct

from keywarden.functions.columns import column, columns
from keywarden.functions.text import trigram_similarity
from keywarden.learning import classifier
from keywarden.operators.arrivals import with_parent_arrival
from keywarden.operators.entity import with_key_count
from keywarden.operators.referential import Reference
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage
from keywarden.sources.store import ResultStore

# Text similarity is encoded as one binary feature per threshold, so nearby values share weights.
SIMILARITY_LEVELS = (0.2, 0.4, 0.6, 0.8)


def build_orphan_examples(
    child_df: DataFrame,
    reference: Reference,
    loaded_at_col: str,
    features: Mapping[str, Column],
    row_id_col: str = "row_id",
) -> DataFrame:
    """Return child rows that were orphans at load time, labelled by whether they ``recovered``.

    ``traits`` holds the given row-level ``features`` plus the foreign key's length, which separates
    placeholders and truncated values from plausible keys. No features are derived from the parent.
    """
    arrivals_df = with_parent_arrival(child_df, reference, loaded_at_col)
    parent_loaded_at = col("parent_loaded_at")
    key_length = length(column(reference.column).cast("string"))
    return arrivals_df.filter(
        parent_loaded_at.isNull() | (parent_loaded_at > column(loaded_at_col))
    ).select(
        *columns([row_id_col, loaded_at_col]),
        parent_loaded_at.isNotNull().alias("recovered"),
        classifier.build_features({"key_length": key_length, **features}),
    )


def build_duplicate_pairs(
    df: DataFrame,
    key: str,
    witness: str,
    texts: Sequence[str],
    codes: Sequence[str],
    row_id_col: str = "row_id",
) -> DataFrame:
    """Pair each duplicate row with the first row for its key, ``first_row_id``.

    The ``same_entity`` label is whether both rows match on ``witness``, a ground-truth entity
    identifier, and is null if either value is null or empty. ``traits`` never uses ``witness``: it
    holds similarity features for ``texts`` and exact-match features for ``codes``.
    """
    comparison_cols = columns([witness, *texts, *codes])
    keyed_df = df.filter(column(key).isNotNull()).select(
        *columns([row_id_col, key]), struct(*comparison_cols).alias("_own")
    )
    duplicates = stage(
        with_key_count(keyed_df, [key], "inner", first_row_id=F.min(column(row_id_col)))
    )
    is_first = column(row_id_col) == col("first_row_id")
    pairs_df = skew_join(
        duplicates.rows.filter(~is_first),
        duplicates.rows.filter(is_first).select(
            "first_row_id", col("_own").alias("_first")
        ),
        ["first_row_id"],
    )
    current, first = col("_own"), col("_first")
    features = {name: current[name] == first[name] for name in [*texts, *codes]}
    for name in texts:
        similarity_col = f"_alike_{name}"
        pairs_df = pairs_df.withColumn(
            similarity_col, trigram_similarity(current[name], first[name])
        )
        features |= {
            f"{name}>{threshold}": column(similarity_col) > threshold
            for threshold in SIMILARITY_LEVELS
        }
    current_entity_id, first_entity_id = (
        nullif(record[witness].cast("string"), lit("")) for record in (current, first)
    )
    return pairs_df.select(
        column(row_id_col),
        "first_row_id",
        (current_entity_id == first_entity_id).alias("same_entity"),
        classifier.build_features(features),
    )


def fit_outcome(
    examples_df: DataFrame, label_col: str, store: ResultStore
) -> PipelineModel:
    """Train a binary classifier for ``label_col`` on the 'train' split and publish the model."""
    train_df = examples_df.filter(col("split") == "train")
    return classifier.fit(train_df, column(label_col).cast("int"), store)


def predict_outcome(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Replace ``traits`` with the ``probability`` of the positive class."""
    predictions_df = classifier.classify(model, examples_df)
    return predictions_df.withColumn("probability", col("chances")[1]).drop(
        "chances", "likeliest"
    )
