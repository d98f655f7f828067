"""Shared logistic regression classifier over categorical features.

Features are named, low-cardinality values such as ``feed=mobile``. Rows with identical features are
aggregated into weighted examples, so the full table is scanned once, and both the optimizer's
iterations and inference run on a table whose size doesn't grow with the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    lit,
    log2,
    signum,
    struct,
)

from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage
from keywarden.sources.store import ResultStore

NUM_HASHED_FEATURES = 1 << 12
REGULARIZATION = 1e-4
MAX_ITERATIONS = 40

_EXAMPLES_PER_TASK = 100_000


def build_features(features: Mapping[str, Column]) -> Column:
    """Build the ``traits`` struct from named features. Null is treated as its own category."""
    return struct(*(feature.alias(name) for name, feature in features.items())).alias(
        "traits"
    )


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    feature_names = df.schema["traits"].dataType.names
    tokens = [
        concat_ws("=", lit(name), col("traits")[name].cast("string"))
        for name in feature_names
    ]
    return df.withColumn("_words", array(*tokens))


def magnitude_bucket(value: Column) -> Column:
    """Bucket a number by its sign and bit length for use as a categorical feature."""
    return (signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))).cast("int")


def fit(
    examples_df: DataFrame, label: Column, store: ResultStore, num_classes: int = 2
) -> PipelineModel:
    """Train and publish a model that predicts ``label``, a 0-based class index, from ``traits``.

    One featureless example is added per class so that training succeeds on empty or degenerate
    input. With fewer than two observed classes, every row gets the same probabilities.
    """
    weighted_df = examples_df.groupBy(
        "traits", label.cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    staged = stage(
        _with_feature_tokens(weighted_df).drop("traits"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    train_df = examples_df.sparkSession.range(0, num_classes, numPartitions=1).select(
        array().cast("array<string>").alias("_words"),
        col("id").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    if staged.measures["lowest"] != staged.measures["highest"]:
        num_partitions = staged.row_count // _EXAMPLES_PER_TASK + 1
        train_df = train_df.unionByName(staged.rows).coalesce(num_partitions)
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        rawPredictionCol="_margins",
        probabilityCol="_chances",
        predictionCol="_class",
        regParam=REGULARIZATION,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = PipelineModel([hashing_tf, regression.fit(hashing_tf.transform(train_df))])
    staged.discard()
    with store.draft() as draft:
        draft.notes["model"] = f"{draft.folder}/model"
        model.write().save(f"{store.path}/{draft.notes['model']}")
    # Reload the model: a freshly fitted one references the session, which isn't serializable.
    return load_model(store)


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace ``traits`` with class probabilities (``chances``) and a prediction (``likeliest``)."""
    predictions_df = model.transform(
        _with_feature_tokens(df.select("traits").distinct())
    ).select(
        "traits",
        vector_to_array(col("_chances")).alias("chances"),
        col("_class").cast("int").alias("likeliest"),
    )
    return skew_join(df, stage(predictions_df).rows, ["traits"]).drop("traits")


def load_model(store: ResultStore) -> PipelineModel:
    """Load the most recently published model."""
    for folder in store.notes("model"):
        return PipelineModel.load(f"{store.path}/{folder}")
    raise KeyError(f"no model has been published in {store.path}")
