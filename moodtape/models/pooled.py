"""A pooled random forest over the daily rows of all assets, trained with distributed MLlib."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import materialize
from moodtape.config import N_TREES, SEED
from moodtape.models.direction import FORECAST_FEATURES
from moodtape.models.holdout import roc_auc
from moodtape.sources.literals import create_literal_df

# Deeper trees mostly overfit the three noisy features, and each level costs a pass over the data.
MAX_DEPTH = 5

FEATURE_SETS = {
    "price": ("ret",),
    "sentiment": ("avg_sentiment", "sentiment_change"),
    "both": FORECAST_FEATURES,
}
ABLATION_SCHEMA = (
    "feature_set string, n_train bigint, n_test bigint, up_share double, baseline_auc double, "
    "accuracy double, auc double"
)

_MIN_PARTITIONS = 8
_DAYS_PER_PARTITION = 200_000

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def prepare_training_set(daily_df: DataFrame) -> DataFrame:
    """Return labels and features with deterministic partitioning and row order.

    MLlib samples by partition and row position, so this makes training reproducible on any cluster.
    """
    keys = ["asset", "date"]
    daily_df = materialize(daily_df.select(*keys, "target", *FORECAST_FEATURES))
    n_partitions = max(_MIN_PARTITIONS, daily_df.count() // _DAYS_PER_PARTITION)
    sorted_df = daily_df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    label = (
        F.col("target").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return materialize(sorted_df.select(label, *FORECAST_FEATURES))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str] = FORECAST_FEATURES,
    max_depth: int = MAX_DEPTH,
) -> RandomForestClassificationModel:
    """Fit the random forest on the output of `prepare_training_set`, which must not be empty."""
    forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=max_depth, seed=SEED)
    return forest.fit(_with_feature_vector(train_df, features))


def with_proba(
    daily_df: DataFrame,
    model: RandomForestClassificationModel,
    features: Sequence[str] = FORECAST_FEATURES,
    into: str = "proba",
) -> DataFrame:
    """Add the predicted probability of a price increase as the column named by `into`."""
    scored_df = model.transform(_with_feature_vector(daily_df, features))
    return scored_df.select(
        *daily_df.columns, vector_to_array("probability")[1].alias(into)
    )


def run_ablation(
    train_df: DataFrame, test_df: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return test accuracy and ROC AUC per feature set, with raw sentiment as the AUC baseline."""
    spark = train_df.sparkSession
    prepared_df = prepare_training_set(train_df)
    n_train = prepared_df.count()
    if n_train == 0:
        return create_literal_df(spark, [], ABLATION_SCHEMA)

    @inheritable_thread_target(spark)
    def fit(features: Sequence[str]) -> RandomForestClassificationModel:
        return fit_forest(prepared_df, features, max_depth)

    with ThreadPoolExecutor(len(FEATURE_SETS)) as pool:
        models = list(pool.map(fit, FEATURE_SETS.values()))
    for (name, features), model in zip(FEATURE_SETS.items(), models):
        test_df = with_proba(test_df, model, features, into=name)

    score_columns = ["avg_sentiment", *FEATURE_SETS]
    scores_df = materialize(test_df.select("target", *score_columns))
    unpivoted_df = scores_df.unpivot("target", score_columns, "feature_set", "score")
    auc_df = materialize(roc_auc(unpivoted_df, ["feature_set"], "score"))
    is_baseline = F.col("feature_set") == "avg_sentiment"
    is_correct = (F.col("score") > 0.5) == (F.col("target") == 1)
    metrics_df = (
        unpivoted_df.filter(~is_baseline)
        .groupBy("feature_set")
        .agg(
            F.lit(n_train).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg("target").alias("up_share"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
    )
    baseline_auc = (
        auc_df.filter(is_baseline).select("auc").scalar().alias("baseline_auc")
    )
    return metrics_df.join(auc_df, "feature_set").select(
        "feature_set", "n_train", "n_test", "up_share", baseline_auc, "accuracy", "auc"
    )
