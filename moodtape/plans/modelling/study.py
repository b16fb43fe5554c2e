"""The end-to-end study pipeline as a single resumable job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodtape.config import (
    ASSET_KEYS,
    DEFAULT_STRATEGY_PARAMS,
    PRICE_END,
    PRICE_START,
    Setting,
)
from moodtape.operators import features, performance
from moodtape.operators.periods import merge_periods
from moodtape.operators.sentiment import compute_mean_sentiment, post_date
from moodtape.plans import shared
from moodtape.plans.modelling.backtests import compute_model_curves, prepare_model_days
from moodtape.sources import filesystem
from moodtape.sources.inputs import Inputs
from moodtape.sources.literals import create_literal_df
from moodtape.sources.outputs import Outputs
from moodtape.sources.stages import StageRunner

TABLES = ("posts", "assets", "study_periods", "lexicon", "word_lists", "price_bars")


def posts_to_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PRICE_START,
    end: date = PRICE_END,
    setting: Setting = DEFAULT_STRATEGY_PARAMS,
) -> DataFrame:
    """Run the full study, from raw posts and price bars to stored equity curves and metrics.

    Each stage is checkpointed. A rerun with the same `output_dir` resumes after the completed
    stages, unless the inputs or options have changed. Returns the daily backtest rows.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    inputs.check_schemas(*TABLES)
    fingerprints = {
        name: filesystem.fingerprint(spark, inputs.path(name)) for name in TABLES
    }
    stages = StageRunner(
        outputs, fingerprints | {"options": f"{start} {end} {setting}"}
    )

    scored = stages.run(
        "scored_posts",
        lambda: shared.load_scored_posts_by_period(inputs),
        and_period=True,
        dealt=True,
    )
    mean_sentiment = compute_mean_sentiment(scored, "asset", "period", post_date())
    daily = stages.run("daily_sentiment", lambda: mean_sentiment, and_period=True)
    merged = stages.run(
        "merged_sentiment", lambda: merge_periods(daily, inputs.periods)
    )
    prices = stages.run(
        "prices", lambda: shared.load_study_prices(inputs, start, end).drop("ticker")
    )
    daily_features = features.daily_features(merged, prices)
    days = stages.run("features", lambda: prepare_model_days(daily_features))
    curves = stages.run(
        "backtest", lambda: compute_model_curves(days, [setting]).drop("param_id")
    )
    stages.run(
        "metrics", lambda: performance.compute_strategy_metrics(curves, ASSET_KEYS)
    )

    skipped = features.skipped_series(
        daily_features, inputs.table("assets").select("asset")
    )
    outputs.warn("skipped_assets", skipped, "Skipped assets")
    row_counts = create_literal_df(
        spark, stages.row_counts.items(), "stage string, n_rows bigint"
    )
    outputs.report("stage_rows", row_counts, "Rows per stage")
    return curves
