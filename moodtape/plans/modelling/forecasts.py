"""Jobs that train models on historical data and evaluate them out of sample."""

import logging
from datetime import date

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import materialize
from moodtape.config import ASSET_KEYS, DEFAULT_STRATEGY_PARAMS, HOLDOUT_START
from moodtape.functions.performance import equity_curve
from moodtape.models import anomalies, direction, holdout, pooled
from moodtape.models.logistic import fit_logistic
from moodtape.operators.features import filter_complete_days, with_next_day
from moodtape.operators.hypotheses import run_timing_tests
from moodtape.operators.strategy import FLAT, LONG
from moodtape.plans import shared
from moodtape.sources.inputs import Inputs, read_job_output
from moodtape.sources.literals import create_literal_df
from moodtape.sources.outputs import Outputs

log = logging.getLogger(__name__)

MIN_TRAINING_DAYS = 30

# Each serialized forest is one large row, so use small row groups to fit read batches in memory.
_MODEL_FILE_OPTIONS = {"parquet.block.size": 16 * 1024**2}


def _refit_or_load_models(
    outputs: Outputs, name: str, fitted_models: DataFrame, refit: bool
) -> DataFrame:
    """Load models from storage, first overwriting them with `fitted_models` if `refit` is True."""
    if refit:
        return outputs.store(name, fitted_models, _MODEL_FILE_OPTIONS)
    return read_job_output(
        outputs.spark, outputs.path(name), fitted_models.schema.toDDL()
    )


def holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = HOLDOUT_START,
    min_days: int = MIN_TRAINING_DAYS,
    refit: bool = True,
) -> DataFrame:
    """Train and save a direction model on each asset's history, then forecast the holdout days.

    If `refit` is False, reuses the models saved in `output_dir` by a previous run.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    train, test = holdout.train_test_split_by_date(
        shared.load_archive_features(inputs), first_test_day
    )
    short_histories = holdout.find_short_histories(
        train, inputs.table("assets"), min_days
    )
    outputs.warn("too_little_history", short_histories, "Too little history for")
    fitted_models = direction.fit_direction_models(
        holdout.filter_by_min_days(train, min_days)
    )
    models = _refit_or_load_models(outputs, "direction_models", fitted_models, refit)
    return direction.forecast(test, models).select(
        "asset", "date", "n_train", "target", "proba"
    )


def new_day_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_day: date = HOLDOUT_START,
    min_days: int = MIN_TRAINING_DAYS,
    refit: bool = True,
) -> DataFrame:
    """Train and save an anomaly model on each asset's history, then detect anomalies on new days.

    If `refit` is False, reuses the models saved in `output_dir` by a previous run.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    is_new = (F.col("date") >= first_new_day).alias("is_new")
    days = filter_complete_days(shared.load_archive_features(inputs))
    days = materialize(days.select("asset", "date", is_new, *anomalies.FEATURES))
    train = holdout.filter_by_min_days(days.filter(~F.col("is_new")), min_days)
    fitted_models = anomalies.fit_anomaly_models(train)
    models = _refit_or_load_models(outputs, "anomaly_models", fitted_models, refit)
    return anomalies.detect_anomalies(days, models)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 60,
    proba_threshold: float = DEFAULT_STRATEGY_PARAMS.proba_threshold,
) -> DataFrame:
    """Run a walk-forward backtest: refit monthly on past data only and use next-day returns."""
    daily_features = with_next_day(
        shared.load_archive_features(Inputs(spark, data_dir))
    )
    days = filter_complete_days(daily_features).dropna(subset="next_ret").drop("close")
    position = F.when(F.col("proba") > proba_threshold, LONG).otherwise(FLAT)
    return direction.walk_forward(days, min_days).select(
        "asset",
        "date",
        "n_train",
        "next_ret",
        "proba",
        position.alias("position"),
        equity_curve(position * F.col("next_ret"), ASSET_KEYS).alias("cum_strategy"),
        equity_curve(F.col("next_ret"), ASSET_KEYS).alias("cum_buy_hold"),
    )


def strategy_luck_test(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 60,
    proba_threshold: float = DEFAULT_STRATEGY_PARAMS.proba_threshold,
) -> DataFrame:
    """Test per asset whether the walk-forward strategy's return is due to timing or chance."""
    return run_timing_tests(
        walk_forward_backtest(spark, data_dir, min_days, proba_threshold)
    )


def pooled_holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = HOLDOUT_START,
    max_depth: int = pooled.MAX_DEPTH,
) -> DataFrame:
    """Train and save one model on all assets' history, then forecast every asset's holdout days."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    train, test = holdout.train_test_split_by_date(
        shared.load_archive_features(inputs), first_test_day
    )
    if train.isEmpty():
        log.warning("There are no days before %s to train on", first_test_day)
        return create_literal_df(
            spark, [], "asset string, date date, target int, proba double"
        )
    model_path = outputs.path("pooled_model")
    fitted_model = pooled.fit_forest(
        pooled.prepare_training_set(train), max_depth=max_depth
    )
    fitted_model.write().overwrite().save(model_path)
    model = RandomForestClassificationModel.load(model_path)
    return pooled.with_proba(test, model).select("asset", "date", "target", "proba")


def sentiment_ablation(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = HOLDOUT_START,
    max_depth: int = pooled.MAX_DEPTH,
) -> DataFrame:
    """Test whether sentiment improves holdout forecasts compared with using returns alone."""
    daily_features = shared.load_archive_features(Inputs(spark, data_dir))
    return pooled.run_ablation(
        *holdout.train_test_split_by_date(daily_features, first_test_day), max_depth
    )


def pooled_logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a pooled logistic regression of next-day price direction on sentiment and return.

    Reports the iteration count and whether the fit converged.
    """
    schema = "term string, coefficient double, n_rows bigint"
    days = filter_complete_days(shared.load_archive_features(Inputs(spark, data_dir)))
    fit = fit_logistic(days, direction.FORECAST_FEATURES)
    if fit is None:
        log.warning(
            "There is nothing to fit: the days don't include both rises and falls"
        )
        return create_literal_df(spark, [], schema)
    convergence_rows = [(fit.iterations, fit.converged)]
    convergence = create_literal_df(
        spark, convergence_rows, "iterations int, converged boolean"
    )
    level = logging.INFO if fit.converged else logging.WARNING
    Outputs(spark, output_dir).report(
        "logistic_fit", convergence, "Logistic fit", level
    )
    return create_literal_df(
        spark, [(*term, fit.n_rows) for term in fit.coefficients.items()], schema
    )
