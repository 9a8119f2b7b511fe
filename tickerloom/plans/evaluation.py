"""Queries that evaluate precomputed model predictions against realized returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.calendar import month_start
from tickerloom.operators import ranking
from tickerloom.operators.features import with_label
from tickerloom.operators.indicators import FORWARD_RETURN, LABEL
from tickerloom.operators.positions import DEFAULT_THRESHOLD
from tickerloom.operators.signals import MODEL_NAMES, unpivot_models, monthly_breadth
from tickerloom.operators.training_data import VALIDATION, date_splits, filter_split
from tickerloom.plans import inputs
from tickerloom.sources.catalog import DAILY_BARS, MODEL_SIGNALS
from tickerloom.sources.workspace import checkpoint


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    leaderboard = _build_leaderboard(_load_predictions(spark, data_dir))
    return leaderboard.select("model_name", "n_cases", "n_positive", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, the metric for tuning and model selection."""
    leaderboard = _build_leaderboard(_load_predictions(spark, data_dir))
    return leaderboard.select(
        "model_name", "n_cases", "n_positive", "average_precision"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision on the validation split and flag the best model."""
    splits = date_splits(DAILY_BARS.read(spark, data_dir))
    return _build_leaderboard(
        filter_split(_load_predictions(spark, data_dir), splits, VALIDATION)
    ).drop("n_positive")


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per model and month, to within 0.005."""
    # Checkpoint because months whose estimate may exceed the error tolerance are scanned again.
    labelled = checkpoint(
        _load_labelled_signals(spark, data_dir).drop("ticker", "close", FORWARD_RETURN)
    )
    predictions = unpivot_models(
        labelled.withColumn("month_start", month_start()), ["month_start", LABEL]
    )
    return ranking.approximate_ranking_metrics(
        predictions, ["model_name", "month_start"]
    )


def held_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers each model scores, and would hold, per month."""
    return monthly_breadth(MODEL_SIGNALS.read(spark, data_dir), DEFAULT_THRESHOLD)


def signal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hit rate per 0.1-wide probability bin, to guide the trading threshold."""
    return ranking.calibration(_load_predictions(spark, data_dir), ["model_name"])


def _load_labelled_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(inputs.closes_with_signals(spark, data_dir))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_models(
        _load_labelled_signals(spark, data_dir),
        keep=["bar_date", FORWARD_RETURN, LABEL],
    )


def _build_leaderboard(predictions: DataFrame) -> DataFrame:
    return ranking.leaderboard(
        ranking.ranking_metrics(predictions, ["model_name"]), MODEL_NAMES
    )
