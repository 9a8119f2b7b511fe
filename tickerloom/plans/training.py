"""Queries for training data preparation, classifier training and tuning, and backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import backtest, reports, training
from tickerloom.jobs.backtest import FULL_RUN_TRADING, Trading
from tickerloom.jobs.features import is_read_in_order
from tickerloom.models import validation
from tickerloom.models.bundle import load_predictor, save_bundle
from tickerloom.models.classifiers import Boost, Forest, ClassifierConfig, Tree
from tickerloom.models.scaler import Scaler
from tickerloom.models.search import STANDARD_SEARCHES, TREE_SEARCH, Search
from tickerloom.operators import training_data
from tickerloom.operators.distributions import monthly_drift
from tickerloom.operators.features import feature_table, with_label
from tickerloom.operators.indicators import FORWARD_RETURN, LABEL, label_date
from tickerloom.operators.training_data import (
    MODEL_INPUTS,
    TRAIN,
    date_splits,
    with_split,
)
from tickerloom.plans import inputs
from tickerloom.plans.features import build_feature_table
from tickerloom.sources import files
from tickerloom.sources.catalog import DAILY_BARS
from tickerloom.sources.schemas import BAR_KEY
from tickerloom.sources.tables import write_parquet
from tickerloom.sources.workspace import checkpoint, new_run_dir

# A small momentum and volatility model with a larger holdout than the default.
SHORT_HORIZON_STUDY = training.TrainingConfig(
    inputs=(
        "ret_5d",
        "ret_10d",
        "rolling_std_20",
        "rsi_14",
        "bb_width",
        "dist_52w_high",
    ),
    train_share=0.6,
    validation_share=0.2,
)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's label and imputed features, and save the feature order to a file."""
    feature_names = "\n".join(MODEL_INPUTS)
    files.write_text(
        spark, f"{new_run_dir(spark, 'design')}/feature_names.txt", feature_names
    )
    return training_data.design_matrix(
        feature_table(inputs.bars(spark, data_dir)), in_order=True
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bars chronologically: the first 70% of dates are train, the next 15% validation."""
    return with_split(
        inputs.bars(spark, data_dir).select(*BAR_KEY),
        _load_date_splits(spark, data_dir),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that balance the two classes in the training set."""
    return training_data.with_class_weights(_load_train_labels(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training set, save it, and standardize the design matrix."""
    design_df = _build_split_design_matrix(spark, data_dir)
    scaler = Scaler.fit(design_df.filter(F.col("split") == TRAIN), MODEL_INPUTS)
    scaler.save(spark, f"{new_run_dir(spark, 'scaler')}/scaler.json")
    return scaler.transform(design_df)


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three stratified, unshuffled folds."""
    return training_data.with_folds(checkpoint(_load_train_labels(spark, data_dir)))


def train_decision_tree(
    spark: SparkSession, data_dir: str, setting: Tree = Tree()
) -> DataFrame:
    """Fit and save a class-balanced decision tree, and score the validation set."""
    return _fit_model(spark, data_dir, setting)


def train_random_forest(
    spark: SparkSession, data_dir: str, setting: Forest = Forest()
) -> DataFrame:
    """Fit and save a class-balanced random forest, and score the validation set."""
    return _fit_model(spark, data_dir, setting)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, setting: Boost = Boost()
) -> DataFrame:
    """Fit and save gradient-boosted trees, and score the validation set."""
    return _fit_model(spark, data_dir, setting)


def random_search(
    spark: SparkSession, data_dir: str, search: Search = TREE_SEARCH
) -> DataFrame:
    """Run a cross-validated random search, refit and save the best model, and return all trials."""
    features = feature_table(inputs.bars(spark, data_dir))
    return training.tune_model(
        features, new_run_dir(spark, "models"), search, in_order=True
    )


def train_and_select_model(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = STANDARD_SEARCHES
) -> DataFrame:
    """Tune tree, forest and boosted models, compare them on the validation set, and save them."""
    features = build_feature_table(spark, data_dir)
    bundle_path = new_run_dir(spark, "models")
    in_order = is_read_in_order(features)
    return training.train_and_select(features, bundle_path, searches, in_order=in_order)


def relabel_and_retrain(
    spark: SparkSession,
    data_dir: str,
    config: training.TrainingConfig = SHORT_HORIZON_STUDY,
    gain_quantile: float = 0.75,
) -> DataFrame:
    """Fit and save a model with custom features, splits and label, and score every bar.

    If `config.gain` is unset, it defaults to the `gain_quantile` of training set forward returns.
    """
    required_columns = [*BAR_KEY, FORWARD_RETURN, LABEL, *config.inputs]
    features = build_feature_table(spark, data_dir, required_columns)
    bundle_path = new_run_dir(spark, "models")
    in_order = is_read_in_order(features)
    if config.gain is None:
        config = config.with_gain_at(features, gain_quantile)
    training.ensure_bundle(features, bundle_path, study=config, in_order=in_order)
    predictor = load_predictor(spark, bundle_path)
    labelled_df = config.labelled(features)
    design_df = training_data.design_matrix(
        labelled_df, config.inputs, [FORWARD_RETURN], in_order
    )
    return with_split(predictor.score(design_df), config.splits(features)).select(
        *BAR_KEY,
        "split",
        FORWARD_RETURN,
        F.lit(config.gain).cast("double").alias("gain"),
        F.col(LABEL).alias("target"),
        F.lit(",".join(predictor.scaler.features)).alias("inputs"),
        "prob",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, bundle_path: str | None = None
) -> DataFrame:
    """Rank features by importance in the best saved model, fitting one if none exists."""
    bundle_path = bundle_path or new_run_dir(spark, "models")
    training.ensure_bundle(
        feature_table(inputs.bars(spark, data_dir)), bundle_path, in_order=True
    )
    return training.feature_importance(spark, bundle_path)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift from its training distribution on later dates."""
    design_df = _build_split_design_matrix(spark, data_dir)
    is_train = F.col("split") == TRAIN
    return monthly_drift(
        design_df.filter(is_train), design_df.filter(~is_train), MODEL_INPUTS
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar before and after a save/load round trip of the model.

    Columns are reversed for the loaded model to show that it selects features by name.
    """
    features = build_feature_table(spark, data_dir)
    bundle_path = new_run_dir(spark, "models")
    fitted_model = training.fit_model(features, in_order=is_read_in_order(features))
    save_bundle(spark, bundle_path, fitted_model)
    scored_df = fitted_model.score(features, output="prob_before")
    loaded_model = load_predictor(spark, bundle_path)
    return loaded_model.score(scored_df.select(*reversed(scored_df.columns))).select(
        *BAR_KEY,
        loaded_model.scaler.missing_count().alias("n_zero_filled"),
        "prob_before",
        "prob",
    )


def score_and_backtest(
    spark: SparkSession,
    data_dir: str,
    bundle_path: str | None = None,
    trading: Trading = FULL_RUN_TRADING,
) -> DataFrame:
    """Backtest a saved model on all bars, fitting one if none exists, and write the results.

    The training dates are included, so the result is in-sample; see `holdout_evaluation`.
    """
    features = build_feature_table(spark, data_dir)
    run_dir = new_run_dir(spark, "backtest")
    bundle_path = bundle_path or f"{run_dir}/models"
    in_order = is_read_in_order(features)
    training.ensure_bundle(features, bundle_path, in_order=in_order)
    predictions = backtest.score_and_backtest(
        features, bundle_path, run_dir, trading, in_order=in_order
    )
    return _join_equity_curve(predictions, "close", reports.CURVE.read(spark, run_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model's in-sample and out-of-sample ranking quality and trading performance."""
    features = build_feature_table(spark, data_dir)
    predictor = training.fit_model(features, in_order=is_read_in_order(features))
    return validation.evaluate_splits(features, predictor, FULL_RUN_TRADING.threshold)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    setting: ClassifierConfig = training.BASELINE_CLASSIFIER,
) -> DataFrame:
    """Backtest each year with a model trained only on earlier data, avoiding look-ahead bias."""
    features_df = feature_table(inputs.bars(spark, data_dir), label_date())
    stored_df = write_parquet(features_df, new_run_dir(spark, "features"))
    positions_df = checkpoint(
        FULL_RUN_TRADING.book(validation.walk_forward(stored_df, setting))
    )
    return _join_equity_curve(
        positions_df, "train_rows", FULL_RUN_TRADING.curve(positions_df)
    )


def _load_date_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_splits(DAILY_BARS.read(spark, data_dir))


def _build_split_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    design_df = training_data.design_matrix(
        feature_table(inputs.bars(spark, data_dir)), in_order=True
    )
    split_df = with_split(design_df, _load_date_splits(spark, data_dir))
    return checkpoint(split_df.select(*BAR_KEY, "split", LABEL, *MODEL_INPUTS))


def _load_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = with_label(inputs.closes(spark, data_dir)).select(*BAR_KEY, LABEL)
    return training_data.filter_split(labels, _load_date_splits(spark, data_dir), TRAIN)


def _fit_model(
    spark: SparkSession, data_dir: str, setting: ClassifierConfig
) -> DataFrame:
    features = feature_table(inputs.bars(spark, data_dir))
    return training.train_model(
        features, new_run_dir(spark, "models"), setting, in_order=True
    )


def _join_equity_curve(
    positions_df: DataFrame, extra_col: str, curve_df: DataFrame
) -> DataFrame:
    """Join daily return and portfolio value to each position. The curve has one row per date."""
    return positions_df.join(F.broadcast(curve_df), "bar_date").select(
        *BAR_KEY,
        extra_col,
        "prob",
        "position",
        "next_return",
        "pnl",
        "daily_return",
        "portfolio",
    )
