"""Model training jobs over a stored feature table. Models are fitted on the train split only.

Pass `in_order` when the features come directly from `feature_table` (see `design_matrix`).
For a stored table, use `features.is_read_in_order` to check whether it applies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.errors import MissingClassError, require_columns
from tickerloom.models.bundle import has_bundle, load_predictor, save_bundle
from tickerloom.models.classifiers import Forest, ClassifierConfig
from tickerloom.models.fitting import fit_all
from tickerloom.models.predictor import Predictor
from tickerloom.models.search import STANDARD_SEARCHES, Search, tune
from tickerloom.models.training_set import TrainingSet
from tickerloom.operators.distributions import exact_quantile
from tickerloom.operators.indicators import FORWARD_RETURN, LABEL
from tickerloom.operators.ranking import leaderboard, ranking_metrics
from tickerloom.operators.training_data import (
    MODEL_INPUTS,
    TRAIN,
    TRAIN_SHARE,
    VALIDATION,
    VALIDATION_SHARE,
    date_splits,
    design_matrix,
    filter_split,
    validate_inputs,
    with_split,
)
from tickerloom.sources.schemas import BAR_KEY
from tickerloom.sources.workspace import cached, scratch_table, materialize_to_parquet

# Default classifier, used when no hyperparameter search is requested.
BASELINE_CLASSIFIER = Forest()


@dataclass(frozen=True)
class TrainingConfig:
    """The input features, train/validation date fractions and label definition for training.

    If `gain` is set, the label is whether the forward return exceeds that threshold. Otherwise,
    the table's existing label is used.
    """

    inputs: Sequence[str] = MODEL_INPUTS
    gain: float | None = None
    train_share: float = TRAIN_SHARE
    validation_share: float = VALIDATION_SHARE

    def __post_init__(self) -> None:
        validate_inputs(self.inputs)
        if not 0 < self.train_share <= self.train_share + self.validation_share <= 1:
            raise ValueError(
                "the train share is above 0, and both shares add up to 1 at most"
            )

    def splits(self, features: DataFrame) -> DataFrame:
        """Assign each date in `features` to a split."""
        return date_splits(features, self.train_share, self.validation_share)

    def labelled(self, features: DataFrame) -> DataFrame:
        """Drop unlabelled rows. If `gain` is set, relabel the rest, with 0 for a NULL return."""
        require_columns(features.columns, [LABEL], "the feature table")
        labelled_df = features.filter(F.col(LABEL).isNotNull())
        if self.gain is None:
            return labelled_df
        return labelled_df.withColumn(
            LABEL, F.when(F.col(FORWARD_RETURN) > self.gain, 1).otherwise(0)
        )

    def with_gain_at(self, features: DataFrame, quantile: float) -> TrainingConfig:
        """Return a copy with `gain` set to the `quantile` of the train split's forward returns."""
        train_df = filter_split(features, self.splits(features), TRAIN)
        gain = exact_quantile(train_df, FORWARD_RETURN, quantile)
        if gain is None:
            raise MissingClassError(
                "no train row has a forward return to choose a gain from"
            )
        return replace(self, gain=gain)


@dataclass(frozen=True)
class _CachedDesignMatrix:
    """The design matrix for selected splits, computed once and persisted while in use."""

    names: Sequence[str]
    rows: DataFrame

    @classmethod
    @contextmanager
    def of(
        cls,
        features: DataFrame,
        study: TrainingConfig,
        *split_names: str,
        in_order: bool = False,
        keep: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached,
    ) -> Iterator[_CachedDesignMatrix]:
        labelled_df = study.labelled(features)
        splits_df = study.splits(labelled_df).filter(F.col("split").isin(*split_names))
        design_df = design_matrix(
            with_split(labelled_df, splits_df), study.inputs, ["split"], in_order
        )
        with keep(design_df) as persisted_df:
            yield cls(study.inputs, persisted_df)

    def on(self, split: str) -> DataFrame:
        return self.rows.filter(F.col("split") == split).drop("split")

    def training_set(self, folds: bool = False) -> TrainingSet:
        return TrainingSet.prepare(self.on(TRAIN), self.names, folds)


def fit_model(
    features: DataFrame,
    model_config: ClassifierConfig = BASELINE_CLASSIFIER,
    study: TrainingConfig = TrainingConfig(),
    in_order: bool = False,
) -> Predictor:
    """Fit a single model without saving it."""
    with _CachedDesignMatrix.of(features, study, TRAIN, in_order=in_order) as matrix:
        training_set = matrix.training_set()
    return fit_all(training_set, [model_config])[0]


def ensure_bundle(
    features: DataFrame,
    bundle_path: str,
    model_config: ClassifierConfig = BASELINE_CLASSIFIER,
    study: TrainingConfig = TrainingConfig(),
    in_order: bool = False,
) -> None:
    """Fit and save a model unless a complete bundle already exists at `bundle_path`."""
    spark = features.sparkSession
    if not has_bundle(spark, bundle_path):
        predictor = fit_model(features, model_config, study, in_order)
        save_bundle(spark, bundle_path, predictor, study=asdict(study))


def train_model(
    features: DataFrame,
    bundle_path: str,
    model_config: ClassifierConfig,
    study: TrainingConfig = TrainingConfig(),
    in_order: bool = False,
) -> DataFrame:
    """Fit and save a single model, and return its probabilities on the validation split.

    During fitting, only the binned training rows and the validation rows remain on disk.
    """
    with _CachedDesignMatrix.of(
        features, study, TRAIN, VALIDATION, in_order=in_order, keep=scratch_table
    ) as matrix:
        training_set = matrix.training_set()
        validation_df = materialize_to_parquet(matrix.on(VALIDATION), "validation")
    [predictor] = fit_all(training_set, [model_config])
    save_bundle(features.sparkSession, bundle_path, predictor, study=asdict(study))
    scored_df = predictor.score(validation_df).select(*BAR_KEY, LABEL, "prob")
    return materialize_to_parquet(scored_df, "scored").withColumn(
        "setting", F.lit(model_config.describe())
    )


def tune_model(
    features: DataFrame,
    bundle_path: str,
    search: Search,
    study: TrainingConfig = TrainingConfig(),
    in_order: bool = False,
) -> DataFrame:
    """Run one hyperparameter search, save the best model, and return a row per trial and fold."""
    spark = features.sparkSession
    with _CachedDesignMatrix.of(features, study, TRAIN, in_order=in_order) as matrix:
        training_set = matrix.training_set(folds=True)
    [best_predictor], trials = tune(training_set, [search])
    save_bundle(spark, bundle_path, best_predictor, study=asdict(study))
    rows = []
    for trial in trials:
        trial_summary = (trial.mean_score, trial.setting == best_predictor.setting)
        for fold, fold_result in enumerate(zip(trial.held_out_rows, trial.fold_scores)):
            rows.append(
                (*asdict(trial.setting).values(), fold, *fold_result, *trial_summary)
            )
    hyperparameter_fields = [
        f"{name} {'double' if isinstance(value, float) else 'int'}"
        for name, value in asdict(best_predictor.setting).items()
    ]
    result_fields = "fold int, held_out_rows bigint, fold_ap double, mean_ap double, is_best boolean"
    return spark.createDataFrame(
        rows, ", ".join([*hyperparameter_fields, result_fields])
    )


def train_and_select(
    features: DataFrame,
    bundle_path: str,
    searches: Sequence[Search] = STANDARD_SEARCHES,
    study: TrainingConfig = TrainingConfig(),
    in_order: bool = False,
) -> DataFrame:
    """Tune one model per search, save them all, and return their validation metrics.

    The model with the highest validation average precision is saved as the bundle's best model.
    """
    spark = features.sparkSession
    with _CachedDesignMatrix.of(
        features, study, TRAIN, VALIDATION, in_order=in_order
    ) as matrix:
        training_set = matrix.training_set(folds=True)
        scored_df = materialize_to_parquet(matrix.on(VALIDATION), "validation")
    tuned_predictors, _ = tune(training_set, searches)
    predictors = {predictor.setting.name: predictor for predictor in tuned_predictors}

    for name, predictor in predictors.items():
        scored_df = predictor.score(scored_df, output=name)
    predictions_df = scored_df.unpivot(LABEL, list(predictors), "model_name", "prob")
    metrics = leaderboard(
        ranking_metrics(predictions_df, ["model_name"]), list(predictors)
    ).collect()

    best_model_name = next(row.model_name for row in metrics if row.is_best)
    save_bundle(
        spark, bundle_path, predictors[best_model_name], tuned_predictors, asdict(study)
    )
    rows = [
        (
            row.model_name,
            predictors[row.model_name].setting.describe(),
            training_set.n_rows,
            row.n_cases,
            row.roc_auc,
            row.average_precision,
            row.is_best,
        )
        for row in metrics
    ]
    return spark.createDataFrame(
        rows,
        "model_name string, setting string, train_rows bigint, validation_rows bigint, "
        "roc_auc double, average_precision double, is_best boolean",
    )


def feature_importance(spark: SparkSession, bundle_path: str) -> DataFrame:
    """Return each feature's split count and share of total gain in the bundle's best model."""
    predictor = load_predictor(spark, bundle_path)
    n_splits, importances = (values.tolist() for values in predictor.split_statistics())
    ranking = sorted(range(len(importances)), key=lambda i: -importances[i])
    model_info = predictor.setting.name, predictor.setting.describe()
    rows = [
        (name, i + 1, *model_info, n_splits[i], importances[i], ranking.index(i) + 1)
        for i, name in enumerate(predictor.scaler.features)
    ]
    return spark.createDataFrame(
        rows,
        "feature string, feature_no int, model_name string, setting string, n_splits bigint, "
        "importance double, importance_rank int",
    )
