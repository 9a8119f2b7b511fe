"""Training data preparation: model inputs, date splits, class weights and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.errors import require_columns
from tickerloom.functions.numbers import quoted
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.operators.blocks import with_running_totals
from tickerloom.operators.indicators import LABEL, looks_ahead
from tickerloom.operators.kernels import forward_fill
from tickerloom.sources.schemas import BAR_FIELDS, BAR_KEY

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
N_FOLDS = 3
TRAIN_SHARE, VALIDATION_SHARE = 0.7, 0.15

# Feature table columns used as model inputs by default.
MODEL_INPUTS = (
    *BAR_FIELDS,
    *"""close ret_1d ret_5d ret_10d ma_5 ma_10 ma_20 ema_20 rolling_std_10 rolling_std_20 rsi_14
    macd macd_hist macd_signal bb_lower bb_mid bb_upper bb_width bb_pct stoch_k stoch_d atr_14 obv
    high_52w low_52w dist_52w_high dist_52w_low skew_20 kurt_20 zscore_ret_20""".split(),
)


def validate_inputs(input_columns: Sequence[str]) -> None:
    """Raise `ValueError` if `input_columns` is empty, has duplicates or leaks future data."""
    if not input_columns or len(set(input_columns)) < len(input_columns):
        raise ValueError("a model needs one or more inputs, each named once")
    if lookahead_columns := list(filter(looks_ahead, input_columns)):
        raise ValueError(
            f"{', '.join(lookahead_columns)} cannot be a model input: it looks ahead"
        )


def design_matrix(
    features: DataFrame,
    input_columns: Sequence[str] = MODEL_INPUTS,
    passthrough_columns: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Return the key, passthrough columns, label and imputed inputs for each labelled row.

    NULL inputs are forward-filled, or set to 0 if there is no earlier value. Filling is done per
    ticker so that one ticker's future values cannot leak into the first rows of the next.

    Set `in_order` to avoid shuffling the features when each ticker is already in a single
    partition and sorted by date, as in the output of `feature_table`. Verify this ordering first
    for a table read from files.
    """
    validate_inputs(input_columns)
    require_columns(
        features.columns, [*BAR_KEY, LABEL, *input_columns], "the feature table"
    )
    labelled = features.filter(F.col(LABEL).isNotNull())
    if in_order:
        cast_exprs = [
            f"double({quoted(name)}) AS {quoted(name)}" for name in input_columns
        ]
        projected = labelled.selectExpr(
            *BAR_KEY, *passthrough_columns, LABEL, *cast_exprs
        )
        return projected.mapInArrow(
            lambda batches: forward_fill(batches, input_columns), projected.schema
        )
    cumulative_window = f"({DAILY.clause} ROWS UNBOUNDED PRECEDING)"
    fill_exprs = [
        f"double(coalesce(last({quoted(name)}) IGNORE NULLS OVER {cumulative_window}, 0)) AS {quoted(name)}"
        for name in input_columns
    ]
    return labelled.selectExpr(*BAR_KEY, *passthrough_columns, LABEL, *fill_exprs)


def date_splits(
    df: DataFrame,
    train_share: float = TRAIN_SHARE,
    validation_share: float = VALIDATION_SHARE,
) -> DataFrame:
    """Number the distinct dates and split them chronologically into train, validation and test."""
    calendar = SeriesSpec()
    dates = (
        df.select("bar_date").distinct().withColumn("date_no", calendar.row_number())
    )
    n_dates = F.count("*").over(calendar.whole)
    split = (
        F.when(F.col("date_no") <= F.floor(n_dates * train_share), TRAIN)
        .when(
            F.col("date_no") <= F.floor(n_dates * (train_share + validation_share)),
            VALIDATION,
        )
        .otherwise(TEST)
    )
    return dates.withColumn("split", split)


def with_split(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add `date_no` and `split` by broadcasting the `date_splits` output (one row per date)."""
    return df.join(F.broadcast(splits), "bar_date").select(
        *df.columns, "date_no", "split"
    )


def filter_split(df: DataFrame, splits: DataFrame, split_name: str) -> DataFrame:
    """Return the rows whose date belongs to the given split."""
    return with_split(df, splits.filter(F.col("split") == split_name)).select(
        *df.columns
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add two class weight columns, each giving both classes the same total weight.

    `balanced_weight` has a mean of 1; `boost_weight` fixes the negative class weight at 1.
    """
    counts = train.groupBy(LABEL).agg(F.count("*").alias("in_class"))
    class_count = F.col("in_class")
    total = F.sum("in_class").over(Window.partitionBy())
    balanced_weight = total / (2 * class_count)
    boost_weight = F.when(
        F.col(LABEL) == 1, (total - class_count) / class_count
    ).otherwise(1.0)
    weights = counts.select(
        LABEL,
        balanced_weight.alias("balanced_weight"),
        boost_weight.alias("boost_weight"),
    )
    weighted = train.join(F.broadcast(weights), LABEL)
    return weighted.select(*train.columns, "balanced_weight", "boost_weight")


def with_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified `fold`, splitting each class into equal ranges ordered by ticker and date.

    A row's rank in its class is its rank within the ticker plus the class count of all preceding
    tickers, so the global sort needs only one row per ticker. `train` is scanned twice.
    """
    is_positive = F.col(LABEL) == 1
    class_counts = train.groupBy("ticker").agg(
        F.count_if(is_positive).alias("_ones"), F.count_if(~is_positive).alias("_zeros")
    )
    totals = with_running_totals(
        class_counts,
        [],
        ["ticker"],
        {"_ones_so_far": "_ones", "_zeros_so_far": "_zeros"},
    )
    n_positive, n_negative = totals.agg(F.sum("_ones"), F.sum("_zeros")).first()

    def assign_fold(
        in_class: Column, count_column: str, class_size: int | None
    ) -> Column:
        rank = (
            F.col(f"{count_column}_so_far")
            - F.col(count_column)
            + F.count_if(in_class).over(DAILY.so_far)
            - 1
        )
        return F.floor(F.try_divide(rank * n_folds, F.lit(class_size or 0)))

    fold_index = F.when(
        is_positive, assign_fold(is_positive, "_ones", n_positive)
    ).otherwise(assign_fold(~is_positive, "_zeros", n_negative))
    return train.join(totals, "ticker").select(
        *train.columns, fold_index.cast("int").alias("fold")
    )
