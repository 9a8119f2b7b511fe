"""Probability signals from external models, stored as one `prob_<model>` column per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.calendar import month_start
from tickerloom.functions.numbers import finite_or_null, nullify_non_finite
from tickerloom.sources.schemas import BAR_KEY

# In order of precedence when models tie.
MODEL_NAMES = ("tree", "forest", "boost")
DEFAULT_MODEL = "boost"


def with_signals(bars_df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Left join signals onto deduplicated bars. Bars without a signal get NULL.

    Both inputs may contain duplicates. A single aggregation deduplicates and merges them, at about
    half the cost of two deduplications and a join.
    """
    union_df = bars_df.withColumn("_is_bar", F.lit(True)).unionByName(
        signals_df, allowMissingColumns=True
    )
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in BAR_KEY
    ]
    return nullify_non_finite(
        union_df.groupBy(*BAR_KEY).agg(*agg_exprs).filter("_is_bar").drop("_is_bar")
    )


def select_model_signals(
    signals_df: DataFrame, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Select one model's signals, renaming its probability column to `prob`."""
    return signals_df.select(*BAR_KEY, F.col(f"prob_{model_name}").alias("prob"))


def unpivot_models(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot the model columns into `model_name` and `prob`, with `keep` as the ID columns."""
    prob_cols = [F.col(f"prob_{name}").alias(name) for name in MODEL_NAMES]
    return df.select(*keep, *prob_cols).unpivot(
        list(keep), list(MODEL_NAMES), "model_name", "prob"
    )


def monthly_breadth(
    signals_df: DataFrame, threshold: float, sketch_bits: int = 14
) -> DataFrame:
    """Estimate how many distinct tickers each model scored and would buy in each month.

    HyperLogLog sketches ignore duplicates, so the signal rows are scanned once and never shuffled.
    The default sketch size gives a standard error below 1%.
    """
    # Hash first so that an empty ticker is counted; the sketch skips empty strings.
    ticker_hash = F.xxhash64("ticker")

    def approx_count_tickers(condition: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(condition, ticker_hash), sketch_bits)
        )

    def build_breadth_struct(model_name: str) -> Column:
        prob = finite_or_null(f"prob_{model_name}")
        return F.struct(
            F.lit(model_name).alias("model_name"),
            approx_count_tickers(prob.isNotNull()).alias("scored_tickers"),
            approx_count_tickers(prob >= threshold).alias("held_tickers"),
        )

    monthly_df = signals_df.groupBy(month_start().alias("month_start")).agg(
        F.array(*map(build_breadth_struct, MODEL_NAMES)).alias("_models")
    )
    return (
        monthly_df.select("month_start", F.inline("_models"))
        .filter(F.col("scored_tickers") > 0)
        .select("model_name", "month_start", "scored_tickers", "held_tickers")
    )
