"""Build the price panel: one bar per ticker and date, with missing values stored as NULL."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.errors import require_columns
from tickerloom.functions.numbers import finite_or_null, nullify_non_finite
from tickerloom.functions.series import DAILY
from tickerloom.sources.price_files import VENDOR_HEADERS
from tickerloom.sources.schemas import BAR_FIELDS, BAR_KEY, PRICE_FIELDS

DateLike = str | datetime.date

DEFAULT_START = "2010-01-01"


def deduplicate_bars(bars_df: DataFrame, series_col: str = "ticker") -> DataFrame:
    """Deduplicate bars by series and date, and replace non-finite values with NULL.

    Map-side deduplication runs before the shuffle, so heavily duplicated bars do not cause skew.
    The result has at most one row per date in each series.
    """
    return nullify_non_finite(bars_df.dropDuplicates([series_col, "bar_date"]))


def with_close(bars_df: DataFrame) -> DataFrame:
    """Add `close` from `adj_close` if that column exists, otherwise from `close_raw`.

    The source is chosen per table, not per row, as mixing the two would create false price jumps.
    """
    source_col = "adj_close" if "adj_close" in bars_df.columns else "close_raw"
    require_columns(bars_df.columns, [source_col], "the price table")
    return bars_df.withColumn("close", F.col(source_col))


def clean_bars(bars_df: DataFrame) -> DataFrame:
    """Build the deduplicated price panel used by features and backtests.

    Invalid bars are neither repaired nor dropped.
    """
    require_columns(bars_df.columns, BAR_KEY, "the price table")
    return with_close(deduplicate_bars(bars_df))


def normalize_bars(bars_df: DataFrame) -> DataFrame:
    """Standardize vendor headers, cast timestamps to dates, clean the bars and add `bar_no`."""
    input_cols = [name.lower() for name in bars_df.columns]
    rename_map = {
        header: name
        for name, header in VENDOR_HEADERS.items()
        if name not in input_cols
    }
    renamed_df = bars_df.toDF(*[rename_map.get(name, name) for name in input_cols])
    require_columns(renamed_df.columns, BAR_KEY, "the price table")
    fields = [name for name in BAR_FIELDS if name in renamed_df.columns]
    normalized_df = renamed_df.select("ticker", F.col("bar_date").cast("date"), *fields)
    return clean_bars(normalized_df).withColumn(
        "bar_no", DAILY.row_number().cast("bigint")
    )


def adjust_prices(bars_df: DataFrame) -> DataFrame:
    """Overwrite the open, high and low of cleaned bars with values scaled to the adjusted close.

    Adds the adjustment `factor`. It and all three prices are NULL unless both closes are positive.
    """
    require_columns(bars_df.columns, PRICE_FIELDS, "the price table")
    adj_close = F.col("adj_close")
    raw_close = F.col("close_raw")
    with_factor_df = bars_df.withColumn(
        "factor", F.when((adj_close > 0) & (raw_close > 0), adj_close / raw_close)
    )
    prices = {
        name: F.col(name) * F.col("factor")
        for name in ("open_raw", "high_raw", "low_raw")
    }
    return nullify_non_finite(with_factor_df.withColumns(prices), ["factor", *prices])


def filter_date_range(
    bars_df: DataFrame, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Filter to dates from `start` (inclusive) to `end` (exclusive). None means unbounded."""
    if start is not None:
        bars_df = bars_df.filter(F.col("bar_date") >= F.lit(start).cast("date"))
    if end is not None:
        bars_df = bars_df.filter(F.col("bar_date") < F.lit(end).cast("date"))
    return bars_df


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union panels by column name, tagging rows with their `source`. Missing columns are NULL."""
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*") for name, df in panels.items()
    ]
    return nullify_non_finite(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
    )


def quality_report(bars_df: DataFrame) -> DataFrame:
    """Report duplicates, missing values and invalid bars per ticker in a raw price table."""
    prices = [finite_or_null(name) for name in PRICE_FIELDS if name in bars_df.columns]
    quality_checks = {
        "n_empty": F.coalesce(*prices, "volume").isNull(),
        "n_no_close": finite_or_null("close").isNull(),
        "n_not_positive": F.least(*prices) <= 0,
        "n_high_below_low": finite_or_null("high_raw") < finite_or_null("low_raw"),
    }
    per_bar_df = (
        with_close(bars_df)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("copies"),
            *[
                F.first(condition).alias(name)
                for name, condition in quality_checks.items()
            ],
        )
    )
    return per_bar_df.groupBy("ticker").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        *[F.count_if(name).alias(name) for name in quality_checks],
    )
