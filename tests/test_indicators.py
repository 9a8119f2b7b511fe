"""Tests for indicators against hand-computed values and for feature table invariants."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.helpers import assert_same_rows, bars_from_closes, collect_column, day
from tickerloom.operators import indicators
from tickerloom.operators.features import feature_table
from tickerloom.operators.indicators import FORWARD_RETURN, LABEL
from tickerloom.operators.prices import clean_bars
from tickerloom.operators.windowing import with_indicators


def compute_indicator(spark, closes, indicator, column_name):
    return collect_column(
        with_indicators(clean_bars(bars_from_closes(spark, A=closes)), indicator),
        column_name,
    )


def noise(seed: int, length: int) -> list[float]:
    rng = random.Random(seed)
    return [rng.uniform(40, 60) for _ in range(length)]


def test_returns_forward_fill_missing_closes(spark):
    values = compute_indicator(
        spark, [None, 100, math.nan, 110, None], indicators.returns(), "ret_1d"
    )
    assert values == [None, None, 0, approx(0.1), 0]


def test_ema_weights_decay_across_missing_values(spark):
    values = compute_indicator(
        spark, [None, 10, None, 20, 30], indicators.ema(), "ema_20"
    )
    assert values == [None, 10, 10, approx(11.042184), approx(12.847690)]


def test_moments_are_not_bias_corrected(spark):
    closes = [1, 2, 6, 30, 270, 5670]
    assert compute_indicator(spark, closes, indicators.moments(5), "skew_5")[
        -1
    ] == approx(1.100574)
    assert compute_indicator(spark, closes, indicators.moments(5), "kurt_5")[
        -1
    ] == approx(-0.346875)


def test_positive_label_requires_return_strictly_above_threshold(spark):
    closes = [4, 5, 7]
    assert compute_indicator(
        spark, closes, indicators.forward_label(1, 0.25), "target_1d_up"
    ) == [0, 1, 0]
    nullable_label = indicators.forward_label(1, 0.25, unknown_as_null=True)
    assert compute_indicator(spark, closes, nullable_label, "target_1d_up") == [
        0,
        1,
        None,
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 27, 28, 64, 65])
def test_rolling_high_uses_exact_window_frame(spark, length):
    closes = [200 - i + jitter / 10 for i, jitter in enumerate(noise(1, 90))]
    expected = [max(closes[max(0, end - length) : end]) for end in range(1, 91)]
    assert (
        compute_indicator(spark, closes, indicators.extremes(length, "n"), "high_n")
        == expected
    )


def test_indicators_have_independent_warm_up_periods(spark):
    features = feature_table(
        clean_bars(bars_from_closes(spark, A=noise(2, 50)))
    ).toPandas()
    warm_up = {
        "ema_20": 0,
        "obv": 0,
        "high_52w": 0,
        "rsi_14": 14,
        "atr_14": 14,
        "stoch_k": 15,
    }
    warm_up |= {
        "stoch_d": 17,
        "bb_mid": 19,
        "skew_20": 20,
        "macd": 25,
        "macd_signal": 33,
    }
    assert features[list(warm_up)].isna().sum().to_dict() == warm_up


def test_flat_prices_give_exact_zeros_and_nulls(spark):
    features = feature_table(clean_bars(bars_from_closes(spark, A=[0.1] * 40)))
    last_row = features.where(F.col("bar_date") == day(39)).first()
    assert (
        last_row.ema_20,
        last_row.macd,
        last_row.rolling_std_20,
        last_row.bb_width,
    ) == (0.1, 0, 0, 0)
    for name in ("rsi_14", "bb_pct", "stoch_k", "skew_20", "kurt_20", "zscore_ret_20"):
        assert last_row[name] is None


def test_features_have_no_lookahead_or_cross_ticker_leakage(spark):
    closes = noise(3, 60)
    extreme_closes = [1e308, -1e308, 1e-308] * 15
    single_ticker_df = feature_table(clean_bars(bars_from_closes(spark, B=closes[:45])))
    multi_ticker_df = feature_table(
        clean_bars(
            bars_from_closes(spark, A=extreme_closes, B=closes, C=extreme_closes)
        )
    )
    overlap_df = multi_ticker_df.where(
        (F.col("ticker") == "B") & (F.col("bar_date") < day(45))
    )
    assert_same_rows(
        overlap_df.drop(FORWARD_RETURN, LABEL),
        single_ticker_df.drop(FORWARD_RETURN, LABEL),
    )
    values = [
        value
        for row in multi_ticker_df.collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, values))


def test_rejects_conflicting_indicators(spark):
    bars = clean_bars(bars_from_closes(spark, A=[1]))
    with pytest.raises(ValueError, match="differently"):
        with_indicators(bars, indicators.macd(), indicators.macd(fast=5))
