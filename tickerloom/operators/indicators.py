"""Technical, statistical and calendar indicators for `windowing.with_indicators`.

Inputs must be cleaned bars (see `prices.clean_bars`). Periods are measured in rows per series,
including empty bars. Each indicator is NULL until its own warm-up period is complete.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from tickerloom.functions.numbers import finite_sql
from tickerloom.operators.kernels import (
    ROW_NUMBER,
    Kernel,
    exponential,
    kurtosis,
    seeded,
    skewness,
    wilder,
)
from tickerloom.operators.windowing import (
    Indicator,
    lag,
    lead,
    merged,
    over_trailing_window,
    rolling,
    so_far,
)

LABEL = "target_5d_up"
FORWARD_RETURN = "future_5d_ret"
LABEL_HORIZON = 5
LABEL_GAIN = 0.02

_FILLED_CLOSE = {"_filled": so_far("last(close) IGNORE NULLS")}
_PREVIOUS_CLOSE = {"_previous": lag("close")}
_TRUE_RANGE = {
    "_true_range": f"""CASE WHEN {ROW_NUMBER} > 1 THEN greatest(
        abs(high_raw - low_raw), abs(high_raw - _previous), abs(low_raw - _previous)) END"""
}


def returns(periods: Sequence[int] = (1, 5, 10)) -> Indicator:
    """Define `ret_<k>d`, the return over `k` rows. Missing closes are forward-filled."""
    return Indicator([_FILLED_CLOSE, {f"ret_{k}d": _return_sql(k) for k in periods}])


def moving_averages(lengths: Sequence[int] = (5, 10, 20)) -> Indicator:
    """Define `ma_<n>`, the simple moving average of `n` closes, or NULL if any is missing."""
    output_cols = {f"ma_{n}": f"_mean_close_{n}" for n in lengths}
    return Indicator([merged(map(_rolling_mean_close, lengths))], derived=output_cols)


def ema(span: int = 20) -> Indicator:
    """Define `ema_<span>`, the EMA of the close over the full history, with no warm-up period."""
    return Indicator(kernels={f"ema_{span}": Kernel(exponential, "close", span)})


def volatility(lengths: Sequence[int] = (10, 20)) -> Indicator:
    """Define `rolling_std_<n>`, the sample standard deviation of the last `n` one-row returns."""
    stddev_exprs = merged(map(_rolling_return_stddev, lengths))
    output_cols = {f"rolling_std_{n}": f"_deviation_{n}" for n in lengths}
    return Indicator([*_one_period_return(), stddev_exprs], derived=output_cols)


def rsi(length: int = 14) -> Indicator:
    """Define `rsi_<length>`, the relative strength index, or NULL if the price has not moved."""
    gain_loss_exprs = {
        "_gain": "if(close < _previous, 0, close - _previous)",
        "_loss": "if(close > _previous, 0, _previous - close)",
    }
    avg_gain = f"_gains_{length}"
    avg_loss = f"_losses_{length}"
    return Indicator(
        [_PREVIOUS_CLOSE, gain_loss_exprs],
        {
            avg_gain: Kernel(wilder, "_gain", length),
            avg_loss: Kernel(wilder, "_loss", length),
        },
        {f"rsi_{length}": f"100 * try_divide({avg_gain}, {avg_gain} + {avg_loss})"},
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define `macd` (fast minus slow EMA), `macd_signal` (its EMA) and histogram `macd_hist`."""
    return Indicator(
        kernels={
            "_fast": Kernel(seeded, "close", fast),
            "_slow": Kernel(seeded, "close", slow),
            "_signal": Kernel(seeded, "_fast", signal, minus="_slow"),
        },
        derived={
            "macd": "_fast - _slow",
            "macd_hist": "_fast - _slow - _signal",
            "macd_signal": "_signal",
        },
    )


def bollinger(length: int = 20, num_std: float = 2.0) -> Indicator:
    """Define Bollinger Bands at `num_std` population standard deviations from the mean close.

    `bb_width` is the bandwidth as a percentage of the mean. `bb_pct` (%B) is the relative position
    of the close between the bands.
    """
    middle_band = f"_mean_close_{length}"
    band_offset = (
        f"double({num_std}) * {over_trailing_window('stddev_pop(close)', length)}"
    )
    return Indicator(
        [
            {**_rolling_mean_close(length), "_spread": band_offset},
            {
                "_lower": f"{middle_band} - _spread",
                "_upper": f"{middle_band} + _spread",
            },
        ],
        derived={
            "bb_lower": "_lower",
            "bb_mid": middle_band,
            "bb_upper": "_upper",
            "bb_width": f"try_divide(100 * (_upper - _lower), {middle_band})",
            "bb_pct": "try_divide(close - _lower, _upper - _lower)",
        },
    )


def stochastic(length: int = 14, smooth_k: int = 3, smooth_d: int = 3) -> Indicator:
    """Define the stochastic oscillator: `stoch_k` (smoothed %K) and its moving average `stoch_d`.

    Highs and lows are unadjusted while the close may be adjusted, so values can fall outside 0-100.
    """
    bounds = {
        "_highest": rolling("max", "high_raw", length),
        "_lowest": rolling("min", "low_raw", length),
    }
    raw_k = "try_divide(100 * (close - _lowest), _highest - _lowest)"
    return Indicator(
        [
            bounds,
            {"stoch_k": rolling("avg", raw_k, smooth_k)},
            {"stoch_d": rolling("avg", "stoch_k", smooth_d)},
        ]
    )


def true_range() -> Indicator:
    """Define `true_range`, the largest difference among the high, low and previous close."""
    return Indicator(
        [_PREVIOUS_CLOSE, _TRUE_RANGE], derived={"true_range": "_true_range"}
    )


def atr(length: int = 14) -> Indicator:
    """Define `atr_<length>`, the average true range with Wilder's smoothing."""
    atr_kernel = Kernel(wilder, "_true_range", length)
    return Indicator([_PREVIOUS_CLOSE, _TRUE_RANGE], {f"atr_{length}": atr_kernel})


def obv() -> Indicator:
    """Define `obv`, the on-balance volume. The first row's volume counts as positive."""
    obv_expr = so_far(
        f"sum(if({ROW_NUMBER} = 1, 1, signum(close - _previous)) * volume)"
    )
    return Indicator([_PREVIOUS_CLOSE, {"obv": obv_expr}])


def extremes(length: int = 252, name: str = "52w") -> Indicator:
    """Define the max and min close over up to `length` rows, and the relative distance to each."""
    high_col, low_col = f"high_{name}", f"low_{name}"
    high_stages = _rolling_extreme("max", "greatest", high_col, length)
    low_stages = _rolling_extreme("min", "least", low_col, length)
    return Indicator(
        [merged(stages) for stages in zip(high_stages, low_stages)],
        derived={
            f"dist_{name}_high": f"try_divide({high_col} - close, {high_col})",
            f"dist_{name}_low": f"try_divide(close - {low_col}, {low_col})",
        },
    )


def moments(length: int = 20) -> Indicator:
    """Define rolling population skewness and excess kurtosis of returns; NULL at zero variance."""
    moment_funcs = {f"skew_{length}": skewness, f"kurt_{length}": kurtosis}
    return Indicator(
        [*_one_period_return(), _rolling_return_stddev(length)],
        {
            f"_{name}": Kernel(func, "_return", length)
            for name, func in moment_funcs.items()
        },
        {name: f"if(_deviation_{length} > 0, _{name}, NULL)" for name in moment_funcs},
    )


def zscore(length: int = 20) -> Indicator:
    """Define the return's z-score over the last `length` rows, using sample standard deviation."""
    window_stats = {
        f"_mean_{length}": over_trailing_window("avg(_return)", length),
        **_rolling_return_stddev(length),
    }
    z_expr = f"try_divide(_return - _mean_{length}, _deviation_{length})"
    return Indicator(
        [*_one_period_return(), window_stats], derived={f"zscore_ret_{length}": z_expr}
    )


def calendar_fields() -> Indicator:
    """Define `dayofweek` (Monday is 0), `is_weekend` and `month`."""
    return Indicator(
        derived={
            "dayofweek": "weekday(bar_date)",
            "is_weekend": "weekday(bar_date) >= 5",
            "month": "month(bar_date)",
        }
    )


def month_dummies() -> Indicator:
    """One-hot encode the month as `m_1` to `m_12`. All twelve are emitted for a stable schema."""
    return Indicator(derived={f"m_{n}": f"month(bar_date) = {n}" for n in range(1, 13)})


def forward_label(
    horizon: int = LABEL_HORIZON,
    threshold: float = LABEL_GAIN,
    unknown_as_null: bool = False,
) -> Indicator:
    """Define the forward return over `horizon` rows and a 0/1 label for exceeding `threshold`.

    Rows with an unknown forward return are labeled 0. Set `unknown_as_null` to label them NULL
    instead and exclude them from training.
    """
    return_col = f"future_{horizon}d_ret"
    label = f"int({finite_sql(return_col)} > double('{threshold}'))"
    return Indicator(
        [
            _FILLED_CLOSE,
            {return_col: f"try_divide({lead('_filled', horizon)}, _filled) - 1"},
        ],
        derived={
            f"target_{horizon}d_up": (
                label if unknown_as_null else f"coalesce({label}, 0)"
            )
        },
    )


def label_date(horizon: int = LABEL_HORIZON) -> Indicator:
    """Define `label_date`, the date the label becomes known, or NULL until that bar exists."""
    return Indicator([{"label_date": lead("bar_date", horizon)}])


def looks_ahead(name: str) -> bool:
    """Return whether a column holds look-ahead data. All such columns use one of these prefixes."""
    return name.lower().startswith(("future_", "target", "label_", "next_", "pnl"))


def _return_sql(periods: int) -> str:
    return f"try_divide(_filled, {lag('_filled', periods)}) - 1"


def _rolling_mean_close(length: int) -> dict[str, str]:
    return {f"_mean_close_{length}": rolling("avg", "close", length)}


def _one_period_return() -> list[dict[str, str]]:
    return [_FILLED_CLOSE, {"_return": _return_sql(1)}]


def _rolling_return_stddev(length: int) -> dict[str, str]:
    return {f"_deviation_{length}": rolling("stddev_samp", "_return", length)}


def _rolling_extreme(
    agg_func: str, combine_func: str, name: str, length: int
) -> list[dict[str, str]]:
    """Build a rolling max or min of the close in three stages of increasing window size.

    Spark recomputes a sliding window aggregate for every row. Combining the results of shorter,
    possibly overlapping windows takes 18 operations per row for a one-year window instead of 252.
    """
    short_span = math.ceil(length ** (1 / 3))
    medium_span = min(short_span**2, length)

    def expand_window(source_col: str, span: int, target_span: int) -> str:
        offsets = [*range(span, target_span - span, span), target_span - span]
        return f"{combine_func}({source_col}, {', '.join(lag(source_col, offset) for offset in offsets)})"

    return [
        {f"_narrow_{name}": over_trailing_window(f"{agg_func}(close)", short_span)},
        {f"_wider_{name}": expand_window(f"_narrow_{name}", short_span, medium_span)},
        {name: expand_window(f"_wider_{name}", medium_span, length)},
    ]
