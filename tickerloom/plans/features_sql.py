"""DuckDB reference queries used to validate the queries in `features`."""

from tickerloom.plans.inputs_sql import (
    BAR_FIELDS,
    BARS,
    BY_TICKER,
    LABELS,
    MERGED_BARS,
    TRADE_BARS,
    TRADES,
    finite_prices,
)


def _trailing_window(window_size: int) -> str:
    return f"({BY_TICKER} ROWS {window_size - 1} PRECEDING)"


def _full_window_aggregate(agg_func: str, expr: str, window_size: int) -> str:
    over_clause = f"OVER {_trailing_window(window_size)}"
    return f"CASE WHEN count({expr}) {over_clause} = {window_size} THEN {agg_func}({expr}) {over_clause} END"


def _central_moment(values: str, order: int) -> str:
    """Build SQL for a central moment of a list, which is exactly 0 if all values are equal."""
    return f"""CASE WHEN list_min({values}) = list_max({values}) THEN 0 ELSE list_avg(
        list_transform({values}, lambda x: pow(x - list_avg({values}), {order}))) END"""


def _ema_step(prev_ema: str, value: str, gap: str, span: int, seed: str) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - {alpha}, {gap})"
    return f"""CASE WHEN {value} IS NULL THEN {prev_ema} WHEN {prev_ema} IS NULL THEN {seed}
        ELSE ({decay} * {prev_ema} + {alpha} * {value}) / ({decay} + {alpha}) END"""


_BASE_CTES = f"""{LABELS},
neighbours AS (
    SELECT *, adj_close AS close, row_number() OVER w AS n, count(adj_close) OVER w AS n_closes,
           avg(adj_close) OVER w AS mean_close, lag(adj_close) OVER w AS previous,
           filled_close / nullif(lag(filled_close, 1) OVER w, 0) - 1 AS ret_1d,
           filled_close / nullif(lag(filled_close, 5) OVER w, 0) - 1 AS ret_5d,
           filled_close / nullif(lag(filled_close, 10) OVER w, 0) - 1 AS ret_10d
    FROM filled WINDOW w AS ({BY_TICKER})),
steps AS MATERIALIZED (
    SELECT *, close - previous AS move,
           CASE WHEN n > 1 THEN greatest(abs(high_raw - low_raw), abs(high_raw - previous),
                                         abs(low_raw - previous)) END AS true_range,
           n - max(CASE WHEN close IS NOT NULL THEN n END) OVER (
               {BY_TICKER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM neighbours)"""

_ROLLING = f"""
frames AS (
    SELECT *, {_full_window_aggregate("avg", "close", 5)} AS ma_5, {_full_window_aggregate("avg", "close", 10)} AS ma_10,
           {_full_window_aggregate("avg", "close", 20)} AS ma_20, {_full_window_aggregate("list", "close", 20)} AS closes,
           {_full_window_aggregate("list", "ret_1d", 10)} AS short_returns, {_full_window_aggregate("list", "ret_1d", 20)} AS rets,
           {_full_window_aggregate("max", "high_raw", 14)} AS highest, {_full_window_aggregate("min", "low_raw", 14)} AS lowest,
           max(close) OVER {_trailing_window(252)} AS high_52w, min(close) OVER {_trailing_window(252)} AS low_52w,
           sum(CASE WHEN n = 1 THEN 1 ELSE sign(move) END * CAST(volume AS DOUBLE))
               OVER ({BY_TICKER}) AS obv
    FROM steps),
spreads AS (
    SELECT * EXCLUDE (closes, short_returns, rets), ma_20 AS bb_mid,
           ma_20 - 2 * sqrt({_central_moment("closes", 2)}) AS bb_lower,
           ma_20 + 2 * sqrt({_central_moment("closes", 2)}) AS bb_upper,
           sqrt({_central_moment("short_returns", 2)} * 10 / 9) AS rolling_std_10,
           {_central_moment("rets", 2)} AS m2, {_central_moment("rets", 3)} AS m3, {_central_moment("rets", 4)} AS m4,
           list_avg(rets) AS mean_return,
           {_full_window_aggregate("avg", "100 * (close - lowest) / nullif(highest - lowest, 0)", 3)} AS stoch_k
    FROM frames),
rolling AS (
    SELECT *, sqrt(m2 * 20 / 19) AS rolling_std_20, {_full_window_aggregate("avg", "stoch_k", 3)} AS stoch_d,
           100 * (bb_upper - bb_lower) / nullif(bb_mid, 0) AS bb_width,
           (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_pct,
           (high_52w - close) / nullif(high_52w, 0) AS dist_52w_high,
           (close - low_52w) / nullif(low_52w, 0) AS dist_52w_low,
           m3 / pow(nullif(m2, 0), 1.5) AS skew_20, m4 / pow(nullif(m2, 0), 2) - 3 AS kurt_20,
           (ret_1d - mean_return) / sqrt(nullif(m2, 0) * 20 / 19) AS zscore_ret_20
    FROM spreads)"""

_NEXT_EMA = _ema_step("p.ema", "s.close", "s.gap", 20, "s.close")
_NEXT_FAST_EMA = _ema_step(
    "p.fast", "s.close", "s.gap", 12, "if(n_closes = 12, mean_close, NULL)"
)
_NEXT_SLOW_EMA = _ema_step(
    "p.slow", "s.close", "s.gap", 26, "if(n_closes = 26, mean_close, NULL)"
)
_NEXT_SIGNAL_EMA = _ema_step(
    "signal",
    "(fast - slow)",
    "1",
    9,
    "if(n_lines = 8, (line_sum + fast - slow) / 9, NULL)",
)

_RECURSIVE = f"""
walk(ticker, n, ema, fast, slow, gains, losses, n_moves, ranges, weights, n_ranges,
     signal, line_sum, n_lines) AS (
    SELECT DISTINCT ticker, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
           0e0, 0e0, 0, 0e0, 0e0, 0, NULL::DOUBLE, 0e0, 0
    FROM steps
    UNION ALL
    SELECT * REPLACE ({_NEXT_SIGNAL_EMA} AS signal, line_sum + coalesce(fast - slow, 0) AS line_sum,
                      n_lines + (slow IS NOT NULL)::INTEGER AS n_lines)
    FROM (SELECT s.ticker, s.n, {_NEXT_EMA}, {_NEXT_FAST_EMA} AS fast, {_NEXT_SLOW_EMA} AS slow,
                 p.gains * 13 / 14 + if(move > 0, move, 0),
                 p.losses * 13 / 14 + if(move < 0, -move, 0),
                 p.n_moves + (move IS NOT NULL)::INTEGER,
                 p.ranges * 13 / 14 + coalesce(true_range, 0),
                 p.weights * 13 / 14 + (true_range IS NOT NULL)::INTEGER,
                 p.n_ranges + (true_range IS NOT NULL)::INTEGER,
                 p.signal, p.line_sum, p.n_lines
          FROM walk p JOIN steps s ON s.ticker = p.ticker AND s.n = p.n + 1)),
smoothed AS (
    SELECT ticker, n, ema AS ema_20, fast - slow AS macd, signal AS macd_signal,
           fast - slow - signal AS macd_hist,
           CASE WHEN n_moves >= 14 THEN 100 * gains / nullif(gains + losses, 0) END AS rsi_14,
           CASE WHEN n_ranges >= 14 THEN ranges / weights END AS atr_14
    FROM walk)"""

_CALENDAR = """CAST(isodow(bar_date) - 1 AS INTEGER) AS dayofweek,
    isodow(bar_date) >= 6 AS is_weekend, CAST(month(bar_date) AS INTEGER) AS month"""
_MONTH_DUMMIES = ", ".join(
    f"month(bar_date) = {month} AS m_{month}" for month in range(1, 13)
)

MODEL_INPUTS = f"""{BAR_FIELDS}, close, ret_1d, ret_5d, ret_10d, ma_5, ma_10, ma_20, ema_20,
    rolling_std_10, rolling_std_20, rsi_14, macd, macd_hist, macd_signal, bb_lower, bb_mid,
    bb_upper, bb_width, bb_pct, stoch_k, stoch_d, atr_14, obv, high_52w, low_52w, dist_52w_high,
    dist_52w_low, skew_20, kurt_20, zscore_ret_20"""

# Defines the `features` CTE. Requires a `bars` relation and an enclosing WITH RECURSIVE clause.
FEATURES = f"""{_BASE_CTES}, {_ROLLING}, {_RECURSIVE},
features AS (
    SELECT ticker, bar_date, {MODEL_INPUTS}, {_CALENDAR}, future_5d_ret, target_5d_up, {_MONTH_DUMMIES}
    FROM rolling JOIN smoothed USING (ticker, n) JOIN labels USING (ticker, bar_date))"""

MERGED_FEATURES = f"""{MERGED_BARS},
bars AS (SELECT ticker, bar_date, {BAR_FIELDS} FROM merged), {FEATURES}"""


def _rolling_query(columns: str) -> str:
    return f"WITH {BARS}, {_BASE_CTES}, {_ROLLING} SELECT ticker, bar_date, {columns} FROM rolling"


def _smoothed_query(columns: str) -> str:
    return f"""WITH RECURSIVE {BARS}, {_BASE_CTES}, {_RECURSIVE}
    SELECT ticker, bar_date, {columns} FROM steps JOIN smoothed USING (ticker, n)"""


RETURNS = _rolling_query("close, ret_1d, ret_5d, ret_10d")
MOVING_AVERAGES = _rolling_query("close, ma_5, ma_10, ma_20")
ROLLING_VOLATILITY = _rolling_query("ret_1d, rolling_std_10, rolling_std_20")
BOLLINGER = _rolling_query("close, bb_lower, bb_mid, bb_upper, bb_width, bb_pct")
STOCHASTIC = _rolling_query("stoch_k, stoch_d")
OBV = _rolling_query("close, obv")
ROLLING_EXTREMES = _rolling_query(
    "close, high_52w, low_52w, dist_52w_high, dist_52w_low"
)
ROLLING_MOMENTS = _rolling_query("skew_20, kurt_20")
ROLLING_ZSCORE = _rolling_query("ret_1d, zscore_ret_20")
EMA = _smoothed_query("close, ema_20")
RSI = _smoothed_query("close, rsi_14")
MACD = _smoothed_query("macd, macd_signal, macd_hist")
ATR = _smoothed_query("true_range, atr_14")

CALENDAR_FEATURES = (
    f"SELECT DISTINCT ticker, bar_date, {_CALENDAR}, {_MONTH_DUMMIES} FROM daily_bars"
)
FORWARD_RETURN_LABEL = f"WITH {BARS}, {LABELS} SELECT * FROM labels"
BUILD_FEATURE_TABLE = f"WITH RECURSIVE {BARS}, {FEATURES} SELECT * FROM features"
FEATURE_TABLE_REFRESH = f"WITH RECURSIVE {MERGED_FEATURES} SELECT * FROM features"

INTRADAY_FEATURES = f"""
WITH RECURSIVE {TRADE_BARS},
bars AS (
    SELECT *, bar_start AS bar_date, close_raw AS adj_close FROM trade_bars
    WHERE bar_interval = '5m'),
{FEATURES}
SELECT ticker, bar_date AS bar_start, close, volume, ret_1d AS ret_1, ma_20, ema_20,
       rolling_std_20, rsi_14, macd, atr_14, obv
FROM features"""

TICK_INDICATORS = f"""
WITH RECURSIVE {TRADES},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, lag(price) OVER w AS previous
    FROM trades WINDOW w AS (PARTITION BY ticker ORDER BY traded_at, trade_id)),
walk AS (
    SELECT ticker, n, price AS ema_20 FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.ticker, s.n, 19 / 21 * p.ema_20 + 2 / 21 * s.price
    FROM walk p JOIN numbered s ON s.ticker = p.ticker AND s.n = p.n + 1)
SELECT trade_id, ticker, traded_at, price, price / previous - 1 AS ret_1,
       CASE WHEN n >= 20 THEN avg(price) OVER (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING) END
           AS ma_20,
       ema_20,
       CAST(sum(quantity * coalesce(sign(price - previous), 1))
                OVER (PARTITION BY ticker ORDER BY n) AS BIGINT) AS obv
FROM numbered JOIN walk USING (ticker, n)"""

PRICES_ADJUST = f"""
WITH RECURSIVE
factored AS (
    SELECT *, CASE WHEN adj_close > 0 AND close_raw > 0 THEN adj_close / close_raw END AS factor
    FROM (SELECT DISTINCT ticker, bar_date, {finite_prices()}, volume FROM daily_bars)),
bars AS (
    SELECT * REPLACE (high_raw * factor AS high_raw, low_raw * factor AS low_raw) FROM factored),
{_BASE_CTES}, {_ROLLING}, {_RECURSIVE}
SELECT ticker, bar_date, factor, open_raw * factor AS adj_open, high_raw AS adj_high,
       low_raw AS adj_low, adj_close, volume, true_range, atr_14, stoch_k, stoch_d
FROM rolling JOIN smoothed USING (ticker, n)"""
