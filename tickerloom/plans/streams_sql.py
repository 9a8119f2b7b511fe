"""DuckDB reference queries for the streaming jobs' final state after all input is processed."""

from tickerloom.plans.backtests_sql import BAR_PNL
from tickerloom.plans.features_sql import MERGED_FEATURES
from tickerloom.plans.inputs_sql import BARS, MERGED_BARS, TRADE_BARS

STREAM_PRICES_UPSERT = f"WITH {MERGED_BARS} SELECT * FROM merged"

STREAM_TICKS_TO_BARS = f"""
WITH {TRADE_BARS} SELECT * EXCLUDE (bar_interval) FROM trade_bars WHERE bar_interval = '1m'"""

STREAM_LATEST_INDICATORS = f"""
WITH RECURSIVE {MERGED_FEATURES}
SELECT ticker, bar_date, count(*) OVER (PARTITION BY ticker) AS n_bars, close, ret_1d, ma_20,
       ema_20, rolling_std_20, rsi_14, macd, macd_signal, atr_14, obv, high_52w, low_52w
FROM features QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"""

STREAM_PORTFOLIO_RETURNS = f"""
WITH {BARS}, {BAR_PNL},
daily AS (
    SELECT bar_date, count(prob) AS n_signals, count(*) FILTER (held = 1) AS n_held,
           coalesce(avg(held * next_return), 0) AS daily_return
    FROM booked GROUP BY 1)
SELECT *, 1e5 * product(1 + daily_return) OVER (ORDER BY bar_date) AS portfolio FROM daily"""
