"""Common table expressions shared by the DuckDB reference queries.

Each definition is implemented directly, without optimizing for scale, so that validation stays
independent of the optimizations in the Spark code.
"""

from __future__ import annotations

BY_TICKER = "PARTITION BY ticker ORDER BY bar_date"
BAR_FIELDS = "open_raw, high_raw, low_raw, close_raw, adj_close, volume"


def finite_or_null(expr: str) -> str:
    """Wrap a SQL expression so that NaN and infinite values become NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def finite_prices(prefix: str = "") -> str:
    """Build a select list of the five price columns, replacing non-finite values with NULL."""
    price_cols = ("open_raw", "high_raw", "low_raw", "close_raw", "adj_close")
    return ", ".join(
        f"{finite_or_null(prefix + name)} AS {name}" for name in price_cols
    )


def metrics_sql(returns_table: str, group_by: str = "") -> str:
    """Build a query that computes performance metrics from `daily_return` in `returns_table`."""
    key_cols, partition_clause = (
        (f"{group_by},", f"PARTITION BY {group_by}") if group_by else ("", "")
    )
    return f"""
    SELECT {key_cols} count(*) AS n_days,
           product(1 + daily_return) - 1 AS total_return,
           {finite_or_null("pow(product(1 + daily_return), 252 / count(*)) - 1")} AS cagr,
           stddev_samp(daily_return) * sqrt(252) AS ann_vol,
           252 * avg(daily_return) / (stddev_samp(daily_return) * sqrt(252) + 1e-9) AS sharpe,
           min(growth / nullif(peak, 0)) - 1 AS max_dd
    FROM (SELECT *, max(growth) OVER ({partition_clause} ORDER BY bar_date) AS peak
          FROM (SELECT *, product(1 + daily_return) OVER ({partition_clause} ORDER BY bar_date) AS growth
                FROM {returns_table} WHERE daily_return IS NOT NULL))
    GROUP BY ALL HAVING count(*) > 0"""


def equity_curve_sql(returns_table: str, group_by: str = "") -> str:
    """Build a query that adds an equity curve (initial capital 100,000) and running statistics."""
    window_spec = (
        f"PARTITION BY {group_by} ORDER BY bar_date"
        if group_by
        else "ORDER BY bar_date"
    )
    return f"""
    SELECT *, portfolio / nullif(first(portfolio) OVER ({window_spec}), 0) AS strategy_cumulative,
           portfolio / nullif(max(portfolio) OVER ({window_spec}), 0) - 1 AS drawdown,
           {finite_or_null(f"pow(portfolio / 1e5, 252 / row_number() OVER ({window_spec})) - 1")}
               AS cagr_to_date
    FROM (SELECT *, 1e5 * product(1 + daily_return) OVER ({window_spec}) AS portfolio FROM {returns_table})"""


BARS = f"""
bars AS (SELECT DISTINCT ticker, bar_date, {finite_prices()}, volume FROM daily_bars)"""

MERGED_BARS = f"""
merged AS (
    SELECT ticker, bar_date, {finite_prices()}, volume, update_id, fetched_at
    FROM (SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM bar_updates)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_date ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1)"""

UNIVERSE = """
universe AS (
    SELECT replace(symbol, '.', '-') AS ticker, min(list_position) AS list_position,
           last(sector ORDER BY list_position) AS sector, count(*) AS n_listings
    FROM constituents WHERE symbol IS NOT NULL GROUP BY 1)"""

SIGNALS = """
signals AS (
    SELECT DISTINCT * FROM (
        SELECT ticker, bar_date, 'tree' AS model_name, prob_tree AS prob FROM model_signals
        UNION ALL SELECT ticker, bar_date, 'forest', prob_forest FROM model_signals
        UNION ALL SELECT ticker, bar_date, 'boost', prob_boost FROM model_signals)
    WHERE isfinite(prob))"""

FILLED = f"""
filled AS (
    SELECT *, last_value(adj_close IGNORE NULLS) OVER ({BY_TICKER}) AS filled_close FROM bars)"""

LABELS = f"""{FILLED},
labels AS (
    SELECT *, CASE WHEN future_5d_ret > 2e-2 THEN 1 ELSE 0 END AS target_5d_up
    FROM (SELECT ticker, bar_date,
                 lead(filled_close, 5) OVER ({BY_TICKER}) / nullif(filled_close, 0) - 1
                     AS future_5d_ret
          FROM filled))"""

SPLITS = """
splits AS (
    SELECT bar_date, date_no,
           CASE WHEN date_no <= floor(n * 7e-1) THEN 'train'
                WHEN date_no <= floor(n * (7e-1 + 15e-2)) THEN 'validation'
                ELSE 'test' END AS split
    FROM (SELECT bar_date, CAST(rank() OVER (ORDER BY bar_date) AS INTEGER) AS date_no,
                 count(*) OVER () AS n
          FROM (SELECT DISTINCT bar_date FROM daily_bars)))"""

TRADES = """
trades AS (
    SELECT DISTINCT trade_id, ticker, traded_at, price, coalesce(quantity, 0) AS quantity
    FROM trade_ticks WHERE isfinite(price) AND price > 0)"""

TRADE_BARS = f"""{TRADES},
trade_bars AS (
    SELECT bar_interval, ticker, time_bucket(to_minutes(width), traded_at) AS bar_start,
           first(price ORDER BY traded_at, trade_id) AS open_raw,
           max(price) AS high_raw, min(price) AS low_raw,
           last(price ORDER BY traded_at, trade_id) AS close_raw,
           CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS n_trades
    FROM (SELECT *, unnest(['1m', '5m', '1h', '1d']) AS bar_interval,
                 unnest([1, 5, 60, 1440]) AS width
          FROM trades)
    GROUP BY 1, 2, 3)"""
