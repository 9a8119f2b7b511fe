"""DuckDB reference queries used to validate the queries in `portfolios`."""

from tickerloom.plans.inputs_sql import (
    BARS,
    BY_TICKER,
    FILLED,
    finite_or_null,
    metrics_sql,
)

_STORED_CURVES = """
curves AS (SELECT * FROM portfolio_values WHERE isfinite(portfolio)),
on_capital AS (
    SELECT *, CAST(year(bar_date) AS INTEGER) AS calendar_year,
           portfolio / nullif(lag(portfolio, 1, 1e5) OVER w, 0) - 1 AS daily_return
    FROM curves WINDOW w AS (PARTITION BY portfolio_id ORDER BY bar_date)),
recovered AS (
    SELECT *, coalesce(portfolio / nullif(lag(portfolio) OVER w, 0) - 1, 0) AS daily_return
    FROM curves WINDOW w AS (PARTITION BY portfolio_id ORDER BY bar_date))"""

_INDEX_QUOTES = f"""
quotes AS (SELECT DISTINCT symbol, bar_date, {finite_or_null("close_raw")} AS close_raw FROM index_bars)"""


def _benchmark_growth_sql(quotes_table: str, group_by: str) -> str:
    window_spec = f"(PARTITION BY {group_by} ORDER BY bar_date)"
    return f"""
    SELECT * EXCLUDE (carried),
           product(1 + benchmark_return) OVER {window_spec} AS benchmark_cumulative
    FROM (SELECT *, coalesce(carried / nullif(lag(carried) OVER {window_spec}, 0) - 1, 0)
                        AS benchmark_return
          FROM (SELECT *, last_value(close_raw IGNORE NULLS) OVER {window_spec} AS carried
                FROM {quotes_table}))"""


# Defines the `aligned` and `broad` (default benchmark only) CTEs. Requires a `curves` relation.
ALIGNED_CURVES = f"""{_INDEX_QUOTES},
spans AS (
    SELECT portfolio_id, min(bar_date) AS first_date, max(bar_date) AS last_date,
           nullif(first(portfolio ORDER BY bar_date), 0) AS first_amount
    FROM curves GROUP BY 1),
clipped AS (SELECT * FROM spans JOIN quotes ON bar_date >= first_date AND bar_date < last_date),
aligned AS (
    SELECT portfolio_id, symbol, bar_date, portfolio / first_amount AS strategy_cumulative,
           benchmark_return, benchmark_cumulative, benchmark_return AS daily_return
    FROM curves JOIN ({_benchmark_growth_sql("clipped", "portfolio_id, symbol")}) USING (portfolio_id, bar_date)),
broad AS (SELECT * EXCLUDE (symbol) FROM aligned WHERE symbol = 'IXBROAD')"""

PERFORMANCE_METRICS = (
    f"WITH {_STORED_CURVES} {metrics_sql('on_capital', 'portfolio_id')}"
)

YEARLY_PERFORMANCE = (
    f"WITH {_STORED_CURVES} {metrics_sql('on_capital', 'portfolio_id, calendar_year')}"
)

TICKER_PERFORMANCE = f"""
WITH {BARS}, {FILLED},
held AS (
    SELECT *, filled_close / nullif(lag(filled_close) OVER ({BY_TICKER}), 0) - 1 AS daily_return
    FROM filled)
{metrics_sql("held", "ticker")}"""

CURVE_STATISTICS = f"""
WITH {_STORED_CURVES}
SELECT *, portfolio / nullif(first(portfolio) OVER w, 0) AS strategy_cumulative,
       portfolio / nullif(max(portfolio) OVER w, 0) - 1 AS drawdown,
       {finite_or_null("pow(portfolio / 1e5, 252 / row_number() OVER w) - 1")} AS cagr_to_date
FROM recovered WINDOW w AS (PARTITION BY portfolio_id ORDER BY bar_date)"""

PORTFOLIO_DRAWDOWNS = f"""
WITH {_STORED_CURVES},
peaks AS (
    SELECT portfolio_id, bar_date AS peak_date, portfolio AS peak,
           lead(bar_date) OVER (PARTITION BY portfolio_id ORDER BY bar_date) AS recovery_date
    FROM (SELECT * FROM curves
          QUALIFY portfolio = max(portfolio) OVER (PARTITION BY portfolio_id ORDER BY bar_date)))
SELECT portfolio_id, peak_date, first(bar_date ORDER BY portfolio, bar_date) AS trough_date,
       recovery_date, count(*) AS n_days, min(portfolio) / nullif(peak, 0) - 1 AS depth
FROM peaks JOIN curves USING (portfolio_id)
WHERE bar_date > peak_date AND (bar_date < recovery_date OR recovery_date IS NULL)
GROUP BY portfolio_id, peak_date, recovery_date, peak"""

BENCHMARK_CURVE = f"""
WITH {_INDEX_QUOTES}, recent AS (SELECT * FROM quotes WHERE bar_date >= DATE '2010-01-01')
{_benchmark_growth_sql("recent", "symbol")}"""

CURVES_ALIGN = f"WITH {_STORED_CURVES}, {ALIGNED_CURVES} SELECT * EXCLUDE (daily_return) FROM broad"

BENCHMARK_ALL_INDEXES = f"""
WITH {_STORED_CURVES}, {ALIGNED_CURVES}
SELECT portfolio_id, symbol, b.n_days AS common_days,
       s.cagr AS strategy_cagr, s.sharpe AS strategy_sharpe, s.max_dd AS strategy_max_dd,
       b.cagr AS benchmark_cagr, b.sharpe AS benchmark_sharpe, b.max_dd AS benchmark_max_dd
FROM ({metrics_sql("recovered", "portfolio_id")}) s
JOIN ({metrics_sql("aligned", "portfolio_id, symbol")}) b USING (portfolio_id)"""

BENCHMARK_REPORT = f"""
WITH {_STORED_CURVES}, {ALIGNED_CURVES}
SELECT portfolio_id, unnest(['CAGR', 'AnnVol', 'Sharpe', 'MaxDD']) AS metric,
       unnest([s.cagr, s.ann_vol, s.sharpe, s.max_dd]) AS strategy,
       unnest([b.cagr, b.ann_vol, b.sharpe, b.max_dd]) AS benchmark
FROM ({metrics_sql("recovered", "portfolio_id")}) s
LEFT JOIN ({metrics_sql("broad", "portfolio_id")}) b USING (portfolio_id)"""

DASHBOARD_CURVES = f"""
WITH {_STORED_CURVES}, {ALIGNED_CURVES}
SELECT portfolio_id, bar_date, portfolio, portfolio / first_amount AS strategy_cumulative,
       benchmark_cumulative
FROM curves JOIN spans USING (portfolio_id) LEFT JOIN broad USING (portfolio_id, bar_date)"""

DASHBOARD_METRICS = f"""
WITH {_STORED_CURVES}, {ALIGNED_CURVES},
rates AS (
    SELECT portfolio_id,
           pow(last(benchmark_cumulative ORDER BY bar_date)
               / nullif(first(benchmark_cumulative ORDER BY bar_date), 0), 252 / count(*)) - 1
               AS rate
    FROM broad GROUP BY 1)
SELECT portfolio_id, cagr, ann_vol, sharpe, max_dd, {finite_or_null("rate")} AS benchmark_cagr
FROM ({metrics_sql("on_capital", "portfolio_id")}) JOIN rates USING (portfolio_id)"""

BENCHMARK_RELATIVE_RISK = f"""
WITH {_STORED_CURVES}, {_INDEX_QUOTES},
periods AS (
    SELECT portfolio_id, portfolio / nullif(lag(portfolio) OVER w, 0) - 1 AS r,
           close_raw / nullif(lag(close_raw) OVER w, 0) - 1 AS b
    FROM curves JOIN quotes USING (bar_date) WHERE symbol = 'IXBROAD' AND close_raw IS NOT NULL
    WINDOW w AS (PARTITION BY portfolio_id ORDER BY bar_date)
    QUALIFY r IS NOT NULL AND b IS NOT NULL)
SELECT portfolio_id, 'IXBROAD' AS symbol, count(r) AS n_periods,
       covar_samp(r, b) / nullif(var_samp(b), 0) AS beta, 252 * avg(r - b) AS excess_return,
       stddev_samp(r - b) * sqrt(252) AS tracking_error
FROM (SELECT DISTINCT portfolio_id FROM portfolio_values) LEFT JOIN periods USING (portfolio_id)
GROUP BY 1"""
