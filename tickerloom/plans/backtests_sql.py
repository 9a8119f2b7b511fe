"""DuckDB reference queries used to validate the results of `backtests`."""

from tickerloom.plans.inputs_sql import (
    BARS,
    BY_TICKER,
    FILLED,
    SIGNALS,
    UNIVERSE,
    equity_curve_sql,
    finite_or_null,
    metrics_sql,
)

# Defines the `outcomes` and `booked` CTEs. Requires a `bars` relation.
BAR_PNL = f"""{SIGNALS},
outcomes AS (
    SELECT ticker, bar_date,
           lead(adj_close) OVER ({BY_TICKER}) / nullif(adj_close, 0) - 1 AS next_return
    FROM bars),
booked AS (
    SELECT *, abs(held - lag(held, 1, 0) OVER ({BY_TICKER})) AS trade
    FROM (SELECT ticker, bar_date, prob, next_return, if(prob >= 7e-1, 1e0, 0e0) AS held
          FROM outcomes
          LEFT JOIN (SELECT * FROM signals WHERE model_name = 'boost') USING (ticker, bar_date)))"""

_MEAN_PNL = "coalesce(avg(held * next_return), 0)"
_TURNOVER = "coalesce(avg(trade) FILTER (next_return IS NOT NULL), 0)"

_TOP_N_PICKS = """
picks AS (
    SELECT *, CAST(rank() OVER (PARTITION BY bar_date ORDER BY prob DESC, ticker) AS INTEGER)
                  AS place
    FROM booked WHERE prob IS NOT NULL QUALIFY place <= 10)"""

_WATCHLIST_PNL = """
listed AS (
    SELECT * FROM (SELECT DISTINCT list_id, ticker FROM watchlists) JOIN booked USING (ticker))"""

POSITIONS_AND_PNL = f"""
WITH {BARS}, {BAR_PNL}
SELECT ticker, bar_date, prob, next_return, held AS position_threshold,
       held * next_return AS pnl_threshold, prob AS position_weighted,
       prob * next_return AS pnl_weighted
FROM booked"""

BACKTEST_THRESHOLD = f"""
WITH {BARS}, {BAR_PNL},
daily AS (SELECT bar_date, {_MEAN_PNL} AS daily_return FROM booked GROUP BY 1)
{equity_curve_sql("daily")}"""

BACKTEST_PROB_WEIGHTED = f"""
WITH {BARS}, {BAR_PNL},
daily AS (
    SELECT bar_date, coalesce(avg(prob * next_return), 0) AS daily_return FROM booked GROUP BY 1)
{equity_curve_sql("daily")}"""

POSITION_TOP_N = f"WITH {BARS}, {BAR_PNL}, {_TOP_N_PICKS} SELECT bar_date, place, ticker, prob FROM picks"

BACKTEST_TOP_N = f"""
WITH {BARS}, {BAR_PNL}, {_TOP_N_PICKS},
daily AS (
    SELECT bar_date, count(place) AS n_held, coalesce(avg(next_return), 0) AS daily_return
    FROM (SELECT DISTINCT bar_date FROM bars) LEFT JOIN picks USING (bar_date) GROUP BY 1)
{equity_curve_sql("daily")}"""

BACKTEST_TRANSACTION_COSTS = f"""
WITH {BARS}, {BAR_PNL},
daily AS (
    SELECT bar_date, {_MEAN_PNL} AS gross_return, {_TURNOVER} AS turnover,
           gross_return - 1e-3 * turnover AS daily_return
    FROM booked GROUP BY 1)
SELECT *, 1e5 * product(1 + daily_return) OVER (ORDER BY bar_date) AS portfolio FROM daily"""

PORTFOLIO_RETURN_INVESTED = f"""
WITH {BARS}, {BAR_PNL}
SELECT strategy, bar_date, count(held * next_return) AS n_bars,
       coalesce(sum(held) FILTER (next_return IS NOT NULL), 0) AS total_position,
       coalesce(sum(held * next_return) / nullif(n_bars, 0), 0) AS daily_return,
       coalesce(sum(held * next_return) / nullif(total_position, 0), 0) AS invested_return
FROM (SELECT 'threshold' AS strategy, bar_date, held, next_return FROM booked
      UNION ALL SELECT 'prob_weighted', bar_date, prob, next_return FROM booked)
GROUP BY 1, 2"""

BACKTEST_SETTINGS_SWEEP = f"""
WITH {BARS}, {BAR_PNL},
supported AS (
    SELECT setting_id, model_name, strategy, coalesce({finite_or_null("threshold")}, 7e-1) AS threshold,
           coalesce({finite_or_null("initial_capital")}, 1e5) AS capital
    FROM strategy_settings
    WHERE model_name IN ('tree', 'forest', 'boost') AND strategy IN ('threshold', 'prob_weighted')),
daily AS (
    SELECT setting_id, bar_date, {_MEAN_PNL} AS daily_return
    FROM (SELECT *, if(strategy = 'threshold', if(prob >= threshold, 1, 0), prob) AS held
          FROM (SELECT *, unnest(['tree', 'forest', 'boost']) AS model_name FROM outcomes)
          LEFT JOIN signals USING (ticker, bar_date, model_name) JOIN supported USING (model_name))
    GROUP BY 1, 2),
metrics AS ({metrics_sql("daily", "setting_id")})
SELECT setting_id, if(capital IS NULL, 'unsupported', 'ok') AS status,
       metrics.* EXCLUDE (setting_id), capital * (1 + total_return) AS final_portfolio
FROM strategy_settings LEFT JOIN supported USING (setting_id)
LEFT JOIN metrics USING (setting_id)"""

BACKTEST_BY_SECTOR = f"""
WITH {BARS}, {BAR_PNL}, {UNIVERSE},
daily AS (
    SELECT sector, bar_date, count(*) AS n_tickers, {_MEAN_PNL} AS daily_return
    FROM booked JOIN universe USING (ticker) WHERE sector IS NOT NULL GROUP BY 1, 2)
{equity_curve_sql("daily", "sector")}"""

BACKTEST_BY_WATCHLIST = f"""
WITH {BARS}, {BAR_PNL}, {_WATCHLIST_PNL},
daily AS (SELECT list_id, bar_date, {_MEAN_PNL} AS daily_return FROM listed GROUP BY 1, 2)
SELECT * FROM (SELECT list_id, count(DISTINCT ticker) AS n_tickers FROM listed GROUP BY 1)
JOIN ({metrics_sql("daily", "list_id")}) USING (list_id)"""

# Daily gross returns and turnover, used to solve for `break_even_cost`.
WATCHLIST_DAILY_TURNOVER = f"""
WITH {BARS}, {BAR_PNL}, {_WATCHLIST_PNL}
SELECT list_id, bar_date, {_MEAN_PNL} AS gross_return, {_TURNOVER} AS turnover
FROM listed GROUP BY 1, 2"""

MOMENTUM_BACKTEST = f"""
WITH {BARS}, {FILLED},
daily AS (
    SELECT bar_date, {_MEAN_PNL} AS daily_return
    FROM (SELECT bar_date, lead(adj_close) OVER w / nullif(adj_close, 0) - 1 AS next_return,
                 if(filled_close / nullif(lag(filled_close, 5) OVER w, 0) - 1 > 0, 1, 0) AS held
          FROM filled WINDOW w AS ({BY_TICKER}))
    GROUP BY 1)
{metrics_sql("daily")}"""

TRADE_LEDGER = f"""
WITH {BARS}, {BAR_PNL},
daily AS (
    SELECT bar_date, count(next_return) AS n_shares, {_MEAN_PNL} AS daily_return
    FROM booked GROUP BY 1),
stakes AS (
    SELECT bar_date, lag(portfolio, 1, 1e5) OVER (ORDER BY bar_date) / nullif(n_shares, 0) AS stake
    FROM ({equity_curve_sql("daily")})),
runs AS (
    SELECT *, sum(1 - held) OVER ({BY_TICKER}) AS run,
           lead(bar_date) OVER ({BY_TICKER}) AS next_date
    FROM booked JOIN stakes USING (bar_date))
SELECT ticker, min(bar_date) AS entry_date, last(next_date ORDER BY bar_date) AS exit_date,
       count(*) AS n_bars, coalesce(product(1 + next_return) - 1, 0) AS trade_return,
       coalesce(sum(next_return * stake), 0) AS profit
FROM runs WHERE held = 1 GROUP BY ticker, run"""
