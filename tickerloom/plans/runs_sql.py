"""DuckDB reference queries for the signals-to-dashboard and downloads-to-features pipelines."""

from tickerloom.plans.backtests_sql import BAR_PNL
from tickerloom.plans.features_sql import FEATURES
from tickerloom.plans.inputs_sql import UNIVERSE, equity_curve_sql, finite_or_null
from tickerloom.plans.portfolios_sql import ALIGNED_CURVES
from tickerloom.plans.prices_sql import INGEST_INDEX_UNIVERSE

SIGNALS_TO_DASHBOARD = f"""
WITH {UNIVERSE},
bars AS (
    SELECT DISTINCT ticker, bar_date, {finite_or_null("adj_close")} AS adj_close
    FROM daily_bars SEMI JOIN universe USING (ticker) WHERE bar_date >= DATE '2010-01-01'),
{BAR_PNL},
daily AS (
    SELECT bar_date, coalesce(avg(if(prob >= 2e-1, 1, 0) * next_return), 0) AS daily_return
    FROM booked GROUP BY 1),
curves AS (SELECT 0 AS portfolio_id, * FROM ({equity_curve_sql("daily")})),
{ALIGNED_CURVES}
SELECT curves.* EXCLUDE (portfolio_id), benchmark_cumulative
FROM curves LEFT JOIN broad USING (portfolio_id, bar_date)"""

DOWNLOADS_TO_FEATURES = f"""
WITH RECURSIVE bars AS ({INGEST_INDEX_UNIVERSE}), {FEATURES} SELECT * FROM features"""
