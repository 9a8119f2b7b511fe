"""DuckDB reference SQL for validating the `universe` queries."""

from tickerloom.plans.inputs_sql import BARS, UNIVERSE

UNIVERSE_LOAD = f"WITH {UNIVERSE} SELECT * FROM universe"

UNIVERSE_LIMIT = """
SELECT CAST(row_number() OVER (ORDER BY list_position) AS INTEGER) AS place, list_position,
       replace(symbol, '.', '-') AS ticker,
       (SELECT count(DISTINCT bar_date) FROM daily_bars b
        WHERE b.ticker = replace(symbol, '.', '-')) AS n_bars
FROM constituents WHERE symbol IS NOT NULL QUALIFY place <= 200"""

SECTOR_LOOKUP = f"""
WITH {BARS}, {UNIVERSE}
SELECT ticker, bar_date, adj_close AS close, n_listings IS NOT NULL AS is_listed, sector
FROM bars LEFT JOIN universe USING (ticker)"""

UNIVERSE_COVERAGE = f"""
WITH {BARS}
SELECT list_id, ticker, count(DISTINCT line_no) AS n_lines, count(DISTINCT bar_date) AS n_bars,
       count(DISTINCT bar_date) FILTER (adj_close IS NOT NULL) AS n_closes,
       min(bar_date) FILTER (adj_close IS NOT NULL) AS first_date,
       max(bar_date) FILTER (adj_close IS NOT NULL) AS last_date
FROM watchlists LEFT JOIN bars USING (ticker) WHERE ticker <> '' GROUP BY list_id, ticker"""
