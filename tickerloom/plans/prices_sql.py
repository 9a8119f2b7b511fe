"""DuckDB reference queries used to validate the queries in `prices`."""

from tickerloom.plans.inputs_sql import (
    BAR_FIELDS,
    BARS,
    MERGED_BARS,
    TRADE_BARS,
    UNIVERSE,
    finite_or_null,
    finite_prices,
)

_DOWNLOAD_ENTRIES = f"""
entries AS (
    SELECT DISTINCT batch_id, bar_date, CAST(slot AS INTEGER) AS slot, entry.ticker AS ticker,
           {finite_prices("entry.")}, {finite_or_null("entry.volume")} AS volume
    FROM (SELECT batch_id, bar_date, unnest(bars) AS entry, generate_subscripts(bars, 1) AS slot
          FROM download_batches)
    WHERE entry IS NOT NULL),
typed_entries AS (SELECT * REPLACE (TRY_CAST(trunc(volume) AS BIGINT) AS volume) FROM entries)"""

_DOWNLOADED_BARS = f"""{_DOWNLOAD_ENTRIES},
downloaded AS (
    SELECT ticker, bar_date, {BAR_FIELDS} FROM typed_entries WHERE bar_date >= DATE '2010-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_date ORDER BY batch_id DESC, slot DESC) = 1)"""

INGEST_INDEX_UNIVERSE = f"""
WITH {_DOWNLOADED_BARS}, {UNIVERSE} SELECT * FROM downloaded SEMI JOIN universe USING (ticker)"""

INGEST_CUSTOM_UNIVERSES = f"""
WITH {_DOWNLOADED_BARS}
SELECT DISTINCT list_id, downloaded.* FROM watchlists JOIN downloaded USING (ticker)
WHERE ticker <> ''"""

PRICES_SCAN = f"""
WITH {BARS}, {UNIVERSE}
SELECT * FROM bars SEMI JOIN universe USING (ticker)
WHERE bar_date >= DATE '2010-01-01' AND bar_date < DATE '2012-01-01'"""

PRICES_UNPIVOT = f"WITH {_DOWNLOAD_ENTRIES} SELECT * FROM entries"

PRICES_NORMALIZE = f"""
WITH {BARS}
SELECT *, adj_close AS close, rank() OVER (PARTITION BY ticker ORDER BY bar_date) AS bar_no
FROM bars"""

_FILE_LINES = r"""
headed AS (
    SELECT *, list_transform(string_split(lines[1], ','), lambda cell: lower(trim(cell, ' ')))
                  AS headers
    FROM (SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
          FROM price_files)),
checked AS (
    SELECT file_id, ticker, lines, headers,
           CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
                WHEN NOT list_contains(headers, 'date') THEN 'no_date'
                WHEN NOT list_contains(headers, 'close') THEN 'no_close' ELSE 'ok' END AS status,
           coalesce(list_contains(headers, 'adj close'), false) AS has_adj_close
    FROM headed),
split_lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda cell: trim(cell, ' ')) AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM checked WHERE status = 'ok')
    WHERE line_no > 1 AND line <> ''),
dated_lines AS (
    SELECT *, CASE WHEN len(cells) = len(headers) THEN TRY_CAST(regexp_extract(
                  cells[list_position(headers, 'date')], '^\d{4}-\d\d-\d\d') AS DATE)
              END AS bar_date
    FROM split_lines)"""


def _parse_numeric_column(header: str) -> str:
    cell_expr = f"cells[list_position(headers, '{header}')]"
    numeric_pattern = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
    value_expr = finite_or_null(f"TRY_CAST({cell_expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({cell_expr}, {numeric_pattern}) THEN {value_expr} END"


PRICE_FILES_LOAD = f"""
WITH {_FILE_LINES}
SELECT file_id, line_no, ticker, bar_date, {_parse_numeric_column("open")} AS open_raw,
       {_parse_numeric_column("high")} AS high_raw, {_parse_numeric_column("low")} AS low_raw,
       {_parse_numeric_column("close")} AS close_raw, {_parse_numeric_column("adj close")} AS adj_close,
       TRY_CAST(trunc({_parse_numeric_column("volume")}) AS BIGINT) AS volume,
       CASE WHEN has_adj_close THEN adj_close ELSE close_raw END AS close
FROM dated_lines WHERE bar_date IS NOT NULL"""

PRICE_FILES_VALIDATION = f"""
WITH {_FILE_LINES}
SELECT file_id, checked.ticker, checked.status, checked.has_adj_close,
       count(bar_date) AS good_lines, count(line) - count(bar_date) AS bad_lines
FROM checked LEFT JOIN dated_lines USING (file_id) GROUP BY ALL"""

PRICE_QUALITY_REPORT = f"""
WITH {BARS}
SELECT ticker, (SELECT count(*) FROM daily_bars raw WHERE raw.ticker = bars.ticker) AS n_rows,
       count(*) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
       count(*) FILTER (coalesce({BAR_FIELDS}) IS NULL) AS n_empty,
       count(*) FILTER (adj_close IS NULL) AS n_no_close,
       count(*) FILTER (open_raw <= 0 OR high_raw <= 0 OR low_raw <= 0 OR close_raw <= 0
                        OR adj_close <= 0) AS n_not_positive,
       count(*) FILTER (high_raw < low_raw) AS n_high_below_low
FROM bars GROUP BY ticker"""

TICKER_STORE_REFRESH = f"""
WITH {_DOWNLOAD_ENTRIES}, {BARS},
fetched AS (
    SELECT ticker, bar_date, {BAR_FIELDS}, batch_id FROM typed_entries own
    WHERE batch_id = (SELECT max(batch_id) FROM entries WHERE entries.ticker = own.ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY slot DESC) = 1)
SELECT * FROM fetched UNION ALL SELECT *, NULL FROM bars ANTI JOIN fetched USING (ticker)"""

PRICES_UPSERT = f"""
WITH {MERGED_BARS}, {BARS}
SELECT merged.* EXCLUDE (fetched_at),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bars.ticker IS NULL THEN 'inserted' ELSE 'replaced' END AS change
FROM merged LEFT JOIN bars USING (ticker, bar_date)"""

PANEL_UNION = f"""
SELECT source, ticker, bar_date, {finite_prices()}, volume, update_id, fetched_at
FROM (SELECT 'daily_bars' AS source, * FROM daily_bars
      UNION ALL BY NAME SELECT 'bar_updates' AS source, * FROM bar_updates
      UNION ALL BY NAME SELECT 'index_bars' AS source, symbol AS ticker, * FROM index_bars)"""

BARS_RESAMPLE = f"""
WITH {BARS}
SELECT bar_interval, ticker, CAST(date_trunc(unit, bar_date) AS DATE) AS period_start,
       first(open_raw ORDER BY bar_date) FILTER (open_raw IS NOT NULL) AS open_raw,
       max(high_raw) AS high_raw, min(low_raw) AS low_raw,
       last(close_raw ORDER BY bar_date) FILTER (close_raw IS NOT NULL) AS close_raw,
       last(adj_close ORDER BY bar_date) FILTER (adj_close IS NOT NULL) AS adj_close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest(['1wk', '1mo']) AS bar_interval, unnest(['week', 'month']) AS unit FROM bars)
GROUP BY 1, 2, 3"""

TICKS_TO_BARS = f"WITH {TRADE_BARS} SELECT * FROM trade_bars"
