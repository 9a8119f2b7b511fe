"""Generate a small synthetic market dataset that covers edge cases."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.sources import catalog

TICKERS = [
    "AA",
    "aa",
    " AA ",
    "B-B",
    "B.B",
    "007",
    "",
    'Q,"x"',
    "A\r\nZ",
    "Ünï",
    "￮",
    "😀",
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
START_DATE = datetime.date(2009, 11, 20)

CSV_TEXTS = [
    None,
    "",
    "\n",
    " ",
    "<html>Service unavailable</html>",
    "Date,Close",
    "Date,Adj Close\n2011-01-03,5",
    "Day,Close\n2011-01-03,5",
    " CLOSE , date ,Close,Note\r\n1.5,2011-01-03,9,x\r\n\r\n.5,2011-01-04T09:30:00+09:00,9,\r\n",
    "Date,Close,Adj Close,Volume\n2011-01-03,2,,1200.9\n2011-02-30,2,2,1\n2011-1-5,2,2,1\n"
    "Date,Close,Adj Close,Volume\n2011-01-06,2,2\n2011-01-07,2,2,1,1\n \n"
    "2012-02-29 00:00:00,1e2,-1.5E-1,-7.9\n2011-01-10,NaN,inf,1e30\n2011-01-11,1d,0x10,1.5e3\n"
    "2011-01-12,+3.,1e999,99999999999999999999\n2011-01-13,\t4,n/a,null\n2011-01-14,4,4,4\r",
]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> None:
    """Write every input table as Parquet with shuffled rows, or with no rows if `empty` is set."""
    rng = random.Random(7)
    tables = [
        (catalog.CONSTITUENTS, _make_constituents()),
        (catalog.WATCHLISTS, _make_watchlists(rng)),
        (catalog.DAILY_BARS, _add_duplicates(rng, _make_daily_bars(rng))),
        (catalog.DOWNLOAD_BATCHES, _add_duplicates(rng, _make_download_batches(rng))),
        (catalog.BAR_UPDATES, _add_duplicates(rng, _make_bar_updates(rng))),
        (catalog.PRICE_FILES, [(n, "AA", text) for n, text in enumerate(CSV_TEXTS)]),
        (catalog.MODEL_SIGNALS, _add_duplicates(rng, _make_signals(rng))),
        (catalog.PORTFOLIO_VALUES, _make_portfolios(rng)),
        (catalog.TRADE_TICKS, _add_duplicates(rng, _make_ticks(rng))),
        (catalog.INDEX_BARS, _add_duplicates(rng, _make_index_bars(rng))),
        (catalog.STRATEGY_SETTINGS, _make_settings()),
    ]
    for table, rows in tables:
        rng.shuffle(rows)
        records = [] if empty else [dict(zip(table.schema.names, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, table.path(str(output_dir)))


def _date(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(days=offset)


def _add_duplicates(rng, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _maybe_corrupt(rng, value: float, error_rate: float = 0.02) -> float | None:
    return (
        rng.choice([*MISSING_VALUES, 0.0, -0.0, -value])
        if rng.random() < error_rate
        else value
    )


def _random_bar(rng, price: float, error_rate: float = 0.02) -> tuple:
    if rng.random() < error_rate:
        return (*rng.choices(MISSING_VALUES, k=5), None)
    factors = (1, 1.02, 0.97, 1.01, 0.9)
    prices = [
        _maybe_corrupt(rng, round(price * factor, 2), error_rate) for factor in factors
    ]
    return (*prices, None if rng.random() < error_rate else rng.randrange(2**33))


def _random_walk(rng, length: int, price: float = 50.0) -> list[float]:
    return [price := price * math.exp(rng.gauss(0.002, 0.03)) for _ in range(length)]


def _make_constituents() -> list[tuple]:
    sectors = ["Energy", "energy", None, "Retail"]
    symbols = [*TICKERS[1:], None, "FLAT", "aa", "NO.PRICES", "SHORT", "007"]
    return [(3 * n, symbol, sectors[n % 4]) for n, symbol in enumerate(symbols)]


def _make_watchlists(rng) -> list[tuple]:
    tickers = [*TICKERS, None, "FLAT", "VOID", "UNKNOWN"]
    watchlists = [
        tickers * 2,
        [None],
        ["UNKNOWN"],
        ["VOID"],
        [""],
        *([ticker] for ticker in TICKERS[:4]),
    ]
    watchlists += [rng.choices(tickers, k=4) for _ in range(6)]
    return [
        (n, line, ticker)
        for n, watchlist in enumerate(watchlists)
        for line, ticker in enumerate(watchlist)
    ]


def _make_daily_bars(rng) -> list[tuple]:
    rows = [("SHORT", _date(n), *_random_bar(rng, 10 + n, 0)) for n in range(60, 63)]
    rows += [("VOID", _date(n), *_random_bar(rng, 1, 1)) for n in range(30, 60)]
    rows += [("FLAT", _date(n), *[0.1] * 5, 0) for n in range(30, 90)]
    for i, ticker in enumerate(TICKERS):
        prices = enumerate(
            _random_walk(rng, 480 if i < 3 else 110), start=rng.randrange(30)
        )
        error_rate = 0.15 if i == 3 else 0.01
        rows += [
            (ticker, _date(n), *_random_bar(rng, p, error_rate))
            for n, p in prices
            if rng.random() < 0.9
        ]
    return rows


def _make_download_batches(rng) -> list[tuple]:
    def random_entry():
        volume = rng.choice(
            [1200.9, -3.9, 2.0**63, -(2.0**63), 1e30, 5.0, *MISSING_VALUES]
        )
        ticker = rng.choice([*TICKERS[1:9], None, "NEW"])
        if rng.random() < 0.1:
            return None
        return (ticker, *_random_bar(rng, 20 * rng.random(), 0.1)[:5], volume)

    rows = [(9, _date(45), None), (9, _date(46), [])]
    for batch_id in range(5):
        rows += [
            (batch_id, _date(38 + batch_id + n), [random_entry() for _ in range(6)])
            for n in range(5)
        ]
    return rows


def _make_bar_updates(rng) -> list[tuple]:
    return [
        (
            update_id,
            rng.choice([*TICKERS[1:7], "NEW", "VOID"]),
            _date(
                rng.choice(
                    [-3, 40, 41, 200] if update_id % 25 == 0 else range(512, 518)
                )
            ),
            *_random_bar(rng, 40 + rng.random(), 0.1),
            datetime.datetime(2011, 5, 1, rng.randrange(3)),
        )
        for update_id in range(120)
    ]


def _make_signals(rng) -> list[tuple]:
    def random_prob(digits: int):
        value = round(rng.random(), digits)
        edge_cases = [*MISSING_VALUES, 0.0, -0.0, 0.2, 0.7, 1.5, -0.5]
        return rng.choice(edge_cases) if rng.random() < 0.2 else value

    tickers = [*TICKERS[:-1], "VOID", "FLAT", "UNKNOWN"]
    return [
        (ticker, _date(n), random_prob(1), random_prob(9), random_prob(1))
        for ticker in tickers
        for n in range(5, 300)
    ]


def _make_portfolios(rng) -> list[tuple]:
    curves = [[1e5], [0.0, 5.0, 6.0], [9e4, 0.0, 0.0, 7.0, 8.0], [1e5] * 9]
    curves += [[9e4, -2e4, 3e4, -1e4, -2e4]]
    curves += [
        [math.nan, 1.1e5, math.inf, 1.2e5, 9e4, math.nan],
        [math.nan],
        [5e4, 5.5e4],
    ]
    rows = [
        (n, _date(50 + i), x)
        for n, curve in enumerate(curves)
        for i, x in enumerate(curve)
    ]
    for start_day in range(0, 130, 3):
        values = enumerate(
            _random_walk(rng, rng.randrange(2, 40), 1e5), start=start_day
        )
        rows += [
            (100 + start_day, _date(n), value)
            for n, value in values
            if rng.random() < 0.7
        ]
    return rows


def _make_ticks(rng) -> list[tuple]:
    # This time range includes the hour skipped by the DST transition in New York.
    start_time = datetime.datetime(2013, 3, 9, 23)
    rows = []
    for trade_id, price in enumerate(_random_walk(rng, 900)):
        ts = start_time + datetime.timedelta(
            seconds=rng.choice([3600, rng.randrange(18_000) + 0.25])
        )
        ticker = rng.choice(["AA"] * 8 + TICKERS[:8])
        quantity = rng.choice([None, rng.randrange(2**32), 100, 7])
        rows.append(
            (
                450 - trade_id,
                ticker,
                ts,
                _maybe_corrupt(rng, float(round(price))),
                quantity,
                ts,
            )
        )
    return rows


def _make_index_bars(rng) -> list[tuple]:
    rows = [("IXVOID", _date(n), *_random_bar(rng, 1, 1)) for n in range(40, 60)]
    for symbol, start_day in (("IXBROAD", 10), ("ixbroad", 45)):
        prices = enumerate(_random_walk(rng, 100), start=start_day)
        rows += [
            (symbol, _date(n), *_random_bar(rng, p, 0.15))
            for n, p in prices
            if rng.random() < 0.7
        ]
    return rows


def _make_settings() -> list[tuple]:
    configs = [
        ("boost", "threshold", None, None),
        ("boost", "threshold", math.nan, math.inf),
        ("boost", "threshold", 0.7, 5.0),
        ("tree", "threshold", 0.0, 0.0),
        ("tree", "threshold", -0.0, -10.0),
        ("forest", "threshold", 70.0, 1.0),
        ("forest", "prob_weighted", 0.9, 1.0),
        ("Boost", "threshold", 0.5, 1.0),
        ("boost", None, 0.5, 1.0),
        (None, "prob_weighted", 0.5, 1.0),
    ]
    return [(n, *config) for n, config in enumerate(configs)]
