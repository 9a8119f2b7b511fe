"""Schemas for the input tables and the reports shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

PRICE_FIELDS = ("open_raw", "high_raw", "low_raw", "close_raw", "adj_close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_KEY = ("ticker", "bar_date")
CURVE_FIELDS = (
    "daily_return",
    "portfolio",
    "strategy_cumulative",
    "drawdown",
    "cagr_to_date",
)
HEADLINE_METRICS = ("cagr", "ann_vol", "sharpe", "max_dd")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


_PRICES = _double_fields(*PRICE_FIELDS)

CONSTITUENTS = _build_schema(list_position=LONG, symbol=STRING, sector=STRING)
WATCHLISTS = _build_schema(list_id=LONG, line_no=LONG, ticker=STRING)
DAILY_BARS = _build_schema(ticker=STRING, bar_date=DATE, **_PRICES, volume=LONG)
INDEX_BARS = _build_schema(symbol=STRING, bar_date=DATE, **_PRICES, volume=LONG)
DOWNLOAD_BATCHES = _build_schema(
    batch_id=LONG,
    bar_date=DATE,
    bars=ArrayType(_build_schema(ticker=STRING, **_PRICES, volume=DOUBLE)),
)
BAR_UPDATES = _build_schema(
    update_id=LONG,
    ticker=STRING,
    bar_date=DATE,
    **_PRICES,
    volume=LONG,
    fetched_at=TIMESTAMP,
)
PRICE_FILES = _build_schema(file_id=LONG, ticker=STRING, csv_text=STRING)
MODEL_SIGNALS = _build_schema(
    ticker=STRING,
    bar_date=DATE,
    **_double_fields("prob_tree", "prob_forest", "prob_boost"),
)
PORTFOLIO_VALUES = _build_schema(portfolio_id=LONG, bar_date=DATE, portfolio=DOUBLE)
TRADE_TICKS = _build_schema(
    trade_id=LONG,
    ticker=STRING,
    traded_at=TIMESTAMP,
    price=DOUBLE,
    quantity=LONG,
    received_at=TIMESTAMP,
)
STRATEGY_SETTINGS = _build_schema(
    setting_id=LONG,
    model_name=STRING,
    strategy=STRING,
    **_double_fields("threshold", "initial_capital"),
)

# Single-portfolio reports omit `portfolio_id`.
CURVE_REPORT = _build_schema(
    portfolio_id=LONG, bar_date=DATE, **_double_fields(*CURVE_FIELDS)
)
METRICS_REPORT = _build_schema(portfolio_id=LONG, **_double_fields(*HEADLINE_METRICS))
BENCHMARK_CURVE_REPORT = _build_schema(
    portfolio_id=LONG, symbol=STRING, bar_date=DATE, benchmark_cumulative=DOUBLE
)
COMPARISON_REPORT = _build_schema(
    portfolio_id=LONG,
    symbol=STRING,
    metric=STRING,
    **_double_fields("strategy", "benchmark"),
)
RELATIVE_RISK_REPORT = _build_schema(
    portfolio_id=LONG,
    symbol=STRING,
    n_periods=LONG,
    **_double_fields("beta", "excess_return", "tracking_error"),
)
DASHBOARD_DATA = _build_schema(
    portfolio_id=LONG,
    bar_date=DATE,
    **_double_fields(*CURVE_FIELDS, "benchmark_cumulative"),
)
DASHBOARD_METRICS = _build_schema(
    portfolio_id=LONG, **_double_fields(*HEADLINE_METRICS, "benchmark_cagr")
)
