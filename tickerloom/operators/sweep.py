"""Backtest parameter sweep, evaluated in a single pass over the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, nullify_non_finite
from tickerloom.operators.joins import join_small_aggregate
from tickerloom.operators.performance import METRICS, compute_performance_metrics
from tickerloom.operators.portfolio import DEFAULT_CAPITAL, daily_returns
from tickerloom.operators.positions import (
    DEFAULT_THRESHOLD,
    PROB_WEIGHTED,
    STRATEGIES,
    THRESHOLD,
    position,
    with_next_return,
)
from tickerloom.operators.signals import MODEL_NAMES, unpivot_models

_STRATEGY_KEY = ["model_name", "strategy", "threshold"]


def sweep_settings(bars_with_signals: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute metrics and `final_portfolio` per setting from cleaned bars with all model signals.

    A setting with an unknown model or strategy gets the status `unsupported` and NULL results.
    Initial capital does not affect positions, so each distinct combination of model, strategy
    and threshold is backtested only once.
    """
    resolved_settings = _with_defaults(settings)
    strategy_configs = (
        resolved_settings.filter(F.col("status") == "ok")
        .select(*_STRATEGY_KEY)
        .distinct()
    )
    signal_returns = unpivot_models(
        with_next_return(bars_with_signals), keep=["bar_date", "next_return"]
    )
    threshold_position = F.when(
        F.col("strategy") == THRESHOLD, position(THRESHOLD, F.col("threshold"))
    )
    pnl = threshold_position.otherwise(position(PROB_WEIGHTED)) * F.col("next_return")
    bar_pnl = join_small_aggregate(
        signal_returns, strategy_configs, "model_name"
    ).withColumn("pnl", pnl)
    metrics = compute_performance_metrics(
        daily_returns(bar_pnl, _STRATEGY_KEY), _STRATEGY_KEY
    )
    final_value = F.col("initial_capital") * (1 + F.col("total_return"))
    results = resolved_settings.join(metrics, _STRATEGY_KEY, "left").withColumn(
        "final_portfolio", final_value
    )
    return nullify_non_finite(
        results.select("setting_id", "status", *METRICS, "final_portfolio")
    )


def _with_defaults(settings: DataFrame) -> DataFrame:
    is_supported = F.col("model_name").isin(*MODEL_NAMES) & F.col("strategy").isin(
        *STRATEGIES
    )
    requested_threshold = F.when(
        F.col("strategy") == THRESHOLD, finite_or_null("threshold")
    )
    return settings.withColumns(
        {
            "status": F.when(is_supported, "ok").otherwise("unsupported"),
            "threshold": F.coalesce(requested_threshold, F.lit(DEFAULT_THRESHOLD)),
            "initial_capital": F.coalesce(
                finite_or_null("initial_capital"), F.lit(DEFAULT_CAPITAL)
            ),
        }
    )
