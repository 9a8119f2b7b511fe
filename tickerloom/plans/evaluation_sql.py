"""DuckDB reference queries that validate `evaluation` using rank sums over individual predictions."""

from tickerloom.plans.inputs_sql import BARS, LABELS, SIGNALS, SPLITS

_PREDICTIONS = f"""{BARS}, {LABELS}, {SIGNALS}, {SPLITS},
cases AS (
    SELECT model_name, CAST(date_trunc('month', bar_date) AS DATE) AS month_start, split, prob,
           target_5d_up AS hit, future_5d_ret
    FROM labels JOIN signals USING (ticker, bar_date) JOIN splits USING (bar_date)),
models(precedence, model_name) AS (VALUES (1, 'tree'), (2, 'forest'), (3, 'boost'))"""


def _ranking_metrics_sql(group_by: str, condition: str = "true") -> str:
    return f"""
    SELECT {group_by}, count(*) AS n_cases, count(*) FILTER (hit = 1) AS n_positive,
           (sum(mean_rank * hit) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_cases - n_positive), 0) AS roc_auc,
           avg(share_of_hits) FILTER (hit = 1) AS average_precision
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
                 avg(hit) OVER (PARTITION BY {group_by} ORDER BY prob DESC) AS share_of_hits
          FROM cases WHERE {condition} WINDOW rising AS (PARTITION BY {group_by} ORDER BY prob))
    GROUP BY {group_by}"""


def _per_model_metric_sql(metric: str) -> str:
    return f"""
    WITH {_PREDICTIONS}
    SELECT model_name, coalesce(n_cases, 0) AS n_cases, coalesce(n_positive, 0) AS n_positive,
           {metric}
    FROM models LEFT JOIN ({_ranking_metrics_sql("model_name")}) USING (model_name)"""


ROC_AUC = _per_model_metric_sql("roc_auc")
AVERAGE_PRECISION = _per_model_metric_sql("average_precision")

_VALIDATION_METRICS = _ranking_metrics_sql("model_name", "split = 'validation'")

BEST_MODEL = f"""
WITH {_PREDICTIONS}
SELECT model_name, coalesce(n_cases, 0) AS n_cases, roc_auc, average_precision,
       rank() OVER (ORDER BY average_precision DESC NULLS LAST, precedence) = 1 AS is_best
FROM models LEFT JOIN ({_VALIDATION_METRICS}) USING (model_name)"""

SIGNAL_CALIBRATION = f"""
WITH {_PREDICTIONS}
SELECT model_name, CAST(greatest(0, least(9, floor(prob * 10))) AS INTEGER) AS band,
       count(*) AS n_cases, avg(prob) AS mean_prob, avg(hit) AS hit_rate,
       avg(future_5d_ret) AS mean_forward_return
FROM cases GROUP BY 1, 2"""

# Exact reference values for `ranking_metrics_approx` and `held_tickers_approx`.
MONTHLY_RANKING_METRICS = (
    f"WITH {_PREDICTIONS} {_ranking_metrics_sql('model_name, month_start')}"
)

MONTHLY_TICKER_COUNTS = f"""
WITH {SIGNALS}
SELECT model_name, CAST(date_trunc('month', bar_date) AS DATE) AS month_start,
       count(DISTINCT ticker) AS scored_tickers,
       count(DISTINCT ticker) FILTER (prob >= 7e-1) AS held_tickers
FROM signals GROUP BY 1, 2"""
