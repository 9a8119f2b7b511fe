"""DuckDB reference SQL for validating the `training` queries that do not fit a model."""

from tickerloom.plans.features_sql import FEATURES, MODEL_INPUTS
from tickerloom.plans.inputs_sql import BARS, BY_TICKER, LABELS, SPLITS

_INPUT_NAMES = [name.strip() for name in MODEL_INPUTS.split(",")]

_FILLED_INPUTS = ", ".join(
    f"CAST(coalesce(last_value({name} IGNORE NULLS) OVER ({BY_TICKER}), 0) AS DOUBLE) AS {name}"
    for name in _INPUT_NAMES
)
_DESIGN = (
    f"design AS (SELECT ticker, bar_date, target_5d_up, {_FILLED_INPUTS} FROM features)"
)

_TRAIN_LABELS = f"""{BARS}, {LABELS}, {SPLITS},
train AS (
    SELECT ticker, bar_date, target_5d_up FROM labels JOIN splits USING (bar_date)
    WHERE split = 'train')"""


def _scaled(name: str) -> str:
    def train_agg(agg_func: str) -> str:
        return f"{agg_func}({name}) FILTER (split = 'train') OVER ()"

    divisor = (
        f"if({train_agg('min')} = {train_agg('max')}, 1, {train_agg('stddev_pop')})"
    )
    return f"({name} - {train_agg('avg')}) / {divisor} AS {name}"


DESIGN_MATRIX = f"WITH RECURSIVE {BARS}, {FEATURES}, {_DESIGN} SELECT * FROM design"

STANDARD_SCALE = f"""
WITH RECURSIVE {BARS}, {FEATURES}, {_DESIGN}, {SPLITS}
SELECT ticker, bar_date, split, target_5d_up, {", ".join(map(_scaled, _INPUT_NAMES))}
FROM design JOIN splits USING (bar_date)"""

TIME_SPLIT = f"""
WITH {SPLITS}
SELECT DISTINCT ticker, bar_date, date_no, split FROM daily_bars JOIN splits USING (bar_date)"""

CLASS_WEIGHTS = f"""
WITH {_TRAIN_LABELS}
SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target_5d_up)) AS balanced_weight,
       if(target_5d_up = 1, sum(1 - target_5d_up) OVER () / sum(target_5d_up) OVER (), 1)
           AS boost_weight
FROM train"""

CV_FOLDS = f"""
WITH {_TRAIN_LABELS}
SELECT *, CAST(3 * (row_number() OVER (PARTITION BY target_5d_up ORDER BY ticker, bar_date) - 1)
               // count(*) OVER (PARTITION BY target_5d_up) AS INTEGER) AS fold
FROM train"""
