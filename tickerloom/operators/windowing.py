"""Compute multiple indicators over cleaned bars with a single additional shuffle and sort.

Indicators are defined as SQL strings. This keeps them independent of the series they are applied
to, and builds a plan of a hundred expressions several times faster than `Column` objects do.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import nullify_non_finite, quoted
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.operators.kernels import ROW_NUMBER, Kernel, make_kernel_runner

# Replaced with the PARTITION BY and ORDER BY clauses once the series is known.
_SERIES_PLACEHOLDER = "$series"


@dataclass(frozen=True)
class Indicator:
    """Named expressions in dependency order. A leading `_` marks an intermediate column.

    Each pass can reference columns from earlier passes and `ROW_NUMBER`, the row number within
    the series. `kernels` holds NumPy functions of those columns, and `derived` holds row-level
    expressions over the results of both. Indicators that define the same name in the same step
    share that column.
    """

    passes: Sequence[Mapping[str, str]] = ()
    kernels: Mapping[str, Kernel] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def outputs(self) -> list[str]:
        """The output column names, excluding intermediate columns."""
        steps = (*self.passes, self.kernels, self.derived)
        return [name for step in steps for name in step if not name.startswith("_")]


def with_indicators(
    bars: DataFrame, *indicators: Indicator, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add the output columns of `indicators`, leaving each series sorted in a single partition."""

    def apply_steps(df: DataFrame, steps: Iterable[Mapping[str, str]]) -> DataFrame:
        expressions = merged(steps).items()
        return df.withColumns(
            {
                name: F.expr(sql.replace(_SERIES_PLACEHOLDER, series.clause))
                for name, sql in expressions
            }
        )

    df = bars
    row_number_passes = [{ROW_NUMBER: f"row_number() OVER ({_SERIES_PLACEHOLDER})"}]
    for steps in zip_longest(
        row_number_passes, *(indicator.passes for indicator in indicators), fillvalue={}
    ):
        df = apply_steps(df, steps)
    if kernels := merged(indicator.kernels for indicator in indicators):
        df = _with_kernels(df, kernels, series)
    df = apply_steps(df, [indicator.derived for indicator in indicators])
    outputs = [name for indicator in indicators for name in indicator.outputs]
    selected_columns = dict.fromkeys([*bars.columns, *outputs])
    return nullify_non_finite(df.selectExpr(*map(quoted, selected_columns)), outputs)


def lag(expr: str, offset: int = 1) -> str:
    """Return SQL for the value of `expr` at `offset` rows before the current row."""
    return f"lag({expr}, {offset}) OVER ({_SERIES_PLACEHOLDER})"


def lead(expr: str, offset: int = 1) -> str:
    """Return SQL for the value of `expr` at `offset` rows after the current row."""
    return f"lead({expr}, {offset}) OVER ({_SERIES_PLACEHOLDER})"


def so_far(aggregate: str) -> str:
    """Return SQL for a cumulative aggregate up to and including the current row."""
    return f"{aggregate} OVER ({_SERIES_PLACEHOLDER} ROWS UNBOUNDED PRECEDING)"


def over_trailing_window(aggregate: str, length: int) -> str:
    """Return SQL for an aggregate over up to `length` rows, ending with the current row."""
    return f"{aggregate} OVER ({_SERIES_PLACEHOLDER} ROWS {length - 1} PRECEDING)"


def rolling(function: str, expr: str, length: int) -> str:
    """Return SQL for a rolling aggregate that is NULL unless all `length` values are present."""
    non_null_count = over_trailing_window(f"count({expr})", length)
    return f"CASE WHEN {non_null_count} = {length} THEN {over_trailing_window(f'{function}({expr})', length)} END"


def merged(steps: Iterable[Mapping]) -> dict:
    """Merge the column definitions of `steps`, raising `ValueError` if any conflict."""
    definitions: dict = {}
    for step in steps:
        for name, definition in step.items():
            if definitions.setdefault(name, definition) != definition:
                raise ValueError(f"two indicators define the column {name} differently")
    return definitions


def _with_kernels(
    df: DataFrame, kernels: Mapping[str, Kernel], series: SeriesSpec
) -> DataFrame:
    """Add the kernel outputs, serializing only the required input columns to Python."""
    source_columns = {
        name
        for kernel in kernels.values()
        for name in (kernel.source, kernel.minus)
        if name
    }
    inputs = F.struct(ROW_NUMBER, *sorted(source_columns - kernels.keys()))
    schema = ", ".join(f"{name} double" for name in kernels)
    # Results depend on preceding rows, so mark the UDF nondeterministic to block filter pushdown.
    kernel_udf = F.arrow_udf(make_kernel_runner(kernels), schema).asNondeterministic()
    sorted_df = df.sortWithinPartitions(*series.by, *series.order)
    return sorted_df.withColumn("_results", kernel_udf(inputs)).select(
        "*", "_results.*"
    )
