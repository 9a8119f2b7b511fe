"""Time series window expressions, with offsets measured in rows rather than calendar days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    """Partition columns (`by`) and sort columns (`order`) of a time series window.

    Each series is processed by a single task. This is safe when rows are unique per series and
    period, because the calendar bounds the series length regardless of table size. Data without
    such a bound, like individual trades, is first split into blocks (see `operators.blocks`).
    """

    by: Sequence[str] = ()
    order: Sequence[str] = ("bar_date",)

    @property
    def clause(self) -> str:
        """The window's PARTITION BY and ORDER BY clauses as SQL."""
        partition_clause = f"PARTITION BY {', '.join(self.by)} " if self.by else ""
        return f"{partition_clause}ORDER BY {', '.join(self.order)}"

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def in_order(self) -> WindowSpec:
        """Ordered window with no explicit frame, for ranking and offset functions."""
        return Window.partitionBy(*self.by).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window from the start of the series through the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def row_number(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self.in_order)

    def lag(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value `offset` rows before the current row."""
        return F.lag(column, offset).over(self.in_order)

    def lead(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value `offset` rows after the current row."""
        return F.lead(column, offset).over(self.in_order)

    def first(self, column: Column | str) -> Column:
        """Return the value from the first row of the series."""
        return F.first(column).over(self.so_far)

    def filled(self, column: Column | str) -> Column:
        """Forward-fill with the latest non-null value at or before the current row."""
        return F.last(column, ignorenulls=True).over(self.so_far)


DAILY = SeriesSpec(by=("ticker",))
INTRADAY = SeriesSpec(by=("ticker",), order=("bar_start",))
