"""Numeric expressions that represent all missing or undefined values as NULL.

Spark orders NaN above every number and, in ANSI mode, raises on division by zero. One bad price
would then either pass every threshold or fail the job, so both cases become NULL here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """Return the SQL expression for `finite_or_null`."""
    return f"if(abs({quoted(name)}) < double('Infinity'), {quoted(name)}, NULL)"


def finite_or_null(name: str) -> Column:
    """Return the column's value, or NULL if it is NaN or infinite."""
    return F.expr(finite_sql(name))


def nullify_non_finite(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinity with NULL in the double columns among `columns` (default: all)."""
    target_columns = set(df.columns if columns is None else columns)
    double_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name in target_columns
    ]
    return df.withColumns({name: finite_or_null(name) for name in double_columns})


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return `new / old - 1`, or NULL if `old` is 0.

    The order of operations matters: `(new - old) / old` differs in the last bit, which moves
    returns of exactly 2% across the label threshold.
    """
    return F.try_divide(new, old) - 1


def coalesce_zero(column: Column | str) -> Column:
    """Replace NULL with 0 of the same type."""
    return F.coalesce(column, F.lit(0))


def try_cast_long(column: Column) -> Column:
    """Truncate a double to a bigint, returning NULL if it is out of range."""
    return F.when((column >= -(2.0**63)) & (column < 2.0**63), column.cast("bigint"))


def annualize_growth(growth_factor: Column, n_days: Column) -> Column:
    """Return the compound annual growth rate for `growth_factor` over `n_days` trading days."""
    return (
        F.pow(growth_factor, F.try_divide(F.lit(float(TRADING_DAYS_PER_YEAR)), n_days))
        - 1
    )
