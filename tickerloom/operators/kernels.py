"""NumPy indicator kernels that run on Arrow batches in Python workers.

Exponential moving averages (EMAs) are computed here because window functions cannot be recursive.
Skewness and kurtosis are computed here because Spark's sliding window versions cost more than all
other features combined.

Every kernel takes the non-null `values` of concatenated series, the `gaps` in rows since the
previous non-null value, and the running `counts` of non-null values within each series.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

ROW_NUMBER = "_row"


class Kernel(NamedTuple):
    """A `function` with period `length`, applied to column `source` or to `source - minus`."""

    function: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    source: str
    length: int
    minus: str | None = None


def exponential(
    values: np.ndarray, gaps: np.ndarray, counts: np.ndarray, span: int
) -> np.ndarray:
    """Compute an EMA seeded with the first value."""
    return _exponential_smooth(
        values, np.where(counts == 1, 0.0, _decay_weights(gaps, span))
    )


def seeded(
    values: np.ndarray, gaps: np.ndarray, counts: np.ndarray, span: int
) -> np.ndarray:
    """Compute an EMA seeded with the simple average of the first `span` values."""
    decay = np.where(counts <= span, 1 - 1 / counts, _decay_weights(gaps, span))
    return np.where(counts >= span, _exponential_smooth(values, decay), np.nan)


def wilder(
    values: np.ndarray, gaps: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Compute Wilder's moving average, weighting the value at lag `i` by `(1 - 1/length)^i`.

    The result is NaN until the series has `length` values.
    """
    decay = np.where(counts == 1, 0.0, (1 - 1 / length) ** gaps)
    weights = _solve_linear_recurrence(decay, np.full(len(values), 1 / length))
    return np.where(
        counts >= length,
        _solve_linear_recurrence(decay, values / length) / weights,
        np.nan,
    )


def skewness(
    values: np.ndarray, gaps: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Compute the skewness of the last `length` values, without bias correction."""
    zscores = _window_zscores(values, counts, length)
    return (zscores**2 * zscores).mean(axis=0)


def kurtosis(
    values: np.ndarray, gaps: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Compute the excess kurtosis of the last `length` values, without bias correction."""
    squared_zscores = _window_zscores(values, counts, length) ** 2
    return (squared_zscores**2).mean(axis=0) - 3


def make_kernel_runner(kernels: Mapping[str, Kernel]) -> Callable:
    """Build a function that maps batches of input structs to structs with one field per kernel.

    Rows must be sorted by series, with `ROW_NUMBER` starting at 1 in each series. A kernel may
    read the output of an earlier kernel.
    """

    def run_kernels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _rebatch_by_series(batches):
            columns = {
                field.name: values.to_numpy(zero_copy_only=False)
                for field, values in zip(batch.type, batch.flatten())
            }
            series_start = _series_start_indices(columns[ROW_NUMBER])
            for name, kernel in kernels.items():
                with np.errstate(all="ignore"):
                    values = columns[kernel.source] - columns.get(kernel.minus, 0.0)
                    columns[name] = _apply_skipping_nulls(values, series_start, kernel)
            results = [pa.array(columns[name], from_pandas=True) for name in kernels]
            yield pa.StructArray.from_arrays(results, names=list(kernels))

    return run_kernels


def forward_fill(
    batches: Iterable[pa.RecordBatch], fill_cols: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Forward-fill the double columns `fill_cols` per ticker, replacing leading nulls with 0.

    Each ticker's rows must be contiguous and sorted by date.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        [rows] = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()
        )
        is_same_ticker = _same_ticker_as_previous(rows["ticker"], rows["bar_date"])
        initial_values = pa.array(np.zeros(len(rows)), mask=is_same_ticker)
        columns = [
            (
                pc.fill_null_forward(pc.coalesce(values, initial_values))
                if name in fill_cols
                else values
            )
            for name, values in zip(rows.schema.names, rows.columns)
        ]
        filled = pa.record_batch(columns, schema=rows.schema)
        yield filled[len(carryover) :]
        carryover = [filled[-1:]]


def next_closes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the same ticker's next close for each (ticker, date, close) struct.

    Each ticker's rows must be contiguous and sorted by date.
    """
    carryover: list[pa.StructArray] = []
    for batch in filter(len, batches):
        rows = pa.concat_arrays([*carryover, batch])
        tickers, dates, closes = rows.flatten()
        if len(rows) > 1:
            yield pc.if_else(
                _same_ticker_as_previous(tickers, dates)[1:], closes[1:], None
            )
        carryover = [rows[-1:]]
    if carryover:
        yield pa.nulls(1, pa.float64())


def compute_block_initial_states(blocks: pa.Table, length: int, span: int) -> pa.Table:
    """Compute each trade block's initial state from one ticker's block summaries.

    Each block was computed independently, with no prior history. An EMA is linear in its initial
    value, so the resulting initialization error decays at a known rate.
    """
    decay = 1 - 2 / (span + 1)
    states, recent_prices, ema, obv = [], [], None, 0
    for block in blocks.sort_by("block").to_pylist():
        price = block["first_price"]
        quantity = block["first_quantity"]
        ema_error = 0.0
        if recent_prices:
            ema_error = ema - price
            direction = (price > recent_prices[-1]) - (price < recent_prices[-1])
            obv += (direction - 1) * quantity
        states.append((block["ticker"], block["block"], recent_prices, ema_error, obv))
        recent_prices = (recent_prices + block["last_prices"])[-length:]
        ema = block["last_ema"] + ema_error * decay ** block["n_trades"]
        obv += block["last_obv"]
    field_types = {
        "ticker": blocks["ticker"].type,
        "block": pa.int32(),
        "earlier_prices": pa.list_(pa.float64()),
        "ema_error": pa.float64(),
        "obv_offset": pa.int64(),
    }
    return pa.table(
        dict(zip(field_types, map(list, zip(*states)))), schema=pa.schema(field_types)
    )


def _same_ticker_as_previous(tickers: pa.Array, dates: pa.Array) -> np.ndarray:
    """Return a mask of the rows whose ticker matches the previous row's."""
    code_diffs = np.diff(
        pc.dictionary_encode(tickers, "encode").indices.to_numpy(), prepend=-1
    )
    days = dates.to_numpy(zero_copy_only=False)
    if (code_diffs < 0).any() or ((code_diffs[1:] == 0) & (days[1:] < days[:-1])).any():
        raise ValueError("the rows of a series did not arrive whole and in order")
    return code_diffs == 0


def _rebatch_by_series(batches: Iterable[pa.StructArray]) -> Iterator[pa.StructArray]:
    """Regroup rows so that no series is split across batches."""
    pending: list[pa.StructArray] = []
    for batch in filter(len, batches):
        last_start = len(batch) - batch.field(ROW_NUMBER)[-1].as_py()
        if last_start > 0 or (last_start == 0 and pending):
            yield pa.concat_arrays([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[max(last_start, 0) :])
    if pending:
        yield pa.concat_arrays(pending)


def _series_start_indices(row_numbers: np.ndarray) -> np.ndarray:
    """Return the start index of each row's series."""
    if not np.all((row_numbers == 1) | (np.diff(row_numbers, prepend=0) == 1)):
        raise ValueError("the rows of a series did not arrive whole and in order")
    return np.arange(len(row_numbers)) - row_numbers + 1


def _apply_skipping_nulls(
    values: np.ndarray, series_start: np.ndarray, kernel: Kernel
) -> np.ndarray:
    """Apply a kernel to the finite values and forward-fill its results within each series."""
    is_valid = np.isfinite(values)
    cumulative_counts = np.cumsum(is_valid)
    counts = cumulative_counts - (cumulative_counts - is_valid)[series_start]
    valid_indices = np.flatnonzero(is_valid)
    gaps = np.diff(valid_indices, prepend=-1)
    results = kernel.function(
        values[valid_indices], gaps, counts[valid_indices], kernel.length
    )
    return np.append(np.nan, results)[np.where(counts > 0, cumulative_counts, 0)]


def _window_zscores(values: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Return the z-scores of each trailing window of `length` values, one window per column."""
    windows = sliding_window_view(np.pad(values, (length - 1, 0)), len(values))
    deviations = windows - np.where(counts >= length, values, np.nan)
    deviations -= deviations.mean(axis=0)
    return deviations / np.sqrt((deviations**2).mean(axis=0))


def _decay_weights(gaps: np.ndarray, span: int) -> np.ndarray:
    """Return the weight of the previous EMA, which continues to decay across missing values."""
    alpha = 2 / (span + 1)
    decay = (1 - alpha) ** gaps
    return decay / (decay + alpha)


def _exponential_smooth(values: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Solve `y[i] = decay[i] * y[i-1] + (1 - decay[i]) * values[i]`.

    Solving for the residual `values - y` keeps the average of a constant series exactly constant.
    """
    deltas = np.diff(values, prepend=0.0)
    return values - _solve_linear_recurrence(
        decay, np.where(decay > 0, decay * deltas, 0.0)
    )


def _solve_linear_recurrence(decay: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Solve `y[i] = decay[i] * y[i-1] + inputs[i]` by recursive doubling; zero decay resets it."""
    decay = decay.copy()
    result = inputs.copy()
    stride = 1
    while decay[stride:].any():
        result[stride:] += np.where(
            decay[stride:] > 0, decay[stride:] * result[:-stride], 0.0
        )
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return result
