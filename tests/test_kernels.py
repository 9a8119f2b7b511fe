"""Tests for the NumPy kernels against row-by-row references, for any series and batch size."""

from __future__ import annotations

import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tickerloom.operators.kernels import (
    ROW_NUMBER,
    Kernel,
    exponential,
    make_kernel_runner,
    seeded,
    wilder,
)

LENGTH = 4
KERNELS = {
    func.__name__: Kernel(func, "x", LENGTH) for func in (exponential, seeded, wilder)
}
INPUT_TYPE = pa.struct({ROW_NUMBER: pa.int32(), "x": pa.float64()})


def reference_recursive_average(values, warm_up):
    alpha = 2 / (LENGTH + 1)
    average = None
    observations = []
    gap = 0
    for value in values:
        gap += 1
        if value is not None:
            observations.append(value)
            if len(observations) == warm_up:
                average = sum(observations) / warm_up
            elif average is not None:
                weight = (1 - alpha) ** gap
                average = (weight * average + alpha * value) / (weight + alpha)
            gap = 0
        yield average


def reference_weighted_average(values):
    for end in range(len(values)):
        observations = [
            (i, value) for i, value in enumerate(values[: end + 1]) if value is not None
        ]
        weights = [(1 - 1 / LENGTH) ** (end - i) for i, _ in observations]
        weighted_sum = sum(
            weight * value for weight, (_, value) in zip(weights, observations)
        )
        yield weighted_sum / sum(weights) if len(observations) >= LENGTH else None


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.none() | st.floats(-1e3, 1e3), max_size=30), max_size=5),
    st.integers(1, 40),
)
def test_kernels_match_reference_implementations(all_series, batch_size):
    rows = pa.array(
        [row for series in all_series for row in enumerate(series, start=1)], INPUT_TYPE
    )
    batches = [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]
    results = [
        row
        for batch in make_kernel_runner(KERNELS)(batches)
        for row in batch.to_pylist()
    ]
    expected = {
        "exponential": [
            y for series in all_series for y in reference_recursive_average(series, 1)
        ],
        "seeded": [
            y
            for series in all_series
            for y in reference_recursive_average(series, LENGTH)
        ],
        "wilder": [
            y for series in all_series for y in reference_weighted_average(series)
        ],
    }
    for name, values in expected.items():
        assert [row[name] for row in results] == pytest.approx(values, abs=1e-9)


def test_rejects_non_consecutive_row_numbers():
    with pytest.raises(ValueError, match="in order"):
        list(make_kernel_runner(KERNELS)([pa.array([(1, 1.0), (3, 1.0)], INPUT_TYPE)]))


def test_kernels_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tickerloom'] = None; pickle.load(sys.stdin.buffer)"
    pickled_runner = cloudpickle.dumps(make_kernel_runner(KERNELS))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_runner, cwd=tmp_path, check=True
    )
