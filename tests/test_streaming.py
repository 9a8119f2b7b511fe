"""Tests that streaming jobs match batch results regardless of batching, restarts and replays."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, run_sql
from tickerloom.jobs.training import ensure_bundle
from tickerloom.operators.signals import select_model_signals
from tickerloom.plans import streams_sql
from tickerloom.sources.catalog import (
    BAR_UPDATES,
    DAILY_BARS,
    MODEL_SIGNALS,
    TRADE_TICKS,
)
from tickerloom.sources.tables import read_parquet_stream
from tickerloom.streaming.portfolio import LivePortfolio
from tickerloom.streaming.ticks import LiveMinuteBars


@pytest.fixture
def history(spark, awkward_dir):
    return DAILY_BARS.read(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Stream a table in three interleaved batches, injecting a failure before the first commit."""

    def run(table, job_factory):
        arrow_table = pq.read_table(table.path(awkward_dir))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def stream_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    arrow_table[batch_id::3], input_dir / f"{batch_id}.parquet"
                )
            return read_parquet_stream(
                spark, str(input_dir), table.schema, files_per_batch=1
            )

        def apply_then_fail(batch_df):
            type(failing_job).apply(failing_job, batch_df)
            raise RuntimeError("stopped on purpose")

        failing_job = job_factory(str(tmp_path / "job"))
        failing_job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            failing_job.start(stream_batches(0)).awaitTermination()
        restarted_job = job_factory(str(tmp_path / "job"))
        restarted_job.start(stream_batches(1)).awaitTermination()
        final_job = job_factory(str(tmp_path / "job"))
        final_job.start(stream_batches(2)).awaitTermination()
        return final_job

    return run


def test_minute_bars_match_batch_result_after_restart(
    spark, run_with_a_stop, awkward_dir
):
    job = run_with_a_stop(TRADE_TICKS, lambda job_dir: LiveMinuteBars(spark, job_dir))
    assert_same_rows(
        job.bars.read(), run_sql(streams_sql.STREAM_TICKS_TO_BARS, awkward_dir)
    )


def test_portfolio_matches_batch_result_after_restart(
    run_with_a_stop, history, awkward_dir
):
    job = run_with_a_stop(
        MODEL_SIGNALS, lambda job_dir: LivePortfolio(history, job_dir)
    )
    assert_same_rows(
        job.curve.read(), run_sql(streams_sql.STREAM_PORTFOLIO_RETURNS, awkward_dir)
    )


def test_late_trade_recomputes_only_affected_bar_from_compacted_log(spark, tmp_path):
    def make_ticks(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id AS trade_id",
            "if(id % 2 = 0, 'A', 'B') AS ticker",
            "timestampadd(MINUTE, int(id % 120 / 2) * 2, TIMESTAMP_NTZ '2020-01-01') AS traded_at",
            "double(id + 1) AS price",
            "1L AS quantity",
        )

    job = LiveMinuteBars(spark, str(tmp_path))
    job.trades = replace(job.trades, max_files=2)
    for batch_id in range(5):
        job.apply(make_ticks(120 * batch_id, 120 * (batch_id + 1)))
    late_trade = make_ticks(600, 601)
    affected_trades = job.affected(late_trade, job.trades.append(late_trade))
    assert sorted(row.trade_id for row in affected_trades.collect()) == [
        0,
        120,
        240,
        360,
        480,
        600,
    ]
    assert len(affected_trades.inputFiles()) <= 3
    job.apply(late_trade)
    assert dict(job.bars.read().groupBy("n_trades").count().collect()) == {5: 119, 6: 1}


def test_late_signal_reads_only_affected_date(spark, history, awkward_dir, tmp_path):
    job = LivePortfolio(history, str(tmp_path))
    signals = MODEL_SIGNALS.read(spark, awkward_dir)
    job.apply(signals)
    late_signal = select_model_signals(signals).orderBy("bar_date", "ticker").limit(1)
    logged_signals = job.signals.read(late_signal, job.signals.append(late_signal))
    assert {row.bar_date for row in logged_signals.collect()} == {
        late_signal.first().bar_date
    }
    assert len(logged_signals.inputFiles()) == 2
