"""Tests for classifier training, tuning, persistence and validation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.helpers import assert_same_rows, collect_column, day, run_sql
from tickerloom.errors import MissingClassError, MissingColumnError
from tickerloom.jobs import training
from tickerloom.jobs.training import TrainingConfig
from tickerloom.models.classifiers import Tree
from tickerloom.models.scaler import Scaler
from tickerloom.operators.features import feature_table
from tickerloom.operators.indicators import FORWARD_RETURN, LABEL, forward_label
from tickerloom.operators.prices import normalize_bars
from tickerloom.operators.training_data import MODEL_INPUTS, date_splits, design_matrix
from tickerloom.plans import backtests_sql, features_sql, training_sql
from tickerloom.plans import training as queries

PLANTED_SIGNAL_CONFIG = TrainingConfig(inputs=("signal", "noise"))
KEY_COLUMNS = ["ticker", "bar_date"]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic features for three tickers over 1,000 days, labelled 1 where `signal` > 0.7."""
    df = spark.range(3000, numPartitions=2).selectExpr(
        "concat('T', id % 3) AS ticker",
        f"date_add(DATE '{day(0)}', int(id / 3)) AS bar_date",
        "pmod(hash(id), 1000) / 1000 AS signal",
        "if(id % 7 = 0, NULL, pmod(hash(id, 1), 1000) / 10) AS noise",
    )
    label = (F.col("signal") > 0.7).cast("int")
    return df.withColumns({FORWARD_RETURN: label.cast("double"), LABEL: label})


@pytest.fixture(scope="module")
def fitted_tree(planted):
    return training.fit_model(planted, Tree(max_depth=3), PLANTED_SIGNAL_CONFIG)


def next_returns(data_dir: str) -> pd.DataFrame:
    return run_sql(backtests_sql.POSITIONS_AND_PNL, data_dir).to_pandas()[
        [*KEY_COLUMNS, "next_return"]
    ]


def test_split_boundaries_are_floored_in_double_precision(spark):
    dates = spark.createDataFrame([(day(n),) for n in range(90)], "bar_date date")
    split_sizes = dict(date_splits(dates).groupBy("split").count().collect())
    assert split_sizes == {"train": 62, "validation": 14, "test": 14}


def test_design_matrix_forward_fills_per_ticker_and_drops_unlabelled_rows(spark):
    rows = [("A", day(0), 1, 5.0), ("A", day(1), 0, None), ("A", day(2), None, 1.0)]
    features = spark.createDataFrame(
        [*rows, ("B", day(3), 0, None)],
        f"ticker string, bar_date date, {LABEL} int, x double",
    )
    assert collect_column(design_matrix(features, ["x"]), "x") == [5, 5, 0]


def test_scaler_uses_population_stddev(spark, tmp_path):
    df = spark.createDataFrame([(n, 0.1) for n in (1.0, 2.0, 3.0)], ["x", "constant"])
    scaler = Scaler.fit(df, ["x", "constant"])
    assert scaler.divisors == [approx((2 / 3) ** 0.5), 1]
    assert collect_column(scaler.transform(df), "x", "x") == approx(
        [-1.224745, 0, 1.224745]
    )
    scaler.save(spark, str(tmp_path / "scaler.json"))
    assert Scaler.load(spark, str(tmp_path / "scaler.json")) == scaler


def test_holdout_data_does_not_leak_into_model(planted, fitted_tree):
    is_holdout = F.col("bar_date") >= day(700)
    perturbed_signal = F.when(is_holdout, 50 - F.col("signal")).otherwise(
        F.col("signal")
    )
    perturbed_df = planted.withColumn("signal", perturbed_signal)
    refitted = training.fit_model(
        perturbed_df, fitted_tree.setting, PLANTED_SIGNAL_CONFIG
    )
    assert refitted.scaler.means == approx(fitted_tree.scaler.means)
    train_df = planted.where(~is_holdout)
    assert_same_rows(refitted.score(train_df), fitted_tree.score(train_df))


def test_training_and_scoring_reject_invalid_input(planted, fitted_tree):
    with pytest.raises(MissingClassError):
        training.fit_model(
            planted.withColumn(LABEL, F.lit(0)), study=PLANTED_SIGNAL_CONFIG
        )
    with pytest.raises(MissingColumnError, match="noise"):
        fitted_tree.score(planted.drop("noise"))


def test_reloaded_model_matches_original_scores_on_edge_case_bars(spark, awkward_dir):
    key = ["ticker", "bar_date"]
    scored = (
        queries.score_with_saved_model(spark, awkward_dir).toPandas().set_index(key)
    )
    features = (
        run_sql(features_sql.BUILD_FEATURE_TABLE, awkward_dir)
        .to_pandas()
        .set_index(key)
    )
    null_counts = features.loc[:, "open_raw":"zscore_ret_20"].isna().sum(axis=1)
    assert scored.n_zero_filled.to_dict() == null_counts.to_dict()
    assert scored.prob.between(0, 1).all()
    assert scored.prob.tolist() == approx(scored.prob_before.tolist(), abs=1e-9)


@pytest.mark.parametrize(
    "query", [queries.score_and_backtest, queries.walk_forward_backtest]
)
def test_model_backtests_are_consistent_with_predicted_probabilities(
    spark, awkward_dir, query
):
    bars = query(spark, awkward_dir).toPandas()
    assert len(bars) and not bars.duplicated(["ticker", "bar_date"]).any()
    assert bars.prob.between(0, 1).all() and (bars.position == (bars.prob >= 0.2)).all()
    bars = bars.drop(columns="next_return").merge(next_returns(awkward_dir))
    daily_returns = (
        (bars.position * bars.next_return).groupby(bars.bar_date).mean().fillna(0)
    )
    assert bars.daily_return.tolist() == approx(
        bars.bar_date.map(daily_returns).tolist()
    )
    portfolio_values = 1e5 * (1 + daily_returns).cumprod()
    assert bars.portfolio.tolist() == approx(
        bars.bar_date.map(portfolio_values).tolist()
    )


def test_holdout_evaluation_reports_metrics_per_split(spark, awkward_dir):
    splits = queries.holdout_evaluation(spark, awkward_dir)
    split_sizes_sql = f"""
    SELECT split, min(bar_date) AS first_date, max(bar_date) AS last_date,
           count(DISTINCT bar_date) AS n_days, count(*) AS n_rows
    FROM ({training_sql.TIME_SPLIT}) GROUP BY split"""
    assert_same_rows(
        splits.select(splits.columns[:5]), run_sql(split_sizes_sql, awkward_dir)
    )
    assert splits.where("split = 'train'").first().roc_auc > 0.6

    bars = queries.score_with_saved_model(spark, awkward_dir).toPandas()
    for statement in (training_sql.TIME_SPLIT, features_sql.FORWARD_RETURN_LABEL):
        bars = bars.merge(run_sql(statement, awkward_dir).to_pandas())
    bars = bars.merge(next_returns(awkward_dir))
    for row in splits.collect():
        split_df = bars[bars.split == row.split]
        pos_probs, neg_probs = (
            split_df.prob[split_df[LABEL] == label].to_numpy() for label in (1, 0)
        )
        daily_returns = (
            ((split_df.prob >= 0.2) * split_df.next_return)
            .groupby(split_df.bar_date)
            .mean()
            .fillna(0)
        )
        growth = (1 + daily_returns).cumprod()
        volatility = daily_returns.std() * 252**0.5
        expected = {
            "n_positive": len(pos_probs),
            "roc_auc": (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2,
            "average_precision": np.mean(
                [split_df[LABEL][split_df.prob >= prob].mean() for prob in pos_probs]
            ),
            "cagr": growth.iloc[-1] ** (252 / len(daily_returns)) - 1,
            "ann_vol": volatility,
            "sharpe": daily_returns.mean() * 252 / (volatility + 1e-9),
            "max_dd": (growth / growth.cummax()).min() - 1,
        }
        assert {name: row[name] for name in splits.columns[5:]} == approx(expected)


def test_random_search_holds_out_expected_cv_folds(spark, tiny_dir):
    trials = queries.random_search(spark, tiny_dir).toPandas()
    fold_sizes = (
        run_sql(training_sql.CV_FOLDS, tiny_dir).to_pandas().fold.value_counts()
    )
    assert (
        len(trials) == 24
        and (trials.held_out_rows == trials.fold.map(fold_sizes)).all()
    )
    assert trials[trials.is_best].mean_ap.tolist() == [trials.mean_ap.max()] * 3


def test_walk_forward_counts_rows_with_labels_known_before_each_year(spark, tiny_dir):
    expected_sql = """
    WITH bars AS (
        SELECT *, lead(bar_date, 5) OVER (PARTITION BY ticker ORDER BY bar_date) AS settled
        FROM (SELECT DISTINCT ticker, bar_date FROM daily_bars))
    FROM (SELECT ticker, bar_date,
                 (SELECT count(*) FROM bars WHERE year(settled) < year(own.bar_date)) AS train_rows
          FROM bars own)
    WHERE train_rows > 0"""
    backtest_df = queries.walk_forward_backtest(spark, tiny_dir, Tree())
    assert_same_rows(
        backtest_df.select(backtest_df.columns[:3]), run_sql(expected_sql, tiny_dir)
    )


def test_model_inputs_exclude_lookahead_and_row_number_columns(spark, awkward_dir):
    bars = normalize_bars(spark.read.parquet(f"{awkward_dir}/daily_bars.parquet"))
    features = feature_table(bars, forward_label(10))
    assert {"future_10d_ret", "bar_no"} <= set(features.columns)
    assert (
        design_matrix(features).columns[3:] == list(MODEL_INPUTS)
        and len(MODEL_INPUTS) == 36
    )
    for name in ("future_10d_ret", FORWARD_RETURN, LABEL, "next_return"):
        with pytest.raises(ValueError, match="looks ahead"):
            TrainingConfig(inputs=["close", name])


def test_relabelling_derives_gain_threshold_from_train_split(spark, tiny_dir):
    df = queries.relabel_and_retrain(spark, tiny_dir).toPandas()
    assert len(df) == run_sql(training_sql.TIME_SPLIT, tiny_dir).num_rows
    train_df = df[df.split == "train"]
    assert train_df.bar_date.nunique() == int(0.6 * df.bar_date.nunique())
    gain = np.quantile(train_df[FORWARD_RETURN].dropna(), 0.75, method="inverted_cdf")
    assert set(df.gain) == {gain} and (df.target == (df[FORWARD_RETURN] > gain)).all()
    assert set(df.inputs) == {
        "ret_5d,ret_10d,rolling_std_20,rsi_14,bb_width,dist_52w_high"
    }
    assert df.prob.between(0, 1).all()


def test_feature_importance_ranks_predictive_feature_first(
    spark, planted, tiny_dir, tmp_path
):
    config = TrainingConfig(inputs=["noise", "constant", "signal"])
    features = planted.withColumn("constant", F.lit(1.0))
    training.ensure_bundle(features, str(tmp_path), Tree(1), config)
    ranked = queries.feature_importance(spark, tiny_dir, str(tmp_path)).drop("setting")
    assert [tuple(row) for row in ranked.collect()] == [
        ("noise", 1, "tree", 0, 0.0, 2),
        ("constant", 2, "tree", 0, 0.0, 3),
        ("signal", 3, "tree", 1, 1.0, 1),
    ]


def test_feature_drift_matches_exact_ks_distance_within_tolerance(spark, tiny_dir):
    design_df = queries.design_matrix(spark, tiny_dir).toPandas()
    design_df = design_df.merge(run_sql(training_sql.TIME_SPLIT, tiny_dir).to_pandas())
    train_df = design_df[design_df.split == "train"]
    holdout_df = design_df[design_df.split != "train"]
    holdout_by_month = dict(
        list(
            holdout_df.groupby(
                holdout_df.bar_date.map(lambda date: date.replace(day=1))
            )
        )
    )
    drift = queries.feature_drift(spark, tiny_dir).collect()
    assert len(drift) == 36 * len(holdout_by_month)
    for row in drift:
        samples = np.sort(train_df[row.feature]), np.sort(
            holdout_by_month[row.month_start][row.feature]
        )
        points = np.concatenate(samples)
        ecdfs = [
            np.searchsorted(sample, points, "right") / len(sample) for sample in samples
        ]
        assert (row.train_rows, row.n_rows) == tuple(map(len, samples))
        assert row.distance == approx(np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.004)
