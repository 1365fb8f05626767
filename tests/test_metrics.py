"""Tests for classification metrics and run comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.models.runs import compare_runs
from riskspark.operators import metrics, skew
from riskspark.queries import evaluation
from riskspark.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_by_key,
    pairwise_auc,
)


def create_predictions_df(spark, runs):
    rows = [
        (run_id, probability, label)
        for run_id, predictions in runs.items()
        for probability, label in predictions
    ]
    return create_small_df(
        spark, rows, "run_id bigint, probability double, actual_label int"
    )


def test_ties_get_half_credit_and_invalid_rows_are_skipped(spark):
    invalid_rows = [(None, 1), (float("nan"), 0), (0.7, None)]
    df = create_predictions_df(
        spark,
        {
            1: [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1), *invalid_rows],
            2: [(0.3, 0)],
            3: invalid_rows,
        },
    )
    assert_same_rows(metrics.roc_auc(df).collect(), [(1, 2, 2, 0.875), (2, 0, 1, None)])
    assert_same_rows(
        metrics.classification_metrics(df).collect(),
        [(1, 1, 0, 1, 2, 0.75, 1.0, 0.5, 2 / 3), (2, 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0)],
    )
    assert_same_rows(
        metrics.roc_curve(df).collect(),
        [
            (1, 0.9, 1, 0, 0.5, 0.0),
            (1, 0.5, 2, 1, 1.0, 0.5),
            (1, 0.1, 2, 2, 1.0, 1.0),
            (2, 0.3, 0, 1, None, 1.0),
        ],
    )
    assert metrics.evaluate(df.filter("run_id = 3")).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_exact_and_approximate_auc_handle_tightly_clustered_probabilities(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(3)
    uniform_scores = np.round(rng.random(1500), 3)
    labels = (rng.random(1500) < uniform_scores).astype(int).tolist()
    df = create_predictions_df(
        spark,
        {
            1: zip(uniform_scores.tolist(), labels),
            2: zip((0.3 + uniform_scores * 1e-9).tolist(), labels),
        },
    )
    expected = pairwise_auc(uniform_scores, labels)
    assert [row.roc_auc for row in metrics.roc_auc(df).collect()] == pytest.approx(
        [expected] * 2, abs=1e-14
    )
    estimates = [row.auc_estimate for row in metrics.approximate_roc_auc(df).collect()]
    assert estimates == pytest.approx([expected] * 2, abs=0.005)


@pytest.mark.parametrize("rarely_tied", ["true", "run_id = 1", "nullif(run_id, 2) > 0"])
def test_skipping_tie_aggregation_does_not_change_metrics(spark, rarely_tied):
    rng = np.random.default_rng(5)
    uniform_scores = np.round(rng.random(1500), 3)
    labels = (rng.random(1500) < uniform_scores).astype(int).tolist()
    tied_scores = np.where(rng.random(1500) < 0.3, 0.5, uniform_scores)
    edge_cases = [
        (None, 1),
        (float("nan"), 0),
        (0.7, None),
        (0.7, 2),
        (0.0, 1),
        (-0.0, 0),
        (0.2, 1),
        (0.2, 1),
        (0.2, 0),
    ]
    runs = {
        1: zip(uniform_scores.tolist(), labels),
        2: zip(tied_scores.tolist(), labels),
        3: edge_cases,
        4: [(0.3, 0)],
        5: edge_cases[:4],
    }
    df = create_predictions_df(spark, runs)
    metrics_df = metrics.evaluate(df, rarely_tied=F.expr(rarely_tied))
    assert_same_table(metrics_df, metrics.evaluate(df))
    auc_by_run = {
        run_id: row.roc_auc
        for run_id, row in collect_by_key(metrics_df, "run_id").items()
    }
    expected = {
        1: pairwise_auc(uniform_scores, labels),
        2: pairwise_auc(tied_scores, labels),
        3: 7 / 12,
        4: None,
    }
    assert auc_by_run == pytest.approx(expected, abs=1e-14)
    assert metrics.evaluate(
        df.filter("run_id = 5"), rarely_tied=F.expr(rarely_tied)
    ).isEmpty()


def test_approximate_auc_is_close_to_exact_for_logged_runs(spark, data_dir):
    exact = collect_by_key(evaluation.roc_auc(spark, data_dir), "run_id")
    approximate = collect_by_key(evaluation.roc_auc_approx(spark, data_dir), "run_id")
    assert approximate.keys() == exact.keys()
    for run_id, row in exact.items():
        assert tuple(approximate[run_id]) == pytest.approx(tuple(row), abs=0.005)


def test_pair_counts_do_not_overflow_at_trillions_of_rows(spark):
    rows = [(1, 0.2, 10**12, 3 * 10**12), (1, 0.8, 3 * 10**12, 10**12)]
    label_counts_df = create_small_df(
        spark,
        rows,
        "run_id int, probability double, positives bigint, negatives bigint",
    )
    assert metrics.evaluate_label_counts(
        label_counts_df, ["run_id"]
    ).first().roc_auc == pytest.approx(0.75)


def test_probability_equal_to_threshold_is_flagged(spark):
    df = create_predictions_df(
        spark, {1: [(percent / 100, 0) for percent in metrics.SWEEP_PERCENTS]}
    )
    sweep = metrics.threshold_sweep(df).orderBy("threshold_percent").collect()
    assert [row.flagged for row in sweep] == list(range(19, 0, -1))
    assert (sweep[0].approval_rate, sweep[0].approved_risk_rate) == (0.0, None)


def test_probability_of_one_falls_in_top_calibration_bin(spark):
    calibration_df = metrics.calibration(
        create_predictions_df(spark, {1: [(0.0, 1), (1.0, 1), (0.9, 0)]})
    )
    assert_same_rows(
        calibration_df.collect(),
        [(1, 0, 1, 0.0, 1.0, 1.0), (1, 9, 2, 0.95, 0.5, 0.405)],
    )


def test_best_run_has_highest_auc_with_ties_broken_by_forest_then_lowest_id(spark):
    runs = [
        *((1, 1, "logistic_regression", 0.7004), (2, 1, "random_forest", 0.7001)),
        *((3, 2, "logistic_regression", 0.7), (4, 2, "random_forest", 0.7)),
        *(
            (5, 3, "random_forest", None),
            (6, 3, None, 0.1),
            (7, 3, "logistic_regression", 0.1),
        ),
    ]
    schema = f"run_id int, session_id int, model_type string, {', '.join(f'{name} double' for name in metrics.METRICS)}"
    runs_df = create_small_df(
        spark, [(*run[:3], *[run[3]] * 5) for run in runs], schema
    )
    assert {
        row.run_id for row in compare_runs(runs_df).filter("is_best").collect()
    } == {1, 4, 6}
