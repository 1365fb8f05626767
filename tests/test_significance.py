"""Tests for DeLong's AUC comparison of two runs against a brute-force pairwise implementation."""

import numpy as np
import pytest

from riskspark.operators import significance, skew
from riskspark.operators.significance import compare_aucs
from riskspark.sources.tables import create_small_df
from tests.support import assert_same_rows

SCORE_SCHEMA = "run_id bigint, customer_id bigint, probability double, actual_label int"
RUN_PAIR_SCHEMA = "baseline_run_id bigint, challenger_run_id bigint"


def pairwise_auc_difference(rows, baseline_run_id, challenger_run_id):
    scores_by_key = {}
    for run_id, customer, probability, label in rows:
        if (
            customer is not None
            and probability is not None
            and not np.isnan(probability)
            and label in (0, 1)
        ):
            scores_by_key.setdefault((run_id, customer), set()).add(
                (probability, label)
            )
    baseline, challenger = (
        {
            customer: min(scores)
            for (run_id, customer), scores in scores_by_key.items()
            if run_id == target_id and len(scores) == 1
        }
        for target_id in (baseline_run_id, challenger_run_id)
    )
    paired_ids = [
        customer
        for customer in baseline
        if customer in challenger and baseline[customer][1] == challenger[customer][1]
    ]

    def compute_concordance(run_scores):
        probability, label = np.array(
            [run_scores[customer] for customer in paired_ids]
        ).T
        return (
            np.sign(probability[label == 1][:, None] - probability[label == 0]) + 1
        ) / 2

    diff = compute_concordance(challenger) - compute_concordance(baseline)
    std_error = (
        sum(diff.mean(axis).var(ddof=1) / diff.shape[1 - axis] for axis in (0, 1))
        ** 0.5
    )
    metrics = (
        compute_concordance(baseline).mean(),
        compute_concordance(challenger).mean(),
        diff.mean(),
        std_error,
    )
    return (
        baseline_run_id,
        challenger_run_id,
        len(paired_ids),
        *metrics,
        bool(abs(diff.mean()) > 1.96 * std_error + 1e-9),
    )


def make_score_rows():
    """Generate runs with distinct, heavily tied, skewed and constant scores, plus edge-case rows."""
    rng = np.random.default_rng(11)
    distinct_scores = rng.random(600)
    labels = (rng.random(600) < distinct_scores).astype(int).tolist()
    tied_scores = np.round((distinct_scores + rng.random(600)) / 2, 2)
    skewed_scores = np.where(rng.random(600) < 0.3, 0.5, np.round(distinct_scores, 3))
    runs = {1: distinct_scores, 2: tied_scores, 3: skewed_scores, 4: np.full(600, 0.3)}
    rows = [
        (run_id, *row)
        for run_id, scores in runs.items()
        for row in zip(range(600), scores.tolist(), labels)
    ]
    # These invalid log rows are synthetic test data.
    conflicts = [
        (1, 0, 0.123, labels[0]),
        (2, 1, float(tied_scores[1]), 1 - labels[1]),
        (1, 700, 0.4, 0),
        (2, 700, 0.4, 1),
    ]
    invalid = [
        (1, 2, None, 0),
        (1, 3, float("nan"), 1),
        (2, 4, 0.9, None),
        (2, 5, 0.9, 2),
    ]
    unmatched = [
        (1, None, 0.2, 1),
        (2, None, 0.9, 1),
        (None, 6, 0.5, 1),
        (1, 701, 0.6, 1),
        (2, 702, 0.6, 0),
    ]
    signed_zeros = [
        (run_id, *row)
        for run_id in (1, 2)
        for row in [(703, 0.0, 1), (703, -0.0, 1), (704, -0.0, 0)]
    ]
    undersized_run = [(5, customer, 0.5, labels[customer]) for customer in (10, 11, 12)]
    return (
        rows
        + rows[::7]
        + conflicts
        + invalid
        + unmatched
        + signed_zeros
        + undersized_run
    )


@pytest.mark.parametrize(
    "lookup_points", [significance.MAX_LOOKUP_POINTS, 0], ids=["by value", "by band"]
)
@pytest.mark.parametrize(
    "broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_auc_gaps_are_exact_with_ties_duplicates_and_invalid_rows(
    spark, monkeypatch, broadcast_bytes, lookup_points
):
    monkeypatch.setattr(significance, "MAX_LOOKUP_POINTS", lookup_points)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = make_score_rows()
    valid_pairs = [(1, 2), (1, 2), (1, 3), (3, 2), (2, 1), (4, 1), (3, 3)]
    excluded_pairs = [(1, 5), (1, 6), (1, None), (None, 2)]
    gaps = compare_aucs(
        create_small_df(spark, rows, SCORE_SCHEMA),
        create_small_df(spark, valid_pairs + excluded_pairs, RUN_PAIR_SCHEMA),
    ).collect()
    assert_same_rows(
        gaps, [pairwise_auc_difference(rows, *pair) for pair in valid_pairs]
    )
    assert [
        (row.auc_gap, row.std_error)
        for row in gaps
        if row.baseline_run_id == row.challenger_run_id
    ] == [(0, 0)]


def test_auc_comparison_is_empty_without_scores(spark):
    assert compare_aucs(
        create_small_df(spark, [], SCORE_SCHEMA),
        create_small_df(spark, [(1, 2)], RUN_PAIR_SCHEMA),
    ).isEmpty()
