"""Tests for behaviour labels, label reports and stratified splits."""

import numpy as np
import pytest

from riskspark.operators import labels
from riskspark.plans.labelling import label_by_behaviour
from riskspark.queries import labels as label_queries
from riskspark.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_by_key, create_transactions_df


def make_purchase(customer_id, hour, product_id, fraud=0):
    timestamp = None if hour is None else f"2024-01-01 {hour:02d}:30"
    return (
        customer_id,
        10.0,
        timestamp,
        {"product_id": product_id, "fraud_result": fraud},
    )


FOUR_CUSTOMERS = [
    *(make_purchase(1, 12, "p1"), make_purchase(1, 12, "p2")),
    make_purchase(2, 0, "p1"),
    *(make_purchase(3, 6, "p1", fraud=1), make_purchase(3, 18, "p1", fraud=None)),
    *(make_purchase(4, 23, "p1"), make_purchase(4, 1, "p1")),
]


def test_computes_scores_and_threshold_and_handles_unscored_customers(spark):
    unscored_rows = [
        make_purchase(5, None, None, fraud=1),
        make_purchase(6, 3, None),
        make_purchase(None, 0, "p1", fraud=1),
    ]
    assert_same_rows(
        labels.compute_behaviour_labels(
            create_transactions_df(spark, *FOUR_CUSTOMERS, *unscored_rows)
        ).collect(),
        [
            (1, 0.5, 2.4, 0),
            (2, 2.0, 2.4, 0),
            (3, 6.0, 2.4, 1),
            (4, 1.0, 2.4, 0),
            (5, None, 2.4, 0),
            (6, None, 2.4, 1),
        ],
    )


def test_equal_scores_are_all_flagged(spark):
    df = create_transactions_df(
        spark, *(make_purchase(customer_id, 7, "p") for customer_id in range(6))
    )
    assert [
        row.is_high_risk for row in labels.compute_behaviour_labels(df).collect()
    ] == [1] * 6


@pytest.mark.parametrize("rank_error", [None, 0.001])
def test_threshold_is_null_when_all_scores_are_null(spark, rank_error):
    df = create_transactions_df(
        spark, make_purchase(1, None, "p"), make_purchase(2, 9, None)
    )
    labels_df = labels.compute_behaviour_labels(df, rank_error=rank_error)
    assert_same_rows(labels_df.collect(), [(1, None, None, 0), (2, None, None, 1)])


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="fraud_result, product_id"):
        labels.compute_behaviour_labels(
            create_transactions_df(spark).drop("fraud_result", "product_id")
        )


def test_approximate_threshold_is_within_rank_error(spark, data_dir):
    labels_pdf = (
        label_queries.behaviour_label_approx(spark, data_dir).toPandas().dropna()
    )
    (threshold,) = labels_pdf.threshold.unique()
    assert (labels_pdf.risk_score < threshold - 1e-9).sum() <= 0.701 * len(
        labels_pdf
    ) + 1
    assert (labels_pdf.risk_score <= threshold + 1e-9).sum() >= 0.699 * len(
        labels_pdf
    ) - 1
    assert (
        labels_pdf.is_high_risk == (labels_pdf.risk_score >= threshold - 1e-9)
    ).all()


def test_labelling_job_overwrites_output_and_reports_class_balance(spark, tmp_path):
    create_transactions_df(spark, make_purchase(9, 1, "p")).write.parquet(
        str(tmp_path / "old")
    )
    create_transactions_df(spark, *FOUR_CUSTOMERS).write.parquet(str(tmp_path / "new"))
    label_by_behaviour(spark, tmp_path / "old", tmp_path / "out")
    output = label_by_behaviour(spark, tmp_path / "new", tmp_path / "out")
    assert set(collect_by_key(output.read("training_set"))) == {1, 2, 3, 4}
    assert (
        output.read_text("labels.txt")
        == "Label 0: 3 customers (75.0%)\nLabel 1: 1 customers (25.0%)\n"
    )


def test_computed_features_override_supplied_features_even_when_null(spark):
    features_df = create_small_df(
        spark, [(1, None), (2, 5)], "customer_id bigint, recency bigint"
    )
    labels_df = create_small_df(
        spark,
        [(1, 9, 1), (3, 9, 0)],
        "customer_id bigint, recency bigint, is_high_risk int",
    )
    assert_same_rows(
        labels.attach_labels(features_df, labels_df).collect(), [(1, None, 1)]
    )


def test_label_agreement_includes_zero_count_combinations(spark):
    labels_df = create_small_df(spark, [(0, 0), (0, 0), (1, 1), (1, 0)], "a int, b int")
    assert_same_rows(
        labels.label_agreement(labels_df, "a", "b").collect(),
        [
            (0, 0, 2, 0.5, 0.75),
            (0, 1, 0, 0.0, 0.75),
            (1, 0, 1, 0.25, 0.75),
            (1, 1, 1, 0.25, 0.75),
        ],
    )
