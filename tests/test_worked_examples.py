"""Test queries on a small synthetic dataset against hand-calculated values.

The random forest (run 2) is a single decision stump that predicts 0.25 for recency <= 30 and 0.75 otherwise. The
logistic model (run 1) always predicts 0.5. The behaviour scores are 6.25, 1 and 1.5, so the threshold is 3.4 and
only customer 1 is high-risk.
"""

import json
from datetime import date, datetime

import pytest

from riskspark.queries import encoding, evaluation, labels, profiles, scoring, streams
from riskspark.sources.tables import create_small_df
from tests.support import (
    LABELLED_SCHEMA,
    assert_same_rows,
    registry,
    create_request_log_df,
    create_transactions_df,
)


def make_payment(customer_id, amount, timestamp, product_id, provider_id, fraud=0):
    extra_fields = {
        "product_id": product_id,
        "provider_id": provider_id,
        "channel_id": "web",
        "fraud_result": fraud,
    }
    return customer_id, amount, timestamp, extra_fields


def make_request_body(customer_id, recency):
    return json.dumps(
        {
            "customer_id": customer_id,
            "recency": recency,
            "frequency": 1,
            "monetary_total": 1,
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    models = registry(
        spark,
        (1, "logistic_regression", 1, 0.0),
        (2, "random_forest", 1, None),
        forests=[2],
    )
    earlier_df = create_request_log_df(
        spark,
        make_request_body("1", 40),
        make_request_body("2", 10),
        "{",
        received_at="2024-04-01 10:59",
    )
    later_df = create_request_log_df(
        spark,
        make_request_body("3", 10),
        make_request_body("03", 10),
        first_id=3,
        received_at="2024-04-01 11:00",
    )
    probs_by_run = {1: [0.1, 0.6, 0.4, 0.9], 2: [0.1, 0.2, 0.8, 0.9]}
    scores = [
        (run_id, customer_id, p, customer_id // 2)
        for run_id, probs in probs_by_run.items()
        for customer_id, p in enumerate(probs)
    ]
    scores += [
        scores[0],
        (1, 8, 0.1, 1),
        (1, 8, 0.2, 1),
        (2, 8, 0.1, 1),
        (1, 9, 0.5, 0),
        (2, 9, 0.5, 1),
    ]
    lines = [
        "CustomerId,Amount,TransactionStartTime",
        "7,5,01/02/2024",
        "007,-6,2024/03/01 10:00",
        "C1,1,NA",
    ]
    labelled_rows = [(1, 10, 1, 1.0, 0), (2, 50, 1, 1.0, 0), (4, 50, 1, 1.0, 1)]
    tables = {
        "payments": create_transactions_df(
            spark,
            make_payment(1, 100.0, "2024-01-05 03:00", "a", "p"),
            make_payment(2, -20.0, "2024-01-05 12:00", "a", "p", fraud=None),
            make_payment(3, 30.0, "2024-01-20 18:00", "a", "q"),
            make_payment(3, 40.0, "2024-02-10 18:00", "a", "p"),
            make_payment(1, 900.0, "2024-02-10 03:00", "b", "p", fraud=1),
        ),
        "labelled_customers": create_small_df(spark, labelled_rows, LABELLED_SCHEMA),
        "score_requests": earlier_df.union(later_df),
        "holdout_scores": create_small_df(
            spark,
            scores,
            "run_id bigint, customer_id bigint, probability double, actual_label int",
        ),
        "export_lines": create_small_df(
            spark,
            [("a", *line) for line in enumerate(lines, 1)],
            "file_name string, line_no bigint, line_text string",
        ),
        "model_runs": models.runs.selectExpr("*", "1L AS session_id"),
        "forest_trees": models.trees,
    }
    path = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return path


EXPECTED = {
    labels.label_migration: [
        ("low", "high", 1, 0.5),
        ("low", "low", 1, 0.5),
        ("absent", "low", 1, 1.0),
        ("high", "absent", 1, 1.0),
    ],
    labels.high_risk_exposure: [
        ("p", "web", 4, 1040.0, 2, 1000.0, 1),
        ("q", "web", 1, 30.0, 0, 0.0, 0),
    ],
    # Each customer forms its own cluster, so the risk score is recency / 36 - frequency / 2 - monetary total / 1000.
    labels.cluster_risk_scores: [
        (0, 1, 36.0, 1.0, 20.0, 0.48, True),
        (1, 1, 0.0, 2.0, 70.0, -1.07, False),
        (2, 1, 0.0, 2.0, 1000.0, -2.0, False),
    ],
    # January's scores are 1.75, 1 and 1.5, so its threshold is 1.6.
    labels.proxy_label_outcomes: [
        (date(2024, 2, 1), 1, 1.6, 1, 1, 1, 900.0, 900.0),
        (date(2024, 2, 1), 0, 1.6, 2, 1, 0, 40.0, 0.0),
    ],
    profiles.profile_concentration: [
        ("provider_id", "p", 4, 0.8, 1, 0.8),
        ("provider_id", "q", 1, 0.2, 2, 1.0),
        ("channel_id", "web", 5, 1.0, 1, 1.0),
    ],
    # The quartiles are 30 and 100, so the IQR outlier bounds are -75 and 205.
    encoding.cap_amounts: [
        ("T0", 1, 100.0, False),
        ("T1", 2, -20.0, False),
        ("T2", 3, 30.0, False),
        ("T3", 3, 40.0, False),
        ("T4", 1, 205.0, True),
    ],
    # The forest's DeLong placement value is 0.5 higher for one customer in each class, so both variances are 0.125.
    evaluation.model_gap_significance: [
        (1, 2, 1, 4, 0.75, 1.0, 0.25, 0.125**0.5, False)
    ],
    scoring.backtest_saved_models: [
        (1, "logistic_regression", 3, 0.5, 2 / 3, 0.5),
        (2, "random_forest", 3, 1.75 / 3, 2 / 3, 0.75),
    ],
    scoring.model_disagreement: [(1, 1, 1, 0.25, 0.25), (0, 1, 3, 0.75, 0.25)],
    scoring.score_export_files: [
        ("7", 59, 1, 5.0, 1, 0.75, "2"),
        ("007", 0, 1, 6.0, 0, 0.25, "2"),
    ],
    scoring.verify_request_file: [
        (make_request_body("1", 40), "1", None, 0.75, 1, 0.25, 0, "overstated"),
        (make_request_body("2", 10), "2", None, 0.25, 0, 0.75, 1, "understated"),
        ("{", None, "malformed", None, None, None, None, "rejected"),
        (make_request_body("3", 10), "3", None, 0.25, 0, 0.25, 0, "confirmed"),
        (make_request_body("03", 10), "03", None, 0.25, 0, None, None, "unknown"),
    ],
    scoring.replay_decisions: [
        ("T0", 1, datetime(2024, 1, 5, 3), None, 0, 0.0, None, None),
        ("T1", 2, datetime(2024, 1, 5, 12), None, 0, 0.0, None, None),
        ("T2", 3, datetime(2024, 1, 20, 18), None, 0, 0.0, None, None),
        ("T3", 3, datetime(2024, 2, 10, 18), 21, 1, 30.0, 0, 0.25),
        ("T4", 1, datetime(2024, 2, 10, 3), 36, 1, 100.0, 1, 0.75),
    ],
    streams.behaviour_score_stream: [
        (1, 5.0, 0.5, 0.75, 6.25),
        (2, 0.0, 1.0, 0.0, 1.0),
        (3, 0.0, 1.0, 0.5, 1.5),
    ],
    streams.fraud_daily_stream: [
        (date(2024, 1, 5), "p", 2, 80.0, 0, 0.0),
        (date(2024, 1, 20), "q", 1, 30.0, 0, 0.0),
        (date(2024, 2, 10), "p", 2, 940.0, 1, 50.0),
    ],
    streams.request_health_stream: [
        (datetime(2024, 4, 1, 10), 3, 1, 1, 0.5, 0.5),
        (datetime(2024, 4, 1, 11), 2, 0, 0, 0.0, 0.25),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_values(spark, folder, query):
    assert_same_rows(query(spark, folder).collect(), EXPECTED[query])
