"""Tests for request parsing, model selection and scoring jobs. All requests, including invalid ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskspark.functions.risk import decision_columns
from riskspark.models.logistic import LogisticModel
from riskspark.models.registry import NoModelError, SavedModel
from riskspark.models.scoring import EFFECT_COLUMNS, backtest
from riskspark.operators.requests import parse_requests
from riskspark.plans import scoring
from riskspark.schema import RFM
from riskspark.sources.tables import create_small_df
from tests.support import (
    LABELLED_SCHEMA,
    assert_same_rows,
    collect_by_key,
    labelled_customers,
    registry,
    create_request_log_df,
    create_transactions_df,
    write_files,
)

SAMPLE_REQUEST = {"recency": 30, "frequency": 5, "monetary_total": 10000.0}
FEATURES = '"frequency": 5, "monetary_total": 1'


def collect_parse_errors(spark, bodies):
    return {
        row.body: row.error
        for row in parse_requests(create_request_log_df(spark, *bodies)).collect()
    }


def test_each_request_reports_first_validation_error(spark):
    valid = json.dumps(SAMPLE_REQUEST)
    bodies_by_error = {
        None: [
            valid,
            f" \n{valid}\t",
            f'{{"recency": "many", "recency": 2, {FEATURES}, "old": {{"recency": null}}}}',
        ],
        "malformed": [
            *(
                None,
                "",
                "null",
                "7",
                '"text"',
                f"[{valid}]",
                valid[:-1],
                valid.replace('"', "'"),
            ),
            *(
                f"{valid} x",
                f"{valid}]",
                f"{valid},{valid}",
                f"{valid}{valid}",
                f'{{"recency": NaN, {FEATURES}}}',
            ),
        ],
        "missing_field": [
            *("{}", '{"recency": "many"}', f'{{"Recency": 1, {FEATURES}}}'),
            *(
                f'{{"recency": 1, "recency": null, {FEATURES}}}',
                f'{{"old": {{"recency": 1}}, {FEATURES}}}',
            ),
        ],
        "bad_number": [
            f'{{"recency": {value}, {FEATURES}}}'
            for value in (
                "true",
                '""',
                '"1,5"',
                '"NaN"',
                '"-inf"',
                "1e999",
                '"1d"',
                "[1]",
                '{"days": 1}',
                '"null"',
            )
        ],
    }
    expected = {
        body: error for error, bodies in bodies_by_error.items() for body in bodies
    }
    assert collect_parse_errors(spark, expected) == expected


def test_malformed_detection_matches_strict_json_parser(spark):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    rng, bodies = random.Random(0), set()
    for _ in range(3000):
        chars = list(
            json.dumps(
                {
                    **SAMPLE_REQUEST,
                    "customer_id": "a",
                    "more": [1.5e3, {"x": None}, "\n"],
                }
            )
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"{}[]\",:'\\ \t0-+.e/#"]
            )
        # Include a padded copy, since long bodies rejected by Spark's parser are parsed a second time.
        bodies |= {"".join(chars), "".join(chars) + " " * 1000}
    errors = collect_parse_errors(spark, bodies)
    assert {
        body for body in bodies if (errors[body] != "malformed") != is_json_object(body)
    } == set()


def test_parses_features_and_customer_ids_from_valid_requests(spark):
    bodies = [
        {
            "recency": " 1.5e1 ",
            "frequency": "-2",
            "monetary_total": 0.1,
            "customer_id": " walk-in 客 ",
        },
        {**SAMPLE_REQUEST, "customer_id": ""},
        {**SAMPLE_REQUEST, "customer_id": None},
        {**SAMPLE_REQUEST, "customer_id": 7000000001},
        {"recency": 1, "customer_id": "rejected"},
    ]
    assert_same_rows(
        parse_requests(create_request_log_df(spark, *bodies))
        .select("customer_id", *RFM)
        .collect(),
        [
            (" walk-in 客 ", 15.0, -2.0, 0.1),
            *(
                (customer_id, 30.0, 5.0, 10000.0)
                for customer_id in ("", "CUSTOMER_001", "7000000001")
            ),
            (None, None, None, None),
        ],
    )


def test_customer_ids_are_preserved_verbatim(spark):
    ids = ["1.50", "1e3", "-0", "0", "1E999", "true", '[1.0, {"a" : 2}]', "9" * 1200]
    bodies = (
        f'{{"customer_id": 1, "recency": 1, {FEATURES}, "customer_id": {raw_id}}}'
        for raw_id in ids
    )
    requests_df = create_request_log_df(spark, *bodies)
    assert [
        row.customer_id
        for row in parse_requests(requests_df).orderBy("request_id").collect()
    ] == ids


def test_unknown_fields_are_ignored_regardless_of_size_or_depth(spark):
    extra_fields = [
        f'"{"k" * 60_000}": 1',
        f'"n": {"7" * 1200}',
        f'"deep": {"[" * 50_000}{"]" * 50_000}',
    ]
    valid = [f'{{{field}, "recency": "2", {FEATURES}}}' for field in extra_fields]
    invalid = [*(body[:-1] for body in valid), *(f"{body}]" for body in valid)]
    invalid += [f"[{valid[0]}]", valid[2].replace("[]", "[,]")]
    assert collect_parse_errors(spark, valid + invalid) == dict.fromkeys(
        valid
    ) | dict.fromkeys(invalid, "malformed")


def test_decision_threshold_is_applied_before_rounding_half_to_even(spark):
    df = create_small_df(
        spark, [(0.5,), (0.49996,), (0.03125,), (0.09375,)], "p double"
    )
    assert_same_rows(
        df.select(*decision_columns(F.col("p")).values()).collect(),
        [(1, "high", 0.5), (0, "low", 0.5), (0, "low", 0.0312), (0, "low", 0.0938)],
    )


def test_registry_loads_latest_complete_forest_or_falls_back_to_logistic(spark):
    runs = [
        *(
            (1, "random_forest", 1, None),
            (2, "random_forest", 2, None),
            (3, "random_forest", 2, None),
        ),
        *(
            (4, "random_forest", None, None),
            (5, "random_forest", 9, None),
            (6, "Random_Forest", 9, None),
        ),
        *((7, "logistic_regression", 5, 0.0), (8, "logistic_regression", 6, None)),
        *((9, "logistic_regression", 7, float("nan")), (10, None, 9, 0.0)),
    ]
    full_registry = registry(spark, *runs, forests=[1, 2, 3, 4, 6])
    assert full_registry.load().version == "2"
    assert [saved_model.run_id for saved_model in full_registry.load_all()] == [
        1,
        2,
        3,
        7,
    ]
    assert registry(spark, *runs).load().version == "7"
    with pytest.raises(NoModelError, match="random_forest"):
        registry(spark, *runs).load("random_forest")


def test_scoring_fails_without_a_model(spark, tmp_path):
    with pytest.raises(NoModelError):
        scoring.score_requests(spark, tmp_path, registry(spark), tmp_path / "out")
    assert backtest(labelled_customers(spark, 10), registry(spark).load_all()).isEmpty()


def test_backtest_counts_duplicate_customers_and_skips_incomplete_rows(spark):
    complete = [
        (1, 0, 1, 5.0, 0),
        (2, 1, 1, 5.0, 1),
        (2, 1, 1, 5.0, 1),
        (None, 2, 1, 5.0, 0),
        (3, 3, 1, 5.0, 1),
    ]
    incomplete = [
        (4, None, 1, 5.0, 1),
        (5, 4, 1, float("nan"), 0),
        (6, 5, 1, 5.0, None),
    ]
    customers_df = create_small_df(spark, complete + incomplete, LABELLED_SCHEMA)
    models = [
        SavedModel(1, LogisticModel(-0.5, {"recency": 1.0})),
        SavedModel(2, LogisticModel(0.0, {"recency": 0.0})),
    ]

    def collect_metrics(df):
        return (
            backtest(df, models)
            .select("run_id", "customers", "accuracy", "roc_auc")
            .collect()
        )

    assert_same_rows(
        collect_metrics(customers_df), [(1, 5, 0.8, 2 / 3), (2, 5, 0.4, 0.5)]
    )
    assert_same_rows(
        collect_metrics(customers_df.limit(0)), [(1, 0, None, None), (2, 0, None, None)]
    )


def test_scores_jsonl_log_and_stores_rejected_requests(spark, tmp_path):
    create_request_log_df(
        spark, SAMPLE_REQUEST, {**SAMPLE_REQUEST, "recency": 30.5}, "{"
    ).write.json(str(tmp_path / "log"))
    models = registry(spark, (4, "random_forest", 1, None), forests=[4])
    output = scoring.score_requests(spark, tmp_path / "log", models, tmp_path / "out")
    expected = [(0, "CUSTOMER_001", 0, 0.25, "4"), (1, "CUSTOMER_001", 1, 0.75, "4")]
    assert_same_rows(output.read("responses").collect(), expected)
    rejected = [(2, datetime(2024, 4, 1, 10), "{", "malformed")]
    assert_same_rows(output.read("rejected").collect(), rejected)
    validation_output = scoring.check_requests(
        spark, tmp_path / "log", tmp_path / "checked"
    )
    assert_same_rows(validation_output.read("rejected").collect(), rejected)


def test_scores_unwrapped_requests_and_preserves_raw_text_of_invalid_lines(
    spark, tmp_path
):
    truncated = json.dumps({"request_id": 5, "body": json.dumps(SAMPLE_REQUEST)})[:-9]
    lines = [
        json.dumps({**SAMPLE_REQUEST, "customer_id": "C1"}),
        json.dumps({**SAMPLE_REQUEST, "request_id": 3}),
        "",
        truncated,
        "{}",
    ]
    models = registry(spark, (4, "random_forest", 1, None), forests=[4])
    output = scoring.score_requests(
        spark,
        write_files(tmp_path / "in", {"a.jsonl": lines}),
        models,
        tmp_path / "out",
    )
    expected = [(None, "C1", 0, 0.25, "4"), (3, "CUSTOMER_001", 0, 0.25, "4")]
    assert_same_rows(output.read("responses").collect(), expected)
    assert dict(output.read("rejected").select("body", "error").collect()) == {
        truncated: "malformed",
        "{}": "missing_field",
    }


def test_rescoring_upserts_customer_scores(spark, tmp_path):
    transactions_df = create_transactions_df(
        spark, (1, 1.0, "2024-01-01"), (2, 1.0, "2024-01-01"), (3, 1.0, None)
    )
    transactions_df.write.parquet(str(tmp_path / "a"))
    create_transactions_df(spark, (2, 1.0, "2024-01-01")).write.parquet(
        str(tmp_path / "b")
    )
    old_models, new_models = (
        registry(spark, (run_id, "logistic_regression", 1, 0.0)) for run_id in (1, 2)
    )
    first_output = scoring.score_customers(
        spark, tmp_path / "a", old_models, tmp_path / "out"
    )
    assert set(collect_by_key(first_output.read("unscored"))) == {3}
    scores = collect_by_key(
        scoring.score_customers(
            spark, tmp_path / "b", new_models, tmp_path / "out"
        ).read("scores")
    )
    assert {
        key: (row.model_version, row.is_high_risk) for key, row in scores.items()
    } == {1: ("1", 1), 2: ("2", 1)}


def test_logistic_model_reports_top_reason_and_handles_extreme_inputs(spark):
    model = LogisticModel(1.0, dict(zip(RFM, (1.0, 1.0, -1.0))))
    schema = "recency double, frequency double, monetary_total double"
    training_df = create_small_df(
        spark, [(0.0, 0.0, float("nan")), (2.0, 2.0, 1.0)], schema
    )
    requests_df = create_small_df(
        spark,
        [(3.0, 3.0, 1.0), (0.0, 1.0, 5.0), (2.0, 1.0, -1e300), (-1e300, 1.0, 1.0)],
        schema,
    )
    explained = model.score(
        model.explain(requests_df, training_df, EFFECT_COLUMNS)
    ).collect()
    assert [row.top_reason for row in explained] == [
        "recency",
        None,
        "monetary_total",
        None,
    ]
    assert [row.probability for row in explained[2:]] == [1.0, 0.0]
