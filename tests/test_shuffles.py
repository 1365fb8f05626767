"""Tests for the shuffle volume of model comparisons."""

import pytest

from riskspark.models.logistic import LogisticModel
from riskspark.models.registry import SavedModel
from riskspark.models.scoring import backtest
from riskspark.operators import significance, skew
from riskspark.operators.significance import compare_aucs
from riskspark.sources.tables import create_small_df

NUM_CUSTOMERS = 20_000


def count_shuffled_rows(spark, query):
    """Count shuffle records written by all of a query's jobs, including those that materialise intermediate results."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    query().collect()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    ("recency", "most_per_customer"),
    [("id", 1.05), ("if(id % 3 = 0, 7, id)", 0.7), ("id div 200", 0.05)],
    ids=["distinct", "one hot value", "few values"],
)
def test_backtest_shuffles_distinct_scores_once_and_preaggregates_ties(
    spark, recency, most_per_customer
):
    customers_df = spark.range(NUM_CUSTOMERS).selectExpr(
        f"{recency} AS recency",
        "1 AS frequency",
        "1.0D AS monetary_total",
        "int(id % 7 < 2) AS is_high_risk",
    )
    models = [SavedModel(1, LogisticModel(-1.0, {"recency": 1e-4}))]
    assert (
        0
        < count_shuffled_rows(spark, lambda: backtest(customers_df, models))
        <= most_per_customer * NUM_CUSTOMERS
    )


def compare_logged_runs(spark, probability_expr, customer_expr="id div 3"):
    """Compare the AUCs of runs 0 and 1 in a generated score log that also contains run 2."""
    df = spark.range(3 * NUM_CUSTOMERS).selectExpr(
        "id", "id % 3 AS run_id", f"{customer_expr} AS customer_id"
    )
    df = df.selectExpr(
        "*",
        f"{probability_expr} AS probability",
        "int(customer_id % 7 < 2) AS actual_label",
    )
    return compare_aucs(
        df,
        create_small_df(
            spark, [(0, 1)], "baseline_run_id bigint, challenger_run_id bigint"
        ),
    )


@pytest.mark.parametrize(
    ("customer", "most_per_customer"),
    [("id div 3", 1.05), ("least(id div 3, 100)", 0.05)],
    ids=["even", "hot"],
)
def test_two_runs_are_paired_in_one_shuffle(spark, customer, most_per_customer):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: compare_logged_runs(spark, "customer_id % 10 / 10", customer)
    )
    assert 0 < shuffled_rows <= most_per_customer * NUM_CUSTOMERS


@pytest.mark.parametrize(
    ("probability", "most_per_customer"),
    [("id / 1e5", 3.1), ("if(customer_id % 2 = 0, 0.25, id / 1e5)", 2.1)],
    ids=["distinct", "one hot value"],
)
def test_high_cardinality_scores_are_ranked_in_one_shuffle_per_run(
    spark, monkeypatch, probability, most_per_customer
):
    # Lower the thresholds so that a lookup table with one row per customer is too large to broadcast.
    monkeypatch.setattr(significance, "MAX_LOOKUP_POINTS", NUM_CUSTOMERS // 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 4 * NUM_CUSTOMERS)
    assert (
        0
        < count_shuffled_rows(spark, lambda: compare_logged_runs(spark, probability))
        <= most_per_customer * NUM_CUSTOMERS
    )
