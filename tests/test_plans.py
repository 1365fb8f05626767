"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from riskspark.models.runs import open_registry
from riskspark.models.scoring import RESPONSE_COLUMNS, predict_risk
from riskspark.operators.history import rfm_history
from riskspark.operators.requests import valid_requests
from riskspark.plans.features import build_feature_matrix
from riskspark.plans.profiling import write_profile
from riskspark.queries import encoding, evaluation, features, ingest, labels, profiles
from riskspark.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_operators(plan, name):
    """Return the description of each operator with the given name in a formatted plan."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "query",
    [
        *(
            features.rfm,
            features.customer_features,
            features.behaviour_patterns,
            ingest.validate_export_files,
        ),
        *(
            labels.high_risk_exposure,
            labels.segment_risk_scores,
            profiles.profile_box,
            profiles.profile_correlation,
        ),
        *(encoding.one_hot, evaluation.roc_auc, evaluation.threshold_sweep),
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_keyless_joins(
    spark, small_data_dir, plan_of, query
):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(query(spark, small_data_dir)),
    )


def test_customer_features_prune_columns_and_shuffle_only_partial_aggregates(
    spark, small_data_dir, plan_of
):
    plan = plan_of(features.rfm_snapshot(spark, small_data_dir))
    assert (
        "ReadSchema: struct<customer_id:bigint,amount:double,transaction_start_time:timestamp_ntz>"
        in plan
    )
    assert len(find_plan_operators(plan, "Exchange")) == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "query", [profiles.outlier_rows, encoding.one_hot, encoding.impute_median]
)
def test_fitted_transforms_use_literals_without_a_shuffle(
    spark, small_data_dir, plan_of, query
):
    assert not re.search("Exchange|from_json", plan_of(query(spark, small_data_dir)))


@pytest.mark.parametrize(
    "query",
    [labels.behaviour_label, labels.rfm_clusters, profiles.profile_concentration],
)
def test_result_is_recoverable_after_cache_and_shuffle_data_loss(
    spark, small_data_dir, query
):
    result_df = query(spark, small_data_dir)
    expected = result_df.collect()
    context = spark.sparkContext._jsc
    for cached_rdd in list(context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())
    assert_same_rows(result_df.collect(), expected)


def test_history_scans_transactions_once_for_all_snapshots(
    spark, small_data_dir, plan_of
):
    assert (
        len(
            find_plan_operators(
                plan_of(rfm_history(read_table(spark, small_data_dir, "payments"))),
                "Scan parquet",
            )
        )
        == 1
    )


def test_multiple_forests_share_one_arrow_eval_operator(spark, small_data_dir, plan_of):
    scored_df = read_table(spark, small_data_dir, "labelled_customers")
    for saved_model in open_registry(spark, small_data_dir).load_all():
        scored_df = saved_model.model.score(scored_df, f"run_{saved_model.run_id}")
    assert len(find_plan_operators(plan_of(scored_df), "ArrowEvalPython")) == 1


def test_requests_are_parsed_once_and_scored_once_without_a_shuffle(
    spark, small_data_dir, plan_of
):
    requests_df = valid_requests(read_table(spark, small_data_dir, "score_requests"))
    plan = plan_of(
        predict_risk(requests_df, open_registry(spark, small_data_dir).load()).select(
            *RESPONSE_COLUMNS
        )
    )
    assert (
        plan.count("from_json("),
        plan.count("walk_trees("),
        plan.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    ("job", "most_scans"), [(build_feature_matrix, 3), (write_profile, 6)]
)
def test_transaction_scan_count_is_bounded(
    spark, data_dir, tmp_path, monkeypatch, job, most_scans
):
    payments_df = read_table(spark, data_dir, "payments")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = payments_df.mapInArrow(count_rows, payments_df.schema)
    monkeypatch.setattr(
        f"{job.__module__}.read_transactions", lambda *_: instrumented_df
    )
    job(spark, "payments", tmp_path)
    assert 0 < rows_read.value <= most_scans * payments_df.count()
