"""Test that streaming results match batch results regardless of input order, batching and restarts."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskspark.models.runs import open_registry
from riskspark.queries import features_sql, labels_sql, scoring_sql, streams_sql
from riskspark.sources.outputs import Output
from riskspark.sources.tables import read_table, create_small_df
from riskspark.streaming import ingest, requests, transactions
from riskspark.streaming.runner import LandingZone
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    create_request_log_df,
    write_files,
)


def inject_batch_failure(patch, batch_id, published):
    """Fail a micro-batch after its tables are written, either just before or just after it is published."""
    original_once = Output.once

    def failing_once(output, tag, work):
        if tag != f"batch-{batch_id}":
            return original_once(output, tag, work)
        with output.edition(tag) as version:
            work(version)
            if not published:
                raise InterruptedError
        raise InterruptedError

    patch.setattr(Output, "once", failing_once)


def run_with_restarts(start_query, df, landing_path, monkeypatch):
    """Hash-partition a DataFrame into three files and stream them, restarting after each of two injected failures."""
    for partition_id in range(3):
        partition_df = df.filter(F.pmod(F.hash(*df.columns), F.lit(3)) == partition_id)
        partition_df.coalesce(1).write.mode("append").parquet(str(landing_path))
    landing = LandingZone(str(landing_path), files_per_batch=1)
    for batch_id, published in ((0, False), (1, True)):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            inject_batch_failure(patch, batch_id, published)
            start_query(landing).awaitTermination()
    start_query(landing).awaitTermination()


@pytest.mark.parametrize(
    ("job", "result", "sql"),
    [
        (transactions.follow_activity, transactions.current_rfm, features_sql.RFM),
        (
            transactions.follow_behaviour,
            lambda output: output.read("scores"),
            labels_sql.BEHAVIOUR_SCORES,
        ),
        (
            transactions.follow_fraud,
            lambda output: output.read("daily_fraud"),
            streams_sql.DAILY_FRAUD,
        ),
    ],
    ids=["activity", "behaviour", "fraud"],
)
def test_transaction_streams_recover_from_failures(
    spark, small_data_dir, tmp_path, monkeypatch, job, result, sql
):
    payments_df = read_table(spark, small_data_dir, "payments")
    run_with_restarts(
        lambda landing: job(spark, landing, tmp_path / "out"),
        payments_df,
        tmp_path / "in",
        monkeypatch,
    )
    assert_matches_sql(result(Output(spark, tmp_path / "out")), sql, small_data_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (requests.answer_requests, "responses", scoring_sql.RESPONSES),
        (requests.follow_decisions, "decisions", streams_sql.LATEST_DECISIONS),
        (requests.follow_health, "health", streams_sql.HOURLY_HEALTH),
    ],
    ids=["answers", "decisions", "health"],
)
def test_request_streams_recover_from_failures(
    spark, small_data_dir, tmp_path, monkeypatch, job, table, sql
):
    log_df = read_table(spark, small_data_dir, "score_requests")
    models = open_registry(spark, small_data_dir)
    run_with_restarts(
        lambda landing: job(spark, landing, models, tmp_path / "out"),
        log_df,
        tmp_path / "in",
        monkeypatch,
    )
    assert_matches_sql(Output(spark, tmp_path / "out").read(table), sql, small_data_dir)


def test_running_stream_updates_recency_of_inactive_customers_with_string_ids(
    spark, tmp_path
):
    def write_transaction(customer_id, day):
        record = {
            "customer_id": customer_id,
            "amount": -5,
            "transaction_start_time": f"2024-01-{day}T00:00:00",
        }
        write_files(tmp_path, {customer_id: [json.dumps(record)]})
        (tmp_path / customer_id).rename(tmp_path / "in" / f"{customer_id}.json")

    (tmp_path / "in").mkdir()
    schema = "customer_id string, amount double, transaction_start_time timestamp_ntz"
    landing = LandingZone(
        str(tmp_path / "in"), "json", interval="1 second", schema=schema
    )
    query = transactions.follow_activity(spark, landing, tmp_path / "out")
    try:
        for customer_id, day in (("C1", 10), ("C2", 17)):
            write_transaction(customer_id, day)
            # Wait twice: the first call can return early if a file listing started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    rfm_df = transactions.current_rfm(Output(spark, tmp_path / "out"))
    assert_same_rows(rfm_df.collect(), [("C1", 7, 1, 5.0), ("C2", 0, 1, 5.0)])


def test_late_arriving_request_does_not_overwrite_newer_decision(
    spark, small_data_dir, tmp_path
):
    body = {"recency": 1, "frequency": 1, "monetary_total": 1, "customer_id": ""}
    landing = LandingZone(str(tmp_path / "in"), "json")
    models = open_registry(spark, small_data_dir)
    for log_df in (
        create_request_log_df(
            spark,
            body,
            body,
            {**body, "customer_id": None},
            first_id=1,
            received_at="2024-04-02",
        ),
        create_request_log_df(spark, body, first_id=9, received_at="2024-04-01"),
    ):
        log_df.write.mode("append").json(landing.path)
        requests.follow_decisions(
            spark, landing, models, tmp_path / "out"
        ).awaitTermination()
    decisions = Output(spark, tmp_path / "out").read("decisions").collect()
    assert [(row.customer_id, row.request_id) for row in decisions] == [("", 2)]


def test_stream_ingests_files_exactly_once_and_continues_after_rejected_file(
    spark, tmp_path, monkeypatch
):
    header = "CustomerId,Amount,TransactionStartTime"
    landing = LandingZone(str(tmp_path / "in"), files_per_batch=2)
    # Synthetic files; the second has a deliberately invalid timestamp.
    write_files(
        tmp_path / "in",
        {
            "a.csv": [header, "1,1,2024-01-01"],
            "b.csv": [header, "2,1,2024-01-01", "2,1,soon"],
        },
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_batch_failure(patch, 0, published=True)
        ingest.follow_exports(spark, landing, tmp_path / "out").awaitTermination()
    write_files(
        tmp_path / "in",
        {"c.csv": ["Amount,TransactionStartTime,CustomerId", "1,2024-01-02,3"]},
    )
    ingest.follow_exports(spark, landing, tmp_path / "out").awaitTermination()
    output = Output(spark, tmp_path / "out")
    assert set(collect_by_key(output.read("transactions"))) == {1, 3}
    assert sorted(row.verdict for row in output.read("files").collect()) == [
        "bad_times",
        "ok",
        "ok",
    ]
    assert output.read("refused").count() == 3


def test_forest_is_broadcast_once_across_batches_of_edge_case_requests(
    spark, small_data_dir, tmp_path, monkeypatch
):
    # Synthetic raw request bodies, with IDs and keys that a JSON parser may alter or reject.
    extra_fields = {
        "1.50": '"a": 1',
        "1e3": f'"{"k" * 60_000}": 1',
        "7": f'"n": {"7" * 1200}',
    }
    features = '"recency": 1, "frequency": 1, "monetary_total": 1'
    contents = {
        key: [f'{{"customer_id": {key}, {features}, {field}}}']
        for key, field in extra_fields.items()
    }
    write_files(tmp_path / "in", contents)
    landing = LandingZone(str(tmp_path / "in"), "json", files_per_batch=1)
    models = open_registry(spark, small_data_dir)
    calls = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: calls.append(value) or broadcast(value),
    )
    requests.answer_requests(
        spark, landing, models, tmp_path / "out"
    ).awaitTermination()
    output = Output(spark, tmp_path / "out")
    assert output.is_done("batch-2") and len(calls) == 1
    assert set(collect_by_key(output.read("responses"))) == set(extra_fields)


def test_stream_accepts_csv_header_names_and_fails_on_missing_required_column(
    spark, tmp_path
):
    landing = LandingZone(str(tmp_path / "in"))
    timestamp = datetime(2024, 1, 1)

    def append_row(row, schema):
        create_small_df(spark, [row], schema).write.mode("append").parquet(landing.path)

    append_row(
        (1, 5.0, timestamp),
        "CustomerId bigint, Amount double, TransactionStartTime timestamp_ntz",
    )
    append_row(
        (1, None, None),
        "customer_id bigint, amount double, transaction_start_time timestamp_ntz",
    )
    transactions.follow_activity(spark, landing, tmp_path / "out").awaitTermination()
    append_row(
        (1, timestamp), "customer_id bigint, transaction_start_time timestamp_ntz"
    )
    with pytest.raises(
        StreamingQueryException, match="parquet lacks the required column amount"
    ):
        transactions.follow_activity(
            spark, landing, tmp_path / "out"
        ).awaitTermination()
    assert transactions.current_rfm(Output(spark, tmp_path / "out")).collect() == [
        (1, 0, 2, 5.0)
    ]

    invalid_landing = LandingZone(
        str(write_files(tmp_path / "json", {"a.json": ['{"CustomerId": 1}']})), "json"
    )
    with pytest.raises(StreamingQueryException, match="without any known column"):
        transactions.follow_fraud(
            spark, invalid_landing, tmp_path / "fraud"
        ).awaitTermination()
