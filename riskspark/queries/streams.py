"""Queries that run each streaming job on a table in the data directory until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskspark.models.runs import open_registry
from riskspark.operators.exports import STANDARD_PARSE_OPTIONS, summarise_files
from riskspark.sources.outputs import Output
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import table_path
from riskspark.streaming import ingest, requests, transactions
from riskspark.streaming.runner import LandingZone


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive and return the control totals for each loaded file.

    A CSV file's lines may be in any part file of the line table, so all part files are read in one micro-batch.
    """
    landing_zone = LandingZone(
        table_path(data_dir, "export_lines"), files_per_batch=None
    )
    output_path = new_scratch_path(spark, "stream")
    ingest.follow_exports(
        spark, landing_zone, output_path, STANDARD_PARSE_OPTIONS
    ).awaitTermination()
    return summarise_files(Output(spark, output_path).read("transactions"))


def rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update recency, frequency and monetary value as transactions arrive."""
    return transactions.current_rfm(
        _run_payments_stream(spark, data_dir, transactions.follow_activity)
    )


def behaviour_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the behaviour score and its components as transactions arrive."""
    return _run_payments_stream(spark, data_dir, transactions.follow_behaviour).read(
        "scores"
    )


def fraud_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud by day and provider, updating the totals for late-arriving transactions."""
    return _run_payments_stream(spark, data_dir, transactions.follow_fraud).read(
        "daily_fraud"
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive, returning one response per valid request."""
    return _run_requests_stream(spark, data_dir, requests.answer_requests).read(
        "responses"
    )


def latest_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision for each customer's most recent request."""
    return _run_requests_stream(spark, data_dir, requests.follow_decisions).read(
        "decisions"
    )


def request_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring service's hourly request count, rejection count and high-risk rate."""
    return _run_requests_stream(spark, data_dir, requests.follow_health).read("health")


def _run_payments_stream(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Output:
    landing_zone = LandingZone(table_path(data_dir, "payments"))
    output_path = new_scratch_path(spark, "stream")
    start_query(spark, landing_zone, output_path).awaitTermination()
    return Output(spark, output_path)


def _run_requests_stream(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Output:
    landing_zone = LandingZone(table_path(data_dir, "score_requests"))
    output_path = new_scratch_path(spark, "stream")
    start_query(
        spark, landing_zone, open_registry(spark, data_dir), output_path
    ).awaitTermination()
    return Output(spark, output_path)
