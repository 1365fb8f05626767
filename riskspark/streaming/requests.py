"""Streaming jobs over the scoring service's request log. Each loads the serving model once at startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark.functions.risk import is_high_risk
from riskspark.functions.times import hour_start
from riskspark.models.registry import ModelRegistry
from riskspark.models.scoring import RESPONSE_COLUMNS, predict_risk
from riskspark.operators.requests import is_valid, parse_requests, valid_requests
from riskspark.plans.scoring import parsed_once, get_rejected_requests, build_responses
from riskspark.schema import CUSTOMER, PROBABILITY, RFM
from riskspark.sources.outputs import Edition
from riskspark.streaming.inputs import read_request_stream
from riskspark.streaming.runner import (
    LandingZone,
    start_upsert_stream,
    start_output_stream,
)


def answer_requests(
    spark: SparkSession, landing: LandingZone, registry: ModelRegistry, output_path: str
) -> StreamingQuery:
    """Start a stream that appends a row to ``responses`` per valid request and to ``rejected`` per invalid one."""
    saved_model = registry.load()

    def score_batch(batch_df: DataFrame, edition: Edition) -> None:
        with parsed_once(batch_df) as parsed_df:
            edition.append("responses", build_responses(parsed_df, saved_model))
            edition.append("rejected", get_rejected_requests(parsed_df))

    return start_output_stream(
        read_request_stream(spark, landing), landing, output_path, score_batch, "append"
    )


def follow_decisions(
    spark: SparkSession, landing: LandingZone, registry: ModelRegistry, output_path: str
) -> StreamingQuery:
    """Start a stream that upserts ``decisions`` for the latest valid request per non-null customer ID.

    The latest request is held in streaming state, so an older request arriving late has no effect.
    Each micro-batch scores only the latest request of each customer in that batch.
    """
    saved_model = registry.load()
    latest_requests = (
        valid_requests(read_request_stream(spark, landing), default_customer=None)
        .filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(F.max(F.struct("received_at", "request_id", *RFM)).alias("request"))
    )

    def upsert_decisions(updates_df: DataFrame, edition: Edition) -> None:
        scored_df = predict_risk(updates_df.select(CUSTOMER, "request.*"), saved_model)
        decisions = scored_df.select(
            CUSTOMER, "request_id", "received_at", *RESPONSE_COLUMNS
        )
        edition.upsert("decisions", decisions, [CUSTOMER])

    return start_output_stream(latest_requests, landing, output_path, upsert_decisions)


def follow_health(
    spark: SparkSession, landing: LandingZone, registry: ModelRegistry, output_path: str
) -> StreamingQuery:
    """Start a stream that upserts hourly traffic, rejections and high-risk share into ``health``, including late data."""
    scored_df = registry.load().model.score(
        parse_requests(read_request_stream(spark, landing))
    )
    high_risk_count = F.count_if(is_high_risk(F.col(PROBABILITY)))
    hourly_metrics = scored_df.groupBy(
        hour_start(F.col("received_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(~is_valid()).alias("rejected"),
        high_risk_count.alias("high_risk"),
        F.try_divide(high_risk_count, F.count(PROBABILITY)).alias("high_risk_share"),
        F.avg(PROBABILITY).alias("mean_probability"),
    )
    return start_upsert_stream(
        hourly_metrics, ["hour_start"], landing, output_path, "health"
    )
