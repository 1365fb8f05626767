"""Streaming transaction aggregates. Results are independent of arrival order, batching and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark.functions.risk import behaviour_score_columns
from riskspark.functions.values import total
from riskspark.operators.customers import (
    activity_aggregates,
    drop_null_customers,
    with_rfm,
)
from riskspark.operators.labels import BEHAVIOUR_COLUMNS
from riskspark.operators.profile.fraud import daily_fraud
from riskspark.schema import (
    AMOUNT,
    CUSTOMER,
    FRAUD,
    PRODUCT,
    PROVIDER,
    REQUIRED_COLUMNS,
    RFM,
    TIME,
)
from riskspark.sources.outputs import Output
from riskspark.streaming.inputs import read_transaction_stream
from riskspark.streaming.runner import LandingZone, start_upsert_stream


def follow_activity(
    spark: SparkSession, landing: LandingZone, output_path: str
) -> StreamingQuery:
    """Stream each customer's latest timestamp, row count and net amount into ``activity``. Read it with ``current_rfm``."""
    transactions = read_transaction_stream(spark, landing, REQUIRED_COLUMNS)
    activity = transactions.groupBy(CUSTOMER).agg(*activity_aggregates(transactions))
    return start_upsert_stream(activity, [CUSTOMER], landing, output_path, "activity")


def current_rfm(output: Output) -> DataFrame:
    """Return recency, frequency and monetary value as of the stream's latest event time.

    Recency is computed on read, so it stays current for inactive customers without rewriting their rows.
    """
    return with_rfm(output.read("activity")).select(CUSTOMER, *RFM)


def follow_behaviour(
    spark: SparkSession, landing: LandingZone, output_path: str
) -> StreamingQuery:
    """Start a stream that upserts each customer's behaviour score and its components into ``scores``.

    A per-customer set of products could grow without bound, so distinct products are counted by
    deduplicating (customer, product) pairs instead. Each micro-batch accesses state only for the
    customers it contains and does not read any stored table.
    """
    transactions = drop_null_customers(
        read_transaction_stream(spark, landing, BEHAVIOUR_COLUMNS)
    )
    activity = transactions.select(
        CUSTOMER, FRAUD, F.hour(TIME).alias("hour"), F.lit(1).alias("rows")
    )
    distinct_products = transactions.select(CUSTOMER, PRODUCT).dropDuplicates(
        [CUSTOMER, PRODUCT]
    )
    by_customer = activity.unionByName(
        distinct_products, allowMissingColumns=True
    ).groupBy(CUSTOMER)
    score_columns = behaviour_score_columns(
        total(FRAUD) / F.sum("rows"), F.count(PRODUCT), F.avg("hour")
    )
    scores = by_customer.agg(
        *(column.alias(name) for name, column in score_columns.items())
    )
    return start_upsert_stream(scores, [CUSTOMER], landing, output_path, "scores")


def follow_fraud(
    spark: SparkSession, landing: LandingZone, output_path: str
) -> StreamingQuery:
    """Stream volume and fraud metrics by date and provider into ``daily_fraud``. Late rows count towards their event date."""
    daily_metrics = daily_fraud(
        read_transaction_stream(spark, landing, (TIME, PROVIDER, AMOUNT, FRAUD))
    )
    return start_upsert_stream(
        daily_metrics,
        ["transaction_date", PROVIDER],
        landing,
        output_path,
        "daily_fraud",
    )
