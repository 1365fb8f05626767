"""Transaction-level and customer-level feature queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import customers
from riskspark.operators.profile.correlation import pairwise_correlations
from riskspark.operators.skew import find_hot_keys
from riskspark.plans import features
from riskspark.schema import CUSTOMER, TIME
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table, table_path

DEFAULT_SNAPSHOT = datetime(2024, 3, 1)
DOMINANT_SHARE = 0.005


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date and time features from each transaction's timestamp."""
    return customers.add_time_features(
        read_table(spark, data_dir, "payments").select("transaction_id", TIME)
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's amount statistics, transaction counts and recency."""
    return customers.customer_features(read_table(spark, data_dir, "payments"))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) as of the latest transaction timestamp."""
    return customers.compute_rfm(read_table(spark, data_dir, "payments"))


def rfm_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute RFM relative to ``snapshot``. Later transactions are still included and make recency negative."""
    return customers.compute_rfm(read_table(spark, data_dir, "payments"), snapshot)


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's fraud count and rate."""
    return customers.compute_fraud_stats(read_table(spark, data_dir, "payments"))


def behaviour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's distinct product and channel counts and average transaction hour."""
    return customers.compute_behaviour_patterns(read_table(spark, data_dir, "payments"))


def customer_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between customer features to identify redundant ones."""
    correlations = pairwise_correlations(
        customer_features(spark, data_dir), customers.CUSTOMER_FEATURES
    )
    return correlations.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def dominant_customers(
    spark: SparkSession, data_dir: str, share: float = DOMINANT_SHARE
) -> DataFrame:
    """Find hot customer keys whose share of rows is large enough to distort scaling and clustering."""
    hot_keys = find_hot_keys(read_table(spark, data_dir, "payments"), CUSTOMER, share)
    return hot_keys.withColumnRenamed("row_count", "row_estimate")


def customer_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features incrementally by merging transactions in monthly batches."""
    output = features.merge_monthly_deliveries(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "deliveries")
    )
    return features.read_current_features(output)


def rfm_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time RFM snapshots for each month end."""
    return features.backfill_rfm(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "backfill")
    ).read("rfm")
