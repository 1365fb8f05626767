"""Per-customer features computed from a transaction log.

Every feature is a plain aggregate, so Spark partially aggregates before the shuffle and a skewed key, such as
a reseller with a third of the log, adds no extra cost. Rows are not deduplicated. Rows with a null customer
id are excluded from the output, but still count towards the log's latest timestamp.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.times import calendar_features, elapsed_days
from riskspark.functions.values import nan_to_null, total
from riskspark.operators.validation import require_columns, require_non_empty
from riskspark.schema import (
    AMOUNT,
    CATEGORY,
    CHANNEL,
    CUSTOMER,
    FRAUD,
    PRODUCT,
    REQUIRED_COLUMNS,
    RFM,
    TIME,
)

CUSTOMER_FEATURES = (
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "frequency",
    "recency",
)

Snapshot = Column | date | str | None


def add_time_features(transactions: DataFrame) -> DataFrame:
    """Add each transaction's hour, day, month, year, day of the week and weekend flag."""
    require_columns(transactions, [TIME])
    return transactions.withColumns(calendar_features(F.col(TIME)))


def compute_rfm(transactions: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Compute each customer's ``recency``, ``frequency`` and ``monetary_total``.

    Recency is the number of whole days from the last transaction to the snapshot, which defaults to the
    log's latest timestamp. The snapshot does not filter rows, so a later transaction gives a negative
    recency. The monetary total is the absolute value of the net sum of credits and debits.
    """
    require_columns(transactions, REQUIRED_COLUMNS)
    totals = transactions.groupBy(CUSTOMER).agg(*activity_aggregates(transactions))
    return with_rfm(totals, _snapshot_time(transactions, TIME, snapshot)).select(
        CUSTOMER, *RFM
    )


def customer_features(transactions: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Compute each customer's frequency, recency and amount statistics (net sum, mean, standard deviation, count)."""
    require_columns(transactions, REQUIRED_COLUMNS)
    require_non_empty(transactions, "transactions")
    return features_from_totals(
        customer_totals(transactions), _snapshot_time(transactions, TIME, snapshot)
    )


def compute_fraud_stats(transactions: DataFrame) -> DataFrame:
    """Compute each customer's fraud count and rate. Rows with a null flag count as not fraudulent."""
    require_columns(transactions, [CUSTOMER, FRAUD])
    return (
        drop_null_customers(transactions)
        .groupBy(CUSTOMER)
        .agg(
            total(FRAUD).alias("fraud_count"), F.count("*").alias("total_transactions")
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("total_transactions"))
    )


def compute_behaviour_patterns(transactions: DataFrame) -> DataFrame:
    """Compute each customer's distinct product and channel counts and mean transaction hour.

    The mean does not wrap at midnight: 23:00 and 01:00 average to 12.
    """
    require_columns(transactions, [CUSTOMER, PRODUCT, CHANNEL, TIME])
    return (
        drop_null_customers(transactions)
        .groupBy(CUSTOMER)
        .agg(
            F.count_distinct(PRODUCT).alias("unique_products"),
            F.count_distinct(CHANNEL).alias("unique_channels"),
            F.avg(F.hour(TIME)).alias("avg_transaction_hour"),
        )
    )


def most_frequent_category(
    transactions: DataFrame, column: str = CATEGORY
) -> DataFrame:
    """Return the mode of a column for each customer. Ties resolve to the first value in code point order."""
    require_columns(transactions, [CUSTOMER, column])
    counts = (
        transactions.dropna(subset=[CUSTOMER, column]).groupBy(CUSTOMER, column).count()
    )
    return counts.groupBy(CUSTOMER).agg(
        F.min(F.struct(-F.col("count"), column))[column].alias(column)
    )


def drop_null_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer id."""
    return df.filter(F.col(CUSTOMER).isNotNull())


def activity_aggregates(transactions: DataFrame) -> list[Column]:
    """Return the aggregate expressions required by ``with_rfm``."""
    return [
        F.max(TIME).alias("last_time"),
        F.count("*").alias("frequency"),
        total(nan_to_null(transactions, AMOUNT)).cast("double").alias("total_amount"),
    ]


def with_rfm(totals: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Add ``recency`` and ``monetary_total`` to activity aggregates, dropping null customer ids.

    The snapshot defaults to the latest timestamp in ``totals``, which requires a second scan.
    """
    recency = elapsed_days(
        F.col("last_time"), _snapshot_time(totals, "last_time", snapshot)
    )
    return drop_null_customers(totals).withColumns(
        {"recency": recency, "monetary_total": F.abs("total_amount")}
    )


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate the per-customer state needed to compute and incrementally update the features.

    Transactions with a null customer id are grouped into one row with a null key.
    """
    amount = nan_to_null(transactions, AMOUNT).cast("double")
    return transactions.groupBy(CUSTOMER).agg(
        *activity_aggregates(transactions),
        F.count(amount).alias("transaction_count"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias(
            "squared_deviations"
        ),
        F.min(amount).alias("least_amount"),
        F.max(amount).alias("greatest_amount"),
    )


def merge_totals(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the totals of the customers in ``updates``, merged with their existing totals.

    Squared deviations are combined as in Chan, Golub and LeVeque (1979), which is numerically stable
    for large amounts with low variance.
    """
    joined = updates.alias("new").join(
        existing.alias("old"), F.expr(f"new.{CUSTOMER} <=> old.{CUSTOMER}"), "left"
    )
    return joined.selectExpr(
        f"new.{CUSTOMER}",
        "greatest(new.last_time, old.last_time) AS last_time",
        "new.frequency + coalesce(old.frequency, 0) AS frequency",
        "new.total_amount + coalesce(old.total_amount, 0) AS total_amount",
        "new.transaction_count + coalesce(old.transaction_count, 0) AS transaction_count",
        """new.squared_deviations + coalesce(old.squared_deviations, 0) + coalesce(try_divide(
               pow(try_divide(new.total_amount, new.transaction_count)
                   - try_divide(old.total_amount, old.transaction_count), 2)
               * new.transaction_count * old.transaction_count,
               new.transaction_count + old.transaction_count
           ), 0) AS squared_deviations""",
        "least(new.least_amount, old.least_amount) AS least_amount",
        "greatest(new.greatest_amount, old.greatest_amount) AS greatest_amount",
    )


def features_from_totals(totals: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Derive the feature table from customer totals."""
    count = F.col("transaction_count")
    has_variance = F.col("least_amount") < F.col("greatest_amount")
    amount_stats = {
        "avg_amount": F.try_divide("total_amount", count),
        "std_amount": F.when(
            has_variance, F.sqrt(F.col("squared_deviations") / (count - 1))
        ).otherwise(0.0),
    }
    return (
        with_rfm(totals, snapshot)
        .withColumns(amount_stats)
        .select(CUSTOMER, *CUSTOMER_FEATURES)
    )


def _snapshot_time(df: DataFrame, time_column: str, snapshot: Snapshot) -> Column:
    """Return the snapshot as a Column, casting literals to the type of ``time_column``.

    The default is that column's maximum, computed in a scalar subquery: rescanning one column is cheaper
    than materialising a row per customer, and keeps the result lazy.
    """
    if snapshot is None:
        return df.agg(F.max(time_column)).scalar()
    return (
        snapshot
        if isinstance(snapshot, Column)
        else F.lit(str(snapshot)).cast(df.schema[time_column].dataType)
    )
