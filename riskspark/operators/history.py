"""Point-in-time features and labels for backtesting without look-ahead bias."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.risk import behaviour_score_columns
from riskspark.functions.times import next_month_start, elapsed_days
from riskspark.functions.values import array_literal, number, total
from riskspark.operators.customers import activity_aggregates, with_rfm
from riskspark.operators.labels import (
    RISK_QUANTILE,
    TRAINING_COLUMNS,
    label_at_threshold,
)
from riskspark.operators.quantiles import exact_quantiles
from riskspark.operators.ranking import RANGE_BUCKET, bucket_by_value
from riskspark.operators.validation import require_columns
from riskspark.schema import (
    AMOUNT,
    CUSTOMER,
    FRAUD,
    LABEL,
    PRODUCT,
    REQUIRED_COLUMNS,
    RFM,
    TIME,
)
from riskspark.sources.scratch import materialise

OUTCOME_COLUMNS = ("rows", "fraud_rows", "debit_total", "fraud_debit_total")


def get_monthly_snapshot_dates(transactions: DataFrame) -> list[date]:
    """Return the first day of the following month for each month that has transactions, in ascending order."""
    dates_df = transactions.select(next_month_start(F.col(TIME))).dropna().distinct()
    return sorted(row[0] for row in dates_df.collect())


def rfm_history(
    transactions: DataFrame, snapshots: Sequence[date] | None = None
) -> DataFrame:
    """Compute each customer's RFM features as of 00:00 on each ``snapshot_date``, from strictly earlier transactions.

    Snapshots must fall on the first day of a month and default to ``get_monthly_snapshot_dates``.
    Transactions are aggregated once per customer and month. Each running total is then forward-filled
    until the customer's next active month, so the aggregation is not repeated for every snapshot.
    """
    require_columns(transactions, REQUIRED_COLUMNS)
    snapshots = (
        get_monthly_snapshot_dates(transactions)
        if snapshots is None
        else sorted(set(snapshots))
    )
    if any(snapshot.day != 1 for snapshot in snapshots):
        raise ValueError("A snapshot must be the first day of a month")
    monthly_activity = (
        transactions.dropna(subset=[CUSTOMER, TIME])
        .groupBy(CUSTOMER, next_month_start(F.col(TIME)).alias("known_from"))
        .agg(*activity_aggregates(transactions))
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("known_from")
    cumulative_df = monthly_activity.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "total_amount": F.sum("total_amount").over(customer_window),
            "stale_from": F.coalesce(
                F.lead("known_from").over(customer_window), F.lit(date.max)
            ),
        }
    )
    snapshot_time = F.col("snapshot_date").cast(transactions.schema[TIME].dataType)
    history = with_rfm(
        cumulative_df.withColumn(
            "snapshot_date", _explode_current_snapshots(snapshots)
        ),
        snapshot_time,
    )
    return history.select("snapshot_date", CUSTOMER, *RFM)


def point_in_time_rfm(transactions: DataFrame) -> DataFrame:
    """Add RFM features to each transaction, computed from the customer's strictly earlier transactions.

    Rows with a null customer or timestamp are dropped. With no prior transactions, frequency and monetary total
    are 0 and recency is null. Timestamps are range-bucketed to spread skewed customers across tasks: each bucket
    adds its own running totals to the totals of the preceding buckets.
    """
    require_columns(transactions, REQUIRED_COLUMNS)
    epoch = F.lit("1970-01-01").cast(transactions.schema[TIME].dataType)
    valid_df = transactions.dropna(subset=[CUSTOMER, TIME]).withColumn(
        "_at", F.timestamp_diff("MICROSECOND", epoch, TIME)
    )
    bucketed_df = bucket_by_value(valid_df, "_at")

    prior_buckets = (
        Window.partitionBy(CUSTOMER)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = bucketed_df.groupBy(CUSTOMER, RANGE_BUCKET).agg(
        *activity_aggregates(transactions)
    )
    offsets = bucket_totals.select(
        CUSTOMER,
        RANGE_BUCKET,
        F.max("last_time").over(prior_buckets).alias("_last_time"),
        F.sum("frequency").over(prior_buckets).alias("_rows"),
        F.sum("total_amount").over(prior_buckets).alias("_amount"),
    )
    prior_rows = (
        Window.partitionBy(CUSTOMER, RANGE_BUCKET)
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    features = {
        "recency": elapsed_days(
            F.coalesce(F.max(TIME).over(prior_rows), "_last_time"), F.col(TIME)
        ),
        "frequency": F.zeroifnull("_rows") + F.count("*").over(prior_rows),
        "monetary_total": F.abs(
            F.zeroifnull("_amount")
            + F.zeroifnull(F.sum(number(AMOUNT)).over(prior_rows))
        ),
    }
    return (
        bucketed_df.join(offsets, [CUSTOMER, RANGE_BUCKET])
        .withColumns(features)
        .select(*transactions.drop(*RFM).columns, *RFM)
    )


def label_history(
    transactions: DataFrame, quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Label each existing customer at the start of each active month and add that month's ``OUTCOME_COLUMNS``.

    Each ``snapshot_date`` has its own ``threshold``, and its labels use strictly earlier transactions only. Rows
    with a null customer or timestamp are ignored. Transactions are scanned once for all snapshots.
    """
    require_columns(transactions, TRAINING_COLUMNS)
    cumulative_df = materialise(
        _behaviour_by_month(transactions.dropna(subset=[CUSTOMER, TIME]))
    )
    snapshots = sorted(
        row.month for row in cumulative_df.select("month").distinct().collect()
    )[1:]
    scores = {
        str(snapshot): F.when(_is_current_at(F.lit(snapshot)), F.col("risk_score"))
        for snapshot in snapshots
    }
    thresholds = [
        value
        for (value,) in exact_quantiles(
            cumulative_df.withColumns(scores), list(scores), [quantile]
        ).values()
    ]
    snapshot_index = F.array_position(
        array_literal(list(scores), "date"), F.col("snapshot_date")
    ).cast("int")

    outcomes = F.when(F.col("next.month") == F.col("snapshot_date"), F.col("next"))
    return (
        cumulative_df.withColumn("snapshot_date", _explode_current_snapshots(snapshots))
        .withColumn(
            "threshold",
            F.element_at(array_literal(thresholds, "double"), snapshot_index),
        )
        .withColumns(
            {
                LABEL: label_at_threshold(F.col("threshold")),
                **{name: F.zeroifnull(outcomes[name]) for name in OUTCOME_COLUMNS},
            }
        )
        .select(
            "snapshot_date",
            CUSTOMER,
            "risk_score",
            "threshold",
            LABEL,
            *OUTCOME_COLUMNS,
        )
    )


def label_outcomes(history: DataFrame) -> DataFrame:
    """Aggregate the monthly customer outcomes from ``label_history`` by snapshot and label."""
    return history.groupBy("snapshot_date", LABEL, "threshold").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("rows") > 0).alias("active_customers"),
        F.count_if(F.col("fraud_rows") > 0).alias("fraud_customers"),
        *(F.sum(name).alias(name) for name in ("debit_total", "fraud_debit_total")),
    )


def _behaviour_by_month(transactions: DataFrame) -> DataFrame:
    """Compute the month-end risk score per customer and active month, with the ``next`` active month's outcomes."""
    debit = F.greatest(number(AMOUNT), F.lit(0.0))
    is_fraud = F.col(FRAUD) == 1
    aggregates = {
        "rows": F.count("*"),
        "fraud_rows": F.count_if(is_fraud),
        "debit_total": F.sum(debit),
        "fraud_debit_total": total(F.when(is_fraud, debit)),
        "frauds": total(FRAUD),
        "hours": F.sum(F.hour(TIME)),
    }
    first_purchase_month = F.min("month").over(Window.partitionBy(CUSTOMER, PRODUCT))
    monthly_activity = (
        transactions.groupBy(
            CUSTOMER, PRODUCT, F.trunc(F.col(TIME).cast("date"), "month").alias("month")
        )
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(
            "new_product",
            F.when(F.col("month") == first_purchase_month, F.col(PRODUCT)),
        )
        .groupBy(CUSTOMER, "month")
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            F.count("new_product").alias("products"),
        )
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("month")
    row_count, fraud_count, hour_sum, product_count = (
        F.sum(name).over(customer_window)
        for name in ("rows", "frauds", "hours", "products")
    )
    return monthly_activity.select(
        CUSTOMER,
        "month",
        next_month_start(F.col("month")).alias("known_from"),
        F.coalesce(
            next_month_start(F.lead("month").over(customer_window)), F.lit(date.max)
        ).alias("stale_from"),
        (hour_sum / row_count).alias("mean_hour"),
        behaviour_score_columns(
            fraud_count / row_count, product_count, hour_sum / row_count
        )["risk_score"].alias("risk_score"),
        F.lead(F.struct("month", *OUTCOME_COLUMNS)).over(customer_window).alias("next"),
    )


def _is_current_at(snapshot: Column) -> Column:
    """Check whether a snapshot falls within the row's validity interval, ``[known_from, stale_from)``."""
    return (snapshot >= F.col("known_from")) & (snapshot < F.col("stale_from"))


def _explode_current_snapshots(snapshots: Sequence[date]) -> Column:
    return F.explode(
        F.filter(
            array_literal([str(snapshot) for snapshot in snapshots], "date"),
            _is_current_at,
        )
    )
