"""Summary statistics and fraud distribution for transaction data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.statistics import sample_skewness
from riskspark.functions.values import double, number, floor_power_of_ten, total
from riskspark.operators.quantiles import exact_quantiles
from riskspark.operators.validation import require_columns
from riskspark.schema import AMOUNT, CUSTOMER, FRAUD, PROVIDER, TIME


def summarise_transactions(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary with row and customer counts, fraud totals, and amount mean, median and skewness."""
    require_columns(transactions, [CUSTOMER, AMOUNT, FRAUD])
    (median,) = exact_quantiles(transactions, [AMOUNT], [0.5])[AMOUNT]
    amount = number(AMOUNT)
    return transactions.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(CUSTOMER).alias("customers"),
        total(FRAUD).alias("fraud_count"),
        (100 * F.avg(FRAUD)).alias("fraud_percent"),
        F.avg(amount).alias("amount_mean"),
        double(median).alias("amount_median"),
        sample_skewness(amount).alias("amount_skew"),
    )


def fraud_by_amount_band(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate and share of total fraud for each order of magnitude of the absolute amount."""
    require_columns(transactions, [AMOUNT, FRAUD])
    band_counts = (
        transactions.dropna(subset=[AMOUNT, FRAUD])
        .groupBy(floor_power_of_ten(F.abs(number(AMOUNT))).alias("band_low"))
        .agg(F.count("*").alias("row_count"), F.sum(FRAUD).alias("fraud_count"))
    )
    fraud_count = F.col("fraud_count")
    # The unpartitioned window is safe: it has one row per band, and doubles span about 300 orders of magnitude.
    total_fraud = F.sum(fraud_count).over(Window.partitionBy())
    return band_counts.withColumns(
        {
            "fraud_rate": fraud_count / F.col("row_count"),
            "fraud_share": F.try_divide(fraud_count, total_fraud),
        }
    )


def daily_fraud(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by day and provider, in batch or streaming. Rows with a null timestamp are dropped."""
    require_columns(transactions, [TIME, PROVIDER, AMOUNT, FRAUD])
    return (
        transactions.filter(F.col(TIME).isNotNull())
        .groupBy(F.col(TIME).cast("date").alias("transaction_date"), PROVIDER)
        .agg(
            F.count("*").alias("row_count"),
            total(number(AMOUNT)).alias("total_amount"),
            total(FRAUD).alias("fraud_count"),
            (100 * F.avg(FRAUD)).alias("fraud_percent"),
        )
    )
