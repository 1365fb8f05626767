"""Data profiling queries for the payments table."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators.profile import (
    categorical,
    columns,
    correlation,
    fraud,
    numeric,
)
from riskspark.plans import profiling
from riskspark.schema import AMOUNT, CUSTOMER
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table, table_path


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return its per-column summary."""
    return profiling.write_profile(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "report")
    ).read("columns")


def profile_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return summary metrics for dataset size, fraud and the amount distribution."""
    output = profiling.write_summary(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "headline")
    )
    return output.read("headline")


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, profiling role and completeness."""
    return columns.schema_overview(_read_payments(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with missing values by descending missing count."""
    return columns.rank_missing_columns(
        columns.completeness_counts(_read_payments(spark, data_dir))
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact five-number summary of each numeric column."""
    return numeric.describe(_read_payments(spark, data_dir), numeric.SUMMARY_STATS)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and skewness of each numeric column."""
    return numeric.describe(_read_payments(spark, data_dir), numeric.SHAPE_STATS)


def profile_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    return numeric.describe(_read_payments(spark, data_dir), numeric.BOX_PLOT_STATS)


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of values outside each numeric column's IQR fences."""
    return numeric.describe(_read_payments(spark, data_dir), numeric.OUTLIER_STATS)


def profile_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column in a single scan."""
    return numeric.approximate_quartiles(_read_payments(spark, data_dir))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric column."""
    return numeric.histogram(_read_payments(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str, column: str = AMOUNT) -> DataFrame:
    """Return transactions outside the IQR fences of ``column`` for review."""
    outliers = numeric.outlier_rows(_read_payments(spark, data_dir), column)
    return outliers.select("transaction_id", CUSTOMER, column, "side", "fence")


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each string column."""
    return categorical.cardinality(_read_payments(spark, data_dir))


def profile_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each string column and the customer ID."""
    payments = _read_payments(spark, data_dir)
    return categorical.approximate_cardinality(
        payments, [*columns.string_columns(payments), CUSTOMER]
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each string column with at most 10 distinct values."""
    return categorical.low_cardinality_counts(
        _read_payments(spark, data_dir), categorical.MAX_LISTED_VALUES
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each string column with at most 20 distinct values."""
    counts = categorical.low_cardinality_counts(
        _read_payments(spark, data_dir), categorical.MAX_RANKED_VALUES
    )
    return categorical.top_categories(counts)


def profile_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction concentration by provider, channel and product category."""
    return categorical.concentration(
        categorical.category_counts(
            _read_payments(spark, data_dir), profiling.CONCENTRATION_COLUMNS
        )
    )


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns."""
    return correlation.correlation_matrix(_read_payments(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strongly correlated pairs of numeric columns."""
    return correlation.strong_pairs(profile_correlation(spark, data_dir))


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per amount band to show whether it rises with transaction size."""
    return fraud.fraud_by_amount_band(_read_payments(spark, data_dir))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")
