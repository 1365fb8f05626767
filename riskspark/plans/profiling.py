"""Data profiling reports for a transaction log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.values import column, nan_to_null, total
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.profile import (
    categorical,
    columns,
    correlation,
    fraud,
    numeric,
)
from riskspark.schema import (
    AMOUNT,
    CATEGORY,
    CHANNEL,
    CUSTOMER,
    FRAUD,
    PROVIDER,
    REQUIRED_COLUMNS,
)
from riskspark.sources.outputs import Edition, Output
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df
from riskspark.sources.transactions import read_transactions

CONCENTRATION_COLUMNS = (PROVIDER, CHANNEL, CATEGORY)
SUMMARY_COUNTS = ("present_count", "missing_count", "distinct_count")
SUMMARY_STATISTICS = ("mean", "std", *numeric.FIVE_NUMBER_SUMMARY, "outlier_count")
TOP_VALUES_IN_REPORT = 2


def write_profile(spark: SparkSession, source: str, output_path: str) -> Output:
    """Profile every column of the transactions at ``source`` and write the results to a report folder.

    The tables are ``columns`` (one summary row per column), ``numeric`` (all statistics, including
    skewness), ``histograms``, ``outliers``, ``missing``, ``top_values``, ``concentration``,
    ``correlations``, ``strong_pairs`` and ``headline``. ``summary.txt`` is a plain-text summary.
    """
    transactions = read_transactions(
        spark, source, (*REQUIRED_COLUMNS, FRAUD, *CONCENTRATION_COLUMNS)
    )
    output = Output(spark, output_path)
    with output.edition("profile") as edition:
        run_concurrently(
            spark,
            [
                partial(write_fn, transactions, edition)
                for write_fn in (_write_column_profiles, _write_correlations)
            ],
        )
    return output


def write_summary(spark: SparkSession, source: str, output_path: str) -> Output:
    """Write only the transaction summary statistics, as the ``headline`` table and ``summary.txt``."""
    summary = fraud.summarise_transactions(
        read_transactions(spark, source, (*REQUIRED_COLUMNS, FRAUD))
    )
    output = Output(spark, output_path)
    with output.edition("headline") as edition:
        edition.report(
            "summary.txt", _format_summary(edition.replace("headline", summary).first())
        )
    return output


def _write_column_profiles(transactions: DataFrame, edition: Edition) -> None:
    """Write all outputs except correlations. After the quartiles, column stats and value counts take one scan each."""
    numeric_cols = columns.numeric_columns(transactions)
    string_cols = columns.string_columns(transactions)
    column_stats = materialise(
        _compute_column_stats(transactions, numeric_cols, string_cols)
    )
    numeric_stats = _filter_by_column_name(column_stats, numeric_cols).select(
        "column_name", *numeric.STATISTICS
    )
    stats_by_column = {row.column_name: row for row in column_stats.collect()}
    binning = numeric.EqualWidthBins.over(numeric_stats)

    candidate_cols = [
        name
        for name in string_cols
        if (stats_by_column[name].least_distinct or 0) <= categorical.MAX_RANKED_VALUES
    ]
    counts = materialise(
        _compute_value_counts(
            transactions,
            string_cols,
            binning,
            [*candidate_cols, *CONCENTRATION_COLUMNS, *binning.spans],
        )
    )
    cardinality = counts.groupBy("column_name").agg(
        F.sum("values").alias("distinct_count")
    )
    cardinality_by_column = dict(cardinality.collect())
    counts = counts.drop("values")
    low_cardinality_cols = [
        name
        for name in candidate_cols
        if cardinality_by_column.get(name, 0) <= categorical.MAX_RANKED_VALUES
    ]

    distinct_count = F.when(
        F.col("column_name").isin(string_cols), F.coalesce("distinct_count", F.lit(0))
    )
    column_summary = column_stats.join(cardinality, "column_name", "left").withColumn(
        "distinct_count", distinct_count
    )
    tables = {
        "headline": _build_summary(
            edition.output.spark,
            stats_by_column[FRAUD],
            stats_by_column[AMOUNT],
            cardinality_by_column.get(CUSTOMER, 0),
        ),
        "concentration": categorical.concentration(
            _filter_by_column_name(counts, CONCENTRATION_COLUMNS)
        ),
        "columns": column_summary.select(
            "column_name", *SUMMARY_COUNTS, *SUMMARY_STATISTICS
        ),
        "numeric": numeric_stats,
        "outliers": numeric_stats.select("column_name", *numeric.OUTLIER_STATS),
        "histograms": binning.table(counts),
        "missing": columns.rank_missing_columns(column_stats),
        "top_values": categorical.top_categories(
            _filter_by_column_name(counts, low_cardinality_cols)
        ),
    }
    write_tasks = [
        partial(edition.replace, name, table) for name, table in tables.items()
    ]
    summary, concentration, *_ = run_concurrently(edition.output.spark, write_tasks)
    edition.report(
        "summary.txt",
        [*_format_summary(summary.first()), *_format_concentration(concentration)],
    )


def _compute_column_stats(
    transactions: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Compute per-column completeness, numeric statistics and sums, and a lower bound on string cardinality."""
    quartiles = numeric.exact_quartiles(transactions, numeric_cols)

    def build_aggregations(name: str) -> dict[str, Column]:
        agg_exprs = dict.fromkeys(
            [*numeric.STATISTICS, "total", "least_distinct"], F.lit(None)
        )
        if name in quartiles:
            agg_exprs |= {
                key: stat_fn(quartiles[name])
                for key, stat_fn in numeric.STATISTICS.items()
            }
            agg_exprs["total"] = total(quartiles[name].value)
        if name in string_cols:
            agg_exprs["least_distinct"] = categorical.least_distinct(name)
        non_null_count = F.count(nan_to_null(transactions, name))
        return agg_exprs | {
            "present_count": non_null_count,
            "missing_count": F.count("*") - non_null_count,
        }

    return columns.aggregate_per_column(
        transactions, transactions.columns, build_aggregations
    )


def _compute_value_counts(
    transactions: DataFrame,
    string_cols: Sequence[str],
    binning: numeric.EqualWidthBins,
    frequency_cols: list[str],
) -> DataFrame:
    """Count rows per string value, customer and bin. Columns not in ``frequency_cols`` keep only their cardinality (``values``)."""
    binned_df = transactions.withColumns(
        {name: binning.bin_no(name) for name in binning.spans}
    )
    column_names = sorted(
        {*string_cols, *CONCENTRATION_COLUMNS, CUSTOMER, *binning.spans}
    )
    string_df = binned_df.withColumns(
        {name: column(name).cast("string") for name in column_names}
    )
    category = F.when(
        F.col("column_name").isin(frequency_cols), F.col("category")
    ).alias("category")
    counts = categorical.category_counts(string_df, column_names).groupBy(
        "column_name", category
    )
    return counts.agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("values")
    )


def _filter_by_column_name(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return df.filter(F.col("column_name").isin(list(column_names)))


def _build_summary(
    spark: SparkSession, fraud_stats: Row, amount_stats: Row, customer_count: int
) -> DataFrame:
    """Build the same result as ``fraud.summarise_transactions`` from precomputed fraud flag and amount statistics."""
    row_count = fraud_stats.present_count + fraud_stats.missing_count
    fraud_percent = None if fraud_stats.mean is None else 100 * fraud_stats.mean
    return create_small_df(
        spark,
        [
            (
                row_count,
                customer_count,
                int(fraud_stats.total),
                fraud_percent,
                amount_stats.mean,
                amount_stats.median,
                amount_stats.skew,
            )
        ],
        "total_rows bigint, customers bigint, fraud_count bigint, fraud_percent double,"
        " amount_mean double, amount_median double, amount_skew double",
    )


def _write_correlations(transactions: DataFrame, edition: Edition) -> None:
    matrix = edition.replace(
        "correlations", correlation.correlation_matrix(transactions)
    )
    edition.replace("strong_pairs", correlation.strong_pairs(matrix))


def _format_summary(summary: Row) -> list[str]:
    fraud_percent, mean, median, skew = (
        "unknown" if summary[name] is None else f"{summary[name]:,.2f}"
        for name in ("fraud_percent", "amount_mean", "amount_median", "amount_skew")
    )
    return [
        f"Size: {summary.total_rows:,} transactions of {summary.customers:,} customers",
        f"Fraud: {summary.fraud_count:,} transactions, {fraud_percent} percent of those with a flag",
        f"Amounts: mean {mean}, median {median}, skewness {skew}",
    ]


def _format_concentration(concentration: DataFrame) -> list[str]:
    top_rows = sorted(
        concentration.filter(F.col("place") <= TOP_VALUES_IN_REPORT).collect(),
        key=lambda row: row.place,
    )
    lines = []
    for name in CONCENTRATION_COLUMNS:
        if column_rows := [row for row in top_rows if row.column_name == name]:
            values = " and ".join(
                f"{row.category!r} ({row.share:.1%})" for row in column_rows
            )
            lines.append(
                f"Concentration: {column_rows[-1].cumulative_share:.1%} of {name} is {values}"
            )
    return lines
