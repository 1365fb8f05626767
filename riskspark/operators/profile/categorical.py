"""Cardinality and value frequencies of string columns.

Strings are compared exactly: case, whitespace and Unicode normalisation form matter, and the empty
string counts as a value. Frequency ties are broken by ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.values import array_literal, column, with_optimiser_barrier
from riskspark.operators.profile.columns import aggregate_per_column, string_columns
from riskspark.operators.ranking import running_totals, bucket_by_order
from riskspark.operators.validation import require_columns
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

# Report a full frequency table for up to 10 distinct values, and the top 10 for up to 20 distinct values.
MAX_LISTED_VALUES = 10
MAX_RANKED_VALUES = 20
TOP_VALUES = 10

# A HyperLogLog sketch with 2**15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` per ``column_name`` and non-null ``category`` in a single scan."""
    require_columns(df, columns)
    values = F.array(*map(column, columns)).cast("array<string>")
    names = array_literal(columns, "string")
    return (
        df.select(F.posexplode(values).alias("column_no", "category"))
        .filter(F.col("category").isNotNull())
        .groupBy("column_no", "category")
        .agg(F.count("*").alias("row_count"))
        .select(names[F.col("column_no")].alias("column_name"), "category", "row_count")
    )


def cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's exact ``distinct_count``."""
    columns = columns or string_columns(df)
    zero_counts = create_small_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, values int",
    )
    distinct_values = category_counts(df, columns).select(
        "column_name", F.lit(1).alias("values")
    )
    return (
        distinct_values.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(F.sum("values").alias("distinct_count"))
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's exact ``present_count`` and its ``distinct_estimate``, shuffling only HLL sketches."""
    columns = columns or string_columns(df)
    # HLL sketches ignore empty strings, so hash the values first to count them too.
    hashes = {
        name: F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in columns
    }

    def cardinality_aggregates(name: str) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(column(name), SKETCH_BITS)
        return {
            "present_count": F.count(column(name)),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return aggregate_per_column(
        df.select(with_optimiser_barrier(hashes)), list(hashes), cardinality_aggregates
    )


def low_cardinality_counts(
    df: DataFrame, max_cardinality: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``category_counts`` for the columns with at most ``max_cardinality`` distinct values."""
    candidates = _low_cardinality_candidates(
        df, columns or string_columns(df), max_cardinality
    )
    counts = materialise(category_counts(df, candidates))
    low_cardinality_df = (
        counts.groupBy("column_name").count().filter(F.col("count") <= max_cardinality)
    )
    return counts.join(F.broadcast(low_cardinality_df), "column_name", "left_semi")


def top_categories(counts: DataFrame, top_n: int = TOP_VALUES) -> DataFrame:
    """Return each column's ``top_n`` most frequent values from ``category_counts``, with their rank as ``place``."""
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(*_frequency_sort_order())
    )
    return counts.select(
        "column_name", rank.alias("place"), "category", "row_count"
    ).filter(F.col("place") <= top_n)


def concentration(counts: DataFrame) -> DataFrame:
    """Compute each value's share, rank and cumulative share within its column from ``category_counts``."""
    sort_order = _frequency_sort_order()
    bucketed_df = bucket_by_order(counts, ["column_name"], sort_order)
    ranked_df = running_totals(
        bucketed_df,
        ["column_name"],
        sort_order,
        {"place": F.lit(1), "rows": F.col("row_count")},
    )
    return ranked_df.select(
        "column_name",
        "category",
        "row_count",
        (F.col("row_count") / F.col("rows_total")).alias("share"),
        F.col("place").cast("int"),
        (F.col("rows") / F.col("rows_total")).alias("cumulative_share"),
    )


def least_distinct(name: str) -> Column:
    """Build an aggregate that gives a lower bound on a column's distinct count without shuffling its values.

    Each value is hashed to one of 64 bits, so the number of set bits never exceeds the distinct
    count. This rules out high-cardinality columns such as identifiers.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(column(name)), F.lit(64))
    )
    return F.bit_count(F.bit_or(F.when(column(name).isNotNull(), bit)))


def _frequency_sort_order() -> list[Column]:
    return [F.desc("row_count"), F.asc("category")]


def _low_cardinality_candidates(
    df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> list[str]:
    if not columns:
        return []
    bounds = aggregate_per_column(
        df, columns, lambda name: {"at_least": least_distinct(name)}
    ).collect()
    return [
        name
        for name, lower_bound in bounds
        if lower_bound and lower_bound <= max_cardinality
    ]
