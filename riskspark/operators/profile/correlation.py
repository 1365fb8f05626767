"""Pearson correlations between numeric columns, using pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.statistics import pearson
from riskspark.functions.values import number
from riskspark.operators.profile.columns import numeric_columns
from riskspark.operators.validation import require_columns
from riskspark.sources.tables import create_small_df

# The absolute correlation above which a pair counts as strong, and the number of strong pairs to report.
STRONG_CORRELATION_THRESHOLD = 0.5
TOP_PAIRS = 10

# A correlation this close to 1 means that the columns are collinear, so one is redundant.
PERFECT_CORRELATION_THRESHOLD = 1 - 1e-12


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``pair_count`` and ``r`` for every ordered pair of columns, including the diagonal.

    ``r`` is null if a pair has fewer than two complete rows, or if either column is constant over those rows.
    """
    upper_triangle = _correlate(
        df, list(combinations_with_replacement(columns or numeric_columns(df), 2))
    )
    a, b = F.col("column_a"), F.col("column_b")
    symmetric_pairs = F.array_distinct(
        F.array(F.struct(a, b), F.struct(b.alias("column_a"), a.alias("column_b")))
    )
    r = F.when(a == b, F.signum("r")).otherwise(F.col("r"))
    return upper_triangle.select(
        symmetric_pairs.alias("pairs"), "pair_count", r.alias("r")
    ).select(F.inline("pairs"), "pair_count", "r")


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the upper triangle of the correlation matrix, excluding the diagonal, with columns sorted by name."""
    return _correlate(df, list(combinations(sorted(columns or numeric_columns(df)), 2)))


def strong_pairs(
    matrix: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    top_n: int = TOP_PAIRS,
) -> DataFrame:
    """Return the ``top_n`` strong pairs by descending signed correlation, excluding perfect positive correlations."""
    r = F.col("r")
    rank = F.row_number().over(Window.orderBy(r.desc(), "column_a", "column_b"))
    strong_pairs = matrix.filter(
        (F.abs(r) > threshold) & (r < PERFECT_CORRELATION_THRESHOLD)
    )
    return strong_pairs.select(rank.alias("place"), "column_a", "column_b", r).filter(
        F.col("place") <= top_n
    )


def _correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate column pairs in a single scan, using one group per pair to keep the generated code small."""
    if not pairs:
        raise ValueError("The table has too few numeric columns to correlate")
    values = {name: number(name) for pair in pairs for name in pair}
    require_columns(df, values)
    points = F.array(
        *(F.struct(values[a].alias("x"), values[b].alias("y")) for a, b in pairs)
    )
    correlations = (
        df.select(F.posexplode(points).alias("pair_no", "point"))
        .select("pair_no", "point.*")
        .dropna()
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_count"), pearson(F.col("x"), F.col("y")).alias("r")
        )
    )
    pairs_df = create_small_df(
        df.sparkSession,
        [(pair_index, *pair) for pair_index, pair in enumerate(pairs)],
        "pair_no int, column_a string, column_b string",
    )
    return (
        pairs_df.join(F.broadcast(correlations), "pair_no", "left")
        .fillna(0, ["pair_count"])
        .drop("pair_no")
    )
