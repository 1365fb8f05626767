"""Distribution and outlier profiling for numeric columns. Null and NaN values are ignored throughout."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.statistics import sample_stddev, sample_skewness
from riskspark.functions.values import double, number
from riskspark.operators.profile.categorical import category_counts
from riskspark.operators.profile.columns import numeric_columns, aggregate_per_column
from riskspark.operators.quantiles import exact_quantiles
from riskspark.operators.validation import require_columns
from riskspark.sources.tables import create_small_df

QUARTILES = (0.25, 0.5, 0.75)

# Outliers lie more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5

HISTOGRAM_BINS = 30


@dataclass(frozen=True)
class ColumnQuartiles:
    """A column expression with its exact quartiles and the Tukey fences derived from them."""

    value: Column
    q1: Column
    median: Column
    q3: Column

    @cached_property
    def low_fence(self) -> Column:
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @cached_property
    def high_fence(self) -> Column:
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    @cached_property
    def is_outlier(self) -> Column:
        return (self.value < self.low_fence) | (self.value > self.high_fence)


STATISTICS: dict[str, Callable[[ColumnQuartiles], Column]] = {
    "present_count": lambda col: F.count(col.value),
    "mean": lambda col: F.avg(col.value),
    "std": lambda col: sample_stddev(col.value),
    "skew": lambda col: sample_skewness(col.value),
    "minimum": lambda col: F.min(col.value),
    "q1": lambda col: col.q1,
    "median": lambda col: col.median,
    "q3": lambda col: col.q3,
    "maximum": lambda col: F.max(col.value),
    "whisker_low": lambda col: F.least(
        F.min(F.when(col.value >= col.low_fence, col.value)), col.q1
    ),
    "whisker_high": lambda col: F.greatest(
        F.max(F.when(col.value <= col.high_fence, col.value)), col.q3
    ),
    "outlier_count": lambda col: F.count_if(col.is_outlier),
    "outlier_percent": lambda col: F.try_divide(
        100 * F.count_if(col.is_outlier), F.count("*")
    ),
}

FIVE_NUMBER_SUMMARY = ("minimum", "q1", "median", "q3", "maximum")
SUMMARY_STATS = ("present_count", "mean", "std", *FIVE_NUMBER_SUMMARY)
SHAPE_STATS = ("mean", "median", "skew")
BOX_PLOT_STATS = ("q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count")
OUTLIER_STATS = ("outlier_count", "outlier_percent", *FIVE_NUMBER_SUMMARY)


def exact_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnQuartiles]:
    """Compute exact quartiles for the given columns, sharing scans across them."""
    require_columns(df, columns)
    quartiles = exact_quantiles(df, columns, QUARTILES)
    return {
        name: ColumnQuartiles(number(name), *map(double, quartiles[name]))
        for name in columns
    }


def describe(
    df: DataFrame,
    statistics: Sequence[str] = SUMMARY_STATS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per numeric column with exact values for the requested ``STATISTICS``."""
    columns = columns or numeric_columns(df)
    quartiles = exact_quartiles(df, columns)
    return aggregate_per_column(
        df,
        columns,
        lambda name: {key: STATISTICS[key](quartiles[name]) for key in statistics},
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str] | None = None, relative_error: float = 0.0002
) -> DataFrame:
    """Compute the five-number summary in one scan. Count, minimum and maximum are exact; quartiles are approximate."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = number(name)
        quartiles = F.percentile_approx(value, QUARTILES, round(1 / relative_error))
        summary_exprs = (
            F.min(value),
            quartiles[0],
            quartiles[1],
            quartiles[2],
            F.max(value),
        )
        return {
            "present_count": F.count(value),
            **dict(zip(FIVE_NUMBER_SUMMARY, summary_exprs)),
        }

    return aggregate_per_column(df, columns or numeric_columns(df), build_aggregates)


def outlier_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows strictly outside the column's Tukey fences, adding the ``side`` and the ``fence`` exceeded."""
    quartiles = exact_quartiles(df, [column])[column]
    is_low = quartiles.value < quartiles.low_fence
    outlier_columns = {
        "side": F.when(is_low, "low").otherwise("high"),
        "fence": F.when(is_low, quartiles.low_fence).otherwise(quartiles.high_fence),
    }
    return df.filter(quartiles.is_outlier).withColumns(outlier_columns)


def column_ranges(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the ``minimum`` and ``maximum`` of each numeric column."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {"minimum": F.min(number(name)), "maximum": F.max(number(name))}

    return aggregate_per_column(df, columns or numeric_columns(df), build_aggregates)


@dataclass(frozen=True)
class EqualWidthBins:
    """Equal-width bins spanning each column's range. The last bin includes the maximum."""

    spans: dict[str, tuple[float, float]]
    bins: int

    @classmethod
    def over(cls, ranges: DataFrame, num_bins: int = HISTOGRAM_BINS) -> Self:
        """Build bins from ``column_ranges`` or ``describe``. Pad constant columns by +/-0.5 and skip empty ones."""
        bounds = ranges.select("column_name", "minimum", "maximum").dropna().collect()
        return cls(
            {
                name: (low, high) if low < high else (low - 0.5, high + 0.5)
                for name, low, high in bounds
            },
            num_bins,
        )

    def bin_no(self, name: str) -> Column:
        """Return the 1-based bin number of the column's value, or null if the value is missing."""
        low, high = self.spans[name]
        bin_index = F.floor(
            self.bins * (number(name) - low) / ((high - low) or 1.0)
        ).cast("int")
        return F.when(bin_index >= self.bins, self.bins).otherwise(bin_index + 1)

    def table(self, counts: DataFrame) -> DataFrame:
        """Return every bin with its edges and ``row_count``, given the ``category_counts`` of the bin numbers."""
        rows = [
            (
                name,
                index + 1,
                low + index * (high - low) / self.bins,
                low + (index + 1) * (high - low) / self.bins,
            )
            for name, (low, high) in self.spans.items()
            for index in range(self.bins)
        ]
        schema = "column_name string, bin_no int, bin_low double, bin_high double"
        edges = create_small_df(counts.sparkSession, rows, schema)
        numeric_counts = counts.filter(F.col("column_name").isin(list(self.spans)))
        bin_counts = numeric_counts.select(
            "column_name",
            F.col("category").try_cast("int").alias("bin_no"),
            "row_count",
        )
        return edges.join(
            F.broadcast(bin_counts), ["column_name", "bin_no"], "left"
        ).fillna(0, ["row_count"])


def histogram(
    df: DataFrame, ranges: DataFrame | None = None, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms per column, including empty bins. ``ranges`` defaults to ``column_ranges(df)``."""
    binning = EqualWidthBins.over(
        column_ranges(df) if ranges is None else ranges, num_bins
    )
    binned = df.select(*(binning.bin_no(name).alias(name) for name in binning.spans))
    return binning.table(category_counts(binned, binned.columns))
