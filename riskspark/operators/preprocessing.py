"""Imputation, outlier capping, scaling and one-hot encoding.

The corresponding MLlib stages give different results: MLlib's imputer uses an approximate median
without interpolation, and its scaler uses the sample standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.statistics import has_variance
from riskspark.functions.values import array_literal, column, double, number
from riskspark.operators.fitted import Fitted
from riskspark.operators.profile.categorical import category_counts
from riskspark.operators.profile.columns import aggregate_per_column
from riskspark.operators.profile.numeric import IQR_MULTIPLIER
from riskspark.operators.quantiles import exact_quantiles
from riskspark.operators.validation import require_columns

# Every encoded row has one slot per category. Beyond this default limit, fail at fit time rather than on write.
MAX_ONE_HOT_SLOTS = 100_000


@dataclass(frozen=True)
class MedianImputer(Fitted):
    """Fills null and NaN with the column's exact median."""

    medians: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> Self:
        """Compute each column's median. ``weight`` names an optional frequency weight column."""
        require_columns(df, columns)
        return cls(
            {
                name: median
                for name, (median,) in exact_quantiles(
                    df, columns, [0.5], weight
                ).items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_columns = {
            name: F.coalesce(number(name), double(median))
            for name, median in self.medians.items()
        }
        return df.withColumns(imputed_columns)


@dataclass(frozen=True)
class OutlierCapper(Fitted):
    """Clips outliers to each column's IQR fences instead of dropping rows."""

    fences: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], factor: float = IQR_MULTIPLIER
    ) -> Self:
        """Compute fences ``factor`` IQRs outside the exact quartiles. Both are ``None`` for a column with no values."""
        require_columns(df, columns)
        if factor < 0:
            raise ValueError(f"The fence factor cannot be {factor}")
        fences = {}
        for name, (q1, q3) in exact_quantiles(df, columns, [0.25, 0.75]).items():
            fences[name] = (
                [None, None]
                if q1 is None
                else [q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)]
            )
        return cls(fences)

    def capped(self, name: str) -> Column:
        """Clip a column to its fences. Null and NaN return null."""
        value, (lower, upper) = number(name), map(double, self.fences[name])
        return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)

    def is_capped(self, name: str) -> Column:
        """Check whether the value is strictly outside the fences. Missing values return false."""
        return ~self.capped(name).eqNullSafe(number(name))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.capped(name) for name in self.fences})


@dataclass(frozen=True)
class StandardScaler(Fitted):
    """Subtracts the mean and divides by the population standard deviation. A constant column is only centred."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> Self:
        """Compute means and standard deviations. ``weight`` names a frequency weight column and costs a second scan."""
        require_columns(df, columns)

        def weighted_mean(value: Column) -> Column:
            row_weight = F.col(weight) if weight else F.lit(1)
            return F.sum(value * row_weight) / F.sum(
                F.when(value.isNotNull(), row_weight)
            )

        def moment_aggregates(name: str) -> dict[str, Column]:
            value = number(name)
            return {
                "mean": F.when(has_variance(value), weighted_mean(value)).otherwise(
                    F.min(value)
                ),
                "deviation": F.when(has_variance(value), F.stddev_pop(value)),
            }

        def weighted_stddev(name: str) -> dict[str, Column]:
            centred = number(name) - double(means[name])
            return {"deviation": F.sqrt(weighted_mean(centred * centred))}

        stats = aggregate_per_column(df, columns, moment_aggregates).collect()
        means = {row.column_name: row.mean for row in stats}
        if weight:
            stats = aggregate_per_column(df, columns, weighted_stddev).collect()
        return cls(means, {row.column_name: row.deviation or 0.0 for row in stats})

    def scale(self, name: str, value: float) -> float:
        """Standardise a single value using the column's fitted statistics."""
        return (value - self.means[name]) / (self.deviations[name] or 1.0)

    def scaled(self, name: str) -> Column:
        """Standardise a column. Null and NaN return null."""
        return (number(name) - double(self.means[name])) / (
            self.deviations[name] or 1.0
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.means})


@dataclass(frozen=True)
class ModeImputer(Fitted):
    """Fills null strings with the column's most frequent value, breaking ties by ascending code point order."""

    modes: dict[str, str | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        return cls.from_counts(category_counts(df, columns), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> Self:
        """Fit from the output of ``category_counts``."""
        most_frequent = F.min(F.struct(-F.col("row_count"), "category"))["category"]
        modes = dict(counts.groupBy("column_name").agg(most_frequent).collect())
        return cls({name: modes.get(name) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.coalesce(column(name), F.lit(mode))
                for name, mode in self.modes.items()
            }
        )


@dataclass(frozen=True)
class OneHotEncoder(Fitted):
    """One-hot encodes categories in code point order. Null and unseen values are encoded as all zeros."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_slots: int = MAX_ONE_HOT_SLOTS
    ) -> Self:
        """Collect each column's categories. Raises ``ValueError`` if there are more than ``max_slots`` in total."""
        return cls.from_counts(category_counts(df, columns), columns, max_slots)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        columns: Sequence[str],
        max_slots: int = MAX_ONE_HOT_SLOTS,
    ) -> Self:
        """Fit from the output of ``category_counts``."""
        category_rows = (
            counts.filter(F.col("column_name").isin(*columns))
            .drop("row_count")
            .take(max_slots + 1)
        )
        if len(category_rows) > max_slots:
            raise ValueError(
                f"{', '.join(columns)} have too many values to encode in {max_slots} slots"
            )
        return cls(
            {
                name: sorted(
                    row.category for row in category_rows if row.column_name == name
                )
                for name in columns
            }
        )

    @property
    def feature_names(self) -> list[str]:
        """The encoded feature names as ``<column>=<category>``, grouped by input column."""
        return [
            f"{name}={category}"
            for name, categories in self.categories.items()
            for category in categories
        ]

    def flags(self, name: str) -> Column:
        """Return a column's one-hot encoding as an array."""
        categories = self.categories[name]
        position = F.array_position(
            array_literal(categories, "string"), column(name)
        ).cast("int")
        one_hot = F.array_insert(
            F.array_repeat(F.lit(0), len(categories) - 1),
            F.nullif(position, F.lit(0)),
            F.lit(1),
        )
        return F.coalesce(one_hot, F.array_repeat(F.lit(0), len(categories)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_flags`` for each column."""
        return df.withColumns(
            {f"{name}_flags": self.flags(name) for name in self.categories}
        )
