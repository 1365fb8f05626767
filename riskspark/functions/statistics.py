"""Sample statistics for which Spark's built-in aggregates differ from the conventional definitions.

Floating-point error when merging partitions can leave the moments of a constant column slightly off 0, so
constant columns are always detected by comparing the minimum with the maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variance(value: Column) -> Column:
    """Return whether there are at least two distinct values; null if there are no non-null values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant column."""
    return F.when(has_variance(value), F.stddev_samp(value)).when(
        F.count(value) >= 2, 0.0
    )


def sample_skewness(value: Column) -> Column:
    """Return the bias-corrected skewness: null for fewer than three values, otherwise 0 for a constant column."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n >= 3, F.when(has_variance(value), corrected).otherwise(0.0))


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Nulls must occur in the same rows."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variance(x) & has_variance(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )
