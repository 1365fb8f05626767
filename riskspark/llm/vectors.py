"""Column expressions for vectors stored as numeric arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf),
        F.lit(False),
    )


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)`` in double precision. Returns null if ``is_finite`` is false."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )
