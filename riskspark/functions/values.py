"""Column helpers for null handling, numeric parsing and binning."""

import json
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "inf" and "nan".
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col(_quote_identifier(name))


def double(value: float | None) -> Column:
    """Create a double literal, or a typed null for ``None``."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Create an array literal that keeps its type when empty and is built in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def number(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null so that aggregates skip it."""
    return F.expr(f"nanvl(double({_quote_identifier(name)}), null)")


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a floating-point column; return columns of other types unchanged."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return number(name) if is_float else column(name)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns, in order, into an MLlib vector."""
    return array_to_vector(F.array(*map(number, features)))


def with_optimiser_barrier(expressions: Mapping[str, Column]) -> Column:
    """Wrap named expressions for ``select`` so the optimiser cannot inline them into later filters and aggregates.

    They are emitted by a generator, and operators that reference them cannot be pushed down past it.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in expressions.items())))
    )


def any_null(values: Iterable[Column]) -> Column:
    """Return whether any of the values is null."""
    return reduce(operator.or_, (value.isNull() for value in values))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a string as a finite number of type ``data_type``, or return null if it is invalid."""
    if data_type != "double":
        return text.try_cast(data_type)
    value = F.when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def map_bins(
    value: Column, bin_edges: Sequence[float], bin_values: Sequence[float]
) -> Column:
    """Map a value to its bin's entry in ``bin_values``, preserving nulls.

    The ascending ``bin_edges`` define ``len(bin_edges) + 1`` bins. Bins are right-inclusive, and the
    outer bins are unbounded.
    """
    case_expr = F.when(value.isNull(), None)
    for edge, bin_value in zip(bin_edges, bin_values):
        case_expr = case_expr.when(value <= edge, bin_value)
    return case_expr.otherwise(bin_values[len(bin_edges)])


def floor_power_of_ten(value: Column) -> Column:
    """Round down to a power of ten (1, 10, 100, ...), or to 0 for values below 1."""
    # For a value just below a power of ten, log10 can round up to that power's exponent.
    exponent = F.floor(F.log10(value))
    power = F.pow(10.0, exponent)
    return (
        F.when(value < 1, 0.0)
        .when(power > value, F.pow(10.0, exponent - 1))
        .otherwise(power)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
