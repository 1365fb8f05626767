"""Schema and completeness profiling. Null and NaN count as missing; empty strings do not."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskspark.functions.values import nan_to_null
from riskspark.schema import IDENTIFIERS


def numeric_columns(
    df: DataFrame, identifiers: Sequence[str] = IDENTIFIERS
) -> list[str]:
    """Return the names of the numeric columns, excluding identifiers."""
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_names if name not in identifiers]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns, including identifiers. These are profiled as categorical."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute named aggregates for each column in a single scan, returning one row per ``column_name``."""
    if not columns:
        raise ValueError(
            "The table has no column of the kind that this profile describes"
        )
    structs = []
    for name in columns:
        fields = {"column_name": F.lit(name), **build_aggregates(name)}
        structs.append(
            F.named_struct(
                *(arg for key, value in fields.items() for arg in (F.lit(key), value))
            )
        )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def schema_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, profiling role and non-missing value count."""
    types = dict(df.dtypes)
    type_counts = Counter(types.values())
    roles = dict.fromkeys(numeric_columns(df), "numeric") | dict.fromkeys(
        string_columns(df), "categorical"
    )

    def describe_column(name: str) -> dict[str, Column]:
        return {
            "column_no": F.lit(df.columns.index(name) + 1),
            "data_type": F.lit(types[name]),
            "column_role": F.lit(roles.get(name, "other")),
            "same_type_columns": F.lit(type_counts[types[name]]),
            "total_rows": F.count("*"),
            "present_count": F.count(nan_to_null(df, name)),
        }

    return aggregate_per_column(df, df.columns, describe_column)


def completeness_counts(df: DataFrame) -> DataFrame:
    """Compute each column's ``present_count`` and ``missing_count``."""

    def completeness_aggregates(name: str) -> dict[str, Column]:
        present_count = F.count(nan_to_null(df, name))
        return {
            "present_count": present_count,
            "missing_count": F.count("*") - present_count,
        }

    return aggregate_per_column(df, df.columns, completeness_aggregates)


def rank_missing_columns(completeness_df: DataFrame) -> DataFrame:
    """Rank the columns with missing values in ``completeness_counts`` by descending missing count."""
    missing_count = F.col("missing_count")
    return completeness_df.filter(missing_count > 0).select(
        "column_name",
        missing_count,
        (100 * missing_count / (missing_count + F.col("present_count"))).alias(
            "missing_percent"
        ),
        F.row_number()
        .over(Window.orderBy(missing_count.desc(), "column_name"))
        .alias("place"),
    )
