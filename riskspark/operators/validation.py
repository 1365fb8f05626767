"""Input validation that fails fast with actionable error messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from riskspark.schema import LABEL, RFM, TIME


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any missing columns. If required, the time column must also be a timestamp."""
    columns = list(dict.fromkeys(columns))
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_columns)}"
        )
    if TIME in columns:
        time_type = df.schema[TIME].dataType
        if not isinstance(time_type, (TimestampNTZType, TimestampType)):
            raise ValueError(
                f"{TIME} must be a timestamp, not {time_type.simpleString()}"
            )


def require_non_empty(df: DataFrame, description: str) -> None:
    """Raise ``ValueError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise ValueError(f"The input holds no {description}")


def count_labels(customers: DataFrame, at_least: int = 0) -> tuple[int, int]:
    """Return the customer counts for labels 0 and 1.

    Raises ``ValueError`` if any other label is present, or if either class has fewer than ``at_least`` customers.
    """
    require_columns(customers, [LABEL])
    label = F.col(LABEL)
    low_risk, high_risk, total_rows = customers.agg(
        F.count_if(label == 0), F.count_if(label == 1), F.count("*")
    ).first()
    if low_risk + high_risk < total_rows:
        raise ValueError(
            f"{LABEL} must be 0 or 1, but is not in {total_rows - low_risk - high_risk} rows"
        )
    if min(low_risk, high_risk) < at_least:
        raise ValueError(
            f"Both labels need {at_least} or more customers; found {low_risk} low-risk and {high_risk} high-risk"
        )
    return low_risk, high_risk


def drop_incomplete_rows(df: DataFrame, features: Sequence[str] = RFM) -> DataFrame:
    """Drop rows in which any feature is null or NaN."""
    require_columns(df, features)
    return df.dropna(subset=list(features))
