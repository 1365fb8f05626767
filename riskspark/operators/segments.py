"""Profiling of customer segments and risk scoring based on their engagement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.values import ratio_or_zero
from riskspark.operators.validation import drop_incomplete_rows
from riskspark.schema import RFM
from riskspark.sources.scratch import materialise

MEAN_COLUMNS = ("mean_recency", "mean_frequency", "mean_monetary")


def segment_profiles(customers: DataFrame, segment_column: str) -> DataFrame:
    """Return each segment's customer count, feature means, ``risk_score`` and ``is_riskiest`` flag.

    The score is mean recency minus mean frequency and mean monetary value, each normalised by its
    maximum across segments. Ties go to the first segment in sort order. Customers with a missing
    segment or feature are excluded.
    """
    means = (F.avg(feature).alias(name) for feature, name in zip(RFM, MEAN_COLUMNS))
    profiles = materialise(
        drop_incomplete_rows(customers, [segment_column, *RFM])
        .groupBy(segment_column)
        .agg(F.count("*").alias("customers"), *means)
    )
    max_means = profiles.agg(*map(F.max, MEAN_COLUMNS)).first()
    recency, frequency, monetary = (
        ratio_or_zero(F.col(name), F.lit(max_mean))
        for name, max_mean in zip(MEAN_COLUMNS, max_means)
    )
    scored = profiles.withColumn("risk_score", recency - frequency - monetary)
    riskiest_segment = (
        scored.orderBy(F.desc("risk_score"), segment_column)
        .limit(1)
        .select(segment_column)
        .scalar()
    )
    return scored.withColumn("is_riskiest", F.col(segment_column) == riskiest_segment)
