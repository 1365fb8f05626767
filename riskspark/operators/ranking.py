"""Running totals over groups that are too large for one task.

A window partitioned only by group processes each group in a single task. This module splits each
group into ordered *range buckets*, runs the window within each bucket, and adds the totals of the
preceding buckets as an offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.values import array_literal
from riskspark.sources.scratch import materialise

RANGE_BUCKET = "_slice"
ON_BOUNDARY = "_on_edge"
RANGE_BUCKETS_PER_PARTITION = 4
MAX_RANGE_BUCKETS = 4096


def with_bin_index(
    df: DataFrame, column: str, cuts: Sequence[float], output_column: str
) -> DataFrame:
    """Add a 0-based bin index: the number of ascending ``cuts`` below the column's value, found by binary search."""
    if not cuts:
        return df.withColumn(output_column, F.when(F.col(column).isNotNull(), 0))
    splits = [-math.inf, *(math.nextafter(cut, math.inf) for cut in cuts), math.inf]
    binned = Bucketizer(
        splits=splits, inputCol=column, outputCol=output_column
    ).transform(df)
    return binned.withColumn(output_column, F.col(output_column).cast("int"))


def bucket_by_value(df: DataFrame, column: str, mark_edges: bool = False) -> DataFrame:
    """Assign rows to range buckets of roughly equal size, in ascending order of a numeric column.

    Equal values share a bucket, so aggregate them before ranking. This costs one scan.

    ``mark_edges`` also adds ``ON_BOUNDARY``: whether the row's value equals its bucket's upper boundary. Any value far
    too frequent for one bucket becomes a boundary, so aggregating only those rows is enough to prevent skew.
    """
    num_buckets = min(
        MAX_RANGE_BUCKETS,
        RANGE_BUCKETS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    bounds = sorted(set(filter(math.isfinite, quantiles)))
    bucketed = with_bin_index(df, column, bounds, RANGE_BUCKET)
    if not mark_edges:
        return bucketed
    return bucketed.withColumn(
        ON_BOUNDARY,
        F.get(array_literal(bounds, "double"), RANGE_BUCKET).eqNullSafe(F.col(column)),
    )


def bucket_by_order(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Assign range buckets for an arbitrary sort order. This costs a range shuffle and materialises the result."""
    return materialise(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            RANGE_BUCKET, F.spark_partition_id()
        )
    )


def running_totals(
    bucketed: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's cumulative sum through the current row, ``<name>``, and its group total, ``<name>_total``.

    The range buckets must ascend with ``order_by``, and group keys must not be null.
    """
    keys = [*group_keys, RANGE_BUCKET]
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        bucketed.groupBy(*keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            *keys,
            *(
                (
                    F.sum(name).over(group_window.orderBy(RANGE_BUCKET)) - F.col(name)
                ).alias(f"_{name}_offset")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(expr).over(running_window) + F.col(f"_{name}_offset")
        for name, expr in measures.items()
    }
    return (
        bucketed.join(offsets, keys)
        .withColumns(totals)
        .drop(RANGE_BUCKET, *(f"_{name}_offset" for name in measures))
    )
