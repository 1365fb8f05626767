"""Exact quantiles at scale, without sorting or shuffling the input rows.

Spark's ``percentile`` collects every distinct value in one task. This module locates each target
position by iterative histogram refinement instead. The first scan counts values in log-scale buckets
about 6% wide; each later scan splits only the ranges that contain a target position, until each has a
single distinct value. Only histogram cells are shuffled, and after the first scan only one row per
position is collected. Two or three scans typically cover all columns and positions. Skew is not a
problem: even a value in a third of the rows is resolved as soon as it is the only value in its cell.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.values import array_literal, number
from riskspark.sources.tables import create_small_df

CELLS_PER_SCAN = 65_536
MIN_CELLS_PER_RANGE = 512

# Natural logarithms of finite doubles lie within +/-750, so there are fewer than 50,000 buckets.
_LOG_LIMIT = 750
_BUCKETS_PER_LOG_UNIT = 16


class OrderStatistics(NamedTuple):
    """A column's value count and its values at the requested 0-based positions in ascending sort order."""

    size: int
    at: dict[int, float]


class _ValueRange(NamedTuple):
    """A range of ``size`` column values from ``low`` to ``high``, beginning at sorted position ``start``."""

    column: str
    band: int | None
    low: float
    high: float
    start: int
    size: int

    def offsets(self, positions: Iterable[int]) -> list[int]:
        """Return the positions that fall within this range, as offsets from its start."""
        return [
            position - self.start
            for position in positions
            if 0 <= position - self.start < self.size
        ]


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[int], Iterable[int]],
    weight: str | None = None,
) -> dict[str, OrderStatistics]:
    """Return each column's values at sorted positions ``positions_fn(n)``, where n is its non-null, non-NaN count.

    ``weight`` names a column of positive integer frequency weights: the number of rows each row represents.
    """
    if not columns:
        return {}
    ranges = _compute_initial_ranges(df, columns, weight)
    sizes = {
        name: sum(bucket.size for bucket in ranges if bucket.column == name)
        for name in columns
    }
    target_positions = {
        name: set(positions_fn(size)) for name, size in sizes.items() if size
    }
    order_stats = {name: OrderStatistics(size, {}) for name, size in sizes.items()}
    while ranges:
        unresolved = {}
        for bucket in ranges:
            offsets = bucket.offsets(target_positions[bucket.column])
            if bucket.low == bucket.high:
                order_stats[bucket.column].at.update(
                    {bucket.start + offset: bucket.low for offset in offsets}
                )
            elif offsets:
                unresolved[bucket] = offsets
        ranges = _refine_ranges(df, unresolved, weight) if unresolved else []
    return order_stats


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles using linear interpolation at position ``level * (n - 1)``.

    The quantiles are ``None`` for a column with no values.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"Quantile levels must lie from 0 to 1, not {list(levels)}")

    def get_positions(n: int) -> list[Fraction]:
        return [Fraction(str(level)) * (n - 1) for level in levels]

    def get_bounding_positions(n: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(n)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, pos: Fraction) -> float | None:
        if not stats.size:
            return None
        lower = stats.at[math.floor(pos)]
        upper = stats.at[math.ceil(pos)]
        return lower if lower == upper else lower + (upper - lower) * float(pos % 1)

    order_stats = order_statistics(df, columns, get_bounding_positions, weight)
    return {
        name: [interpolate(stats, pos) for pos in get_positions(stats.size)]
        for name, stats in order_stats.items()
    }


def equal_frequency_cuts(
    df: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> dict[str, dict[int, list[float]]]:
    """Compute the upper cut points of approximately equal-frequency bins for each column and bin count k.

    The cut points are the distinct values at positions ``floor(j * (n - 1) / k)``. The maximum is
    excluded, so ties merge bins but never produce an empty one.
    """

    def get_positions(n: int, num_bins: int) -> list[int]:
        return [j * (n - 1) // num_bins for j in range(1, num_bins + 1)] if n else []

    order_stats = order_statistics(
        df, columns, lambda n: {pos for k in bin_counts for pos in get_positions(n, k)}
    )
    return {
        name: {
            k: sorted({stats.at[pos] for pos in get_positions(stats.size, k)})[:-1]
            for k in bin_counts
        }
        for name, stats in order_stats.items()
    }


def _values(df: DataFrame, columns: Sequence[str], weight: str | None) -> DataFrame:
    """Unpivot the columns and assign each value a signed log-scale bucket, ``band``, which is null for zero."""
    unpivoted = df.select(
        F.posexplode(F.array(*map(number, columns))).alias("column_no", "value"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    magnitude = f"(least(ln(abs(value)), {_LOG_LIMIT}) + {_LOG_LIMIT}) * {_BUCKETS_PER_LOG_UNIT}"
    return unpivoted.filter("value IS NOT NULL").withColumn(
        "band", F.expr(f"int(floor(signum(value) * {magnitude}))")
    )


def _range_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("size"),
    ]


def _compute_initial_ranges(
    df: DataFrame, columns: Sequence[str], weight: str | None
) -> list[_ValueRange]:
    """Return one range per non-empty log-scale bucket of each column."""
    histogram = (
        _values(df, columns, weight)
        .groupBy("column_no", "band")
        .agg(*_range_aggregates())
    )
    ranges, starts = [], [0] * len(columns)
    for column_index, band, low, high, size in sorted(
        histogram.collect(), key=lambda row: row.low
    ):
        ranges.append(
            _ValueRange(
                columns[column_index], band, low, high, starts[column_index], size
            )
        )
        starts[column_index] += size
    return ranges


def _refine_ranges(
    df: DataFrame, offsets: Mapping[_ValueRange, Sequence[int]], weight: str | None
) -> list[_ValueRange]:
    """Split the ranges in one scan of only their columns, and return the subranges containing the target offsets."""
    ranges = list(offsets)
    columns = sorted({r.column for r in offsets})
    bounds = create_small_df(
        df.sparkSession,
        [
            (i, columns.index(r.column), r.band, r.low, r.high, r.size)
            for i, r in enumerate(ranges)
        ],
        "range_no int, column_no int, band int, low double, high double, size bigint",
    )
    num_cells = max(MIN_CELLS_PER_RANGE, CELLS_PER_SCAN // len(ranges))
    cell_key = F.expr(
        f"if(size <= {num_cells}, value, floor((value - low) / (high - low) * {num_cells}))"
    )
    subranges = (
        _values(df, columns, weight)
        .join(F.broadcast(bounds), ["column_no", "band"])
        .filter("value BETWEEN low AND high")
        .groupBy("range_no", cell_key)
        .agg(*_range_aggregates())
        .withColumn(
            "start",
            F.sum("size").over(Window.partitionBy("range_no").orderBy("low"))
            - F.col("size"),
        )
        .withColumn(
            "wanted",
            array_literal(list(offsets.values()), "array<bigint>")[F.col("range_no")],
        )
        .filter("exists(wanted, offset -> offset >= start AND offset < start + size)")
    )
    return [
        ranges[i]._replace(low=low, high=high, start=ranges[i].start + start, size=size)
        for i, low, high, start, size in subranges.select(
            "range_no", "low", "high", "start", "size"
        ).collect()
    ]
