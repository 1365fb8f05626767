"""Tests for exact quantiles, running totals and skew-safe joins against brute-force results."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskspark.operators import quantiles, ranking, skew
from riskspark.sources.tables import create_small_df
from tests.support import assert_same_rows, assert_same_table

QUANTILE_LEVELS = (0, 0.25, 0.5, 0.7, 0.75, 1)


def create_numeric_df(spark, **columns):
    return create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def test_quartiles_interpolate_and_skip_missing_values(spark):
    df = create_numeric_df(
        spark, x=[1.0, 2.0, None, 3.0, float("nan"), 10.0], nothing=[None] * 6
    )
    actual = quantiles.exact_quantiles(df, ["x", "nothing"], [0.25, 0.5, 0.75])
    assert actual == {"x": [1.75, 2.5, 4.75], "nothing": [None] * 3}


@pytest.mark.parametrize("cells", [quantiles.CELLS_PER_SCAN, 1])
def test_quantiles_of_extreme_distributions_are_exact_regardless_of_cells_per_scan(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", cells)
    monkeypatch.setattr(quantiles, "MIN_CELLS_PER_RANGE", 16)
    rng = np.random.default_rng(1)
    columns = {
        "signed_tail": rng.standard_cauchy(5000),
        "one_hot_value": np.where(
            rng.random(5000) < 0.6, 7.0, rng.normal(7, 1e-3, 5000)
        ),
        "narrow": 1e9 + rng.random(5000) * 1e-3,
        "every_magnitude": rng.choice([-1, 0, 1], 5000)
        * 10.0 ** rng.uniform(-320, 300, 5000),
    }
    actual = quantiles.exact_quantiles(
        create_numeric_df(spark, **columns), list(columns), QUANTILE_LEVELS
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-11, abs=0
        ), name


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.floats(allow_nan=False), st.integers(1, 4)),
        min_size=1,
        max_size=30,
    )
)
def test_weighted_order_statistics_match_repeated_rows(spark, rows):
    df = create_small_df(spark, rows, "x double, copies int")
    stats = quantiles.order_statistics(df, ["x"], range, weight="copies")["x"]
    assert [stats.at[position] for position in range(stats.size)] == sorted(
        x for x, n in rows for _ in range(n)
    )


def test_cut_points_are_deduplicated_and_exclude_maximum(spark):
    df = create_numeric_df(
        spark,
        x=[1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 9.0, 9.0, 9.0],
        constant=[4.0] * 9,
        nothing=[None] * 9,
    )
    cuts = quantiles.equal_frequency_cuts(df, df.columns, [2, 4])
    assert cuts == {
        "x": {2: [2.0], 4: [1.0, 2.0]},
        "constant": {2: [], 4: []},
        "nothing": {2: [], 4: []},
    }


def test_quantile_levels_outside_unit_interval_are_rejected(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        quantiles.exact_quantiles(create_numeric_df(spark, x=[1.0]), ["x"], [70])


def test_running_totals_accumulate_across_range_buckets(spark):
    df = spark.range(400).select(
        (F.col("id") % 2).alias("group"), F.col("id").cast("double").alias("x")
    )
    bucketed_df = ranking.bucket_by_value(df, "x")
    assert (
        bucketed_df.groupBy(ranking.RANGE_BUCKET).count().agg(F.max("count")).first()[0]
        < 30
    )
    totals_df = ranking.running_totals(
        bucketed_df, ["group"], [F.col("x")], {"sum": F.col("x")}
    )
    expected = [
        (group, float(x), float(running_total), float(sum(range(group, 400, 2))))
        for group in (0, 1)
        for x, running_total in zip(
            range(group, 400, 2), accumulate(range(group, 400, 2))
        )
    ]
    assert_same_rows(
        totals_df.select("group", "x", "sum", "sum_total").collect(), expected
    )


@pytest.fixture(scope="module")
def facts(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 1)
        .when(row_id % 10 == 1, None)
        .when(row_id % 50 == 2, 2)
        .otherwise(row_id)
    )
    return spark.range(3000).select(key.alias("key"), (row_id % 7).alias("value"))


def test_hot_key_counts_are_exact(facts):
    counts = Counter(row.key for row in facts.collect() if row.key is not None)
    expected = [
        (key, count, counts.total())
        for key, count in counts.items()
        if count >= 0.01 * counts.total()
    ]
    assert len(expected) == 2
    assert_same_rows(skew.find_hot_keys(facts, "key", 0.01).collect(), expected)
    assert skew.find_hot_keys(facts.limit(0), "key", 0.01).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_matches_plain_join_and_avoids_hot_key_skew(
    spark, facts, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "HOT_KEY_SHARE", 0.01)
    lookup_df = spark.range(1, 3000, 2).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    assert not skew.can_broadcast(lookup_df)
    joined_df = skew.lookup_join(facts, lookup_df, "key", how)
    assert_same_table(joined_df, facts.join(lookup_df, "key", how))
    partitions_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 1")
        .select("task")
        .distinct()
    )
    assert partitions_df.count() == facts.rdd.getNumPartitions()
