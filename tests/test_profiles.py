"""Tests for table profiling on edge-case columns and the accuracy of approximate statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators.profile import (
    categorical,
    columns,
    correlation,
    fraud,
    numeric,
)
from riskspark.plans.profiling import write_profile
from riskspark.queries import profiles
from riskspark.sources.tables import read_table, create_small_df, table_path
from tests.support import assert_same_rows, collect_by_key, create_transactions_df

NAN = float("nan")


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        (1.0, 0.1, None, 4, ""),
        (2.0, 0.1, NAN, None, None),
        (3.0, 0.1, None, None, "a"),
        (10.0, 0.1, NAN, None, "A"),
        (NAN, 0.1, None, None, "a"),
    ]
    schema = "`x.y` double, constant double, nothing double, single int, text string"
    return create_small_df(spark, rows, schema).repartition(3)


def test_statistics_for_regular_constant_empty_and_single_value_columns(awkward):
    stats = collect_by_key(
        numeric.describe(awkward, list(numeric.STATISTICS)), "column_name"
    )
    assert [stats["x.y"][name] for name in numeric.BOX_PLOT_STATS] == [
        1.75,
        2.5,
        4.75,
        1.0,
        4.75,
        1,
    ]
    assert stats["x.y"]["skew"] == pytest.approx(1.763633)
    assert stats["x.y"]["outlier_percent"] == 20.0
    assert (
        stats["constant"]["std"],
        stats["constant"]["skew"],
        stats["constant"]["outlier_count"],
    ) == (0.0, 0.0, 0)
    assert (
        stats["single"]["median"],
        stats["single"]["std"],
        stats["single"]["skew"],
    ) == (4.0, None, None)
    non_null = {
        name: value
        for name, value in stats["nothing"].asDict().items()
        if value is not None
    }
    assert non_null == {
        "column_name": "nothing",
        "present_count": 0,
        "outlier_count": 0,
        "outlier_percent": 0.0,
    }


def test_outliers_are_strictly_outside_iqr_bounds(spark):
    values = (-3.0, -2.0, 1.0, 1.0, 2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 7.0, 7.0, NAN)
    df = create_small_df(spark, [(x,) for x in values], "x double")
    expected = [(-3.0, "low", -2.0), (7.0, "high", 6.0), (7.0, "high", 6.0)]
    assert_same_rows(numeric.outlier_rows(df, "x").collect(), expected)


def test_histograms_include_maximum_and_widen_zero_width_ranges(awkward):
    bins = numeric.histogram(awkward).toPandas()
    assert bins.groupby("column_name").size().to_dict() == {
        "x.y": 30,
        "constant": 30,
        "single": 30,
    }
    assert bins.groupby("column_name").row_count.sum().to_dict() == {
        "x.y": 4,
        "constant": 5,
        "single": 1,
    }
    non_empty_bins = bins[bins.row_count > 0].groupby("column_name").bin_no.agg(sorted)
    assert (non_empty_bins["x.y"], non_empty_bins["single"]) == ([1, 4, 7, 30], [16])
    assert numeric.histogram(
        awkward, numeric.column_ranges(awkward, ["nothing"])
    ).isEmpty()


def test_nan_counts_as_missing_but_empty_string_does_not(awkward):
    assert_same_rows(
        columns.rank_missing_columns(columns.completeness_counts(awkward)).collect(),
        [
            ("nothing", 5, 100.0, 1),
            ("single", 4, 80.0, 2),
            ("text", 1, 20.0, 3),
            ("x.y", 1, 20.0, 4),
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, -1.0, 5.0),
        (2.0, 4.0, -2.0, 5.0),
        (4.0, 8.0, -4.0, None),
        (NAN, 1.0, 9.0, 6.0),
    ]
    df = create_small_df(spark, rows, "a double, b double, c double, d double")
    matrix_df = correlation.correlation_matrix(df)
    actual = matrix_df.toPandas().pivot(
        index="column_a", columns="column_b", values="r"
    )
    np.testing.assert_allclose(actual, df.toPandas().corr())
    top_pairs = [
        (row.column_a, row.column_b)
        for row in correlation.strong_pairs(matrix_df).orderBy("place").collect()
    ]
    assert top_pairs[:2] == [("c", "d"), ("d", "c")] and top_pairs[-2:] == [
        ("a", "c"),
        ("c", "a"),
    ]
    assert ("a", "b") not in top_pairs


def test_value_counts_respect_cardinality_and_top_n_limits(spark):
    sizes = (10, 11, 20, 21, 500)
    df = spark.range(1000).select(
        *((F.col("id") % size).cast("string").alias(f"c{size}") for size in sizes)
    )
    df = df.withColumn("nothing", F.lit(None).cast("string"))
    assert {
        row.column_name for row in categorical.low_cardinality_counts(df, 10).collect()
    } == {"c10"}
    ranked_df = categorical.top_categories(categorical.low_cardinality_counts(df, 20))
    top_values = (
        ranked_df.orderBy("place").toPandas().groupby("column_name").category.agg(list)
    )
    assert set(top_values.index) == {"c10", "c11", "c20"}
    assert top_values["c20"] == sorted(map(str, range(20)))[:10]
    assert dict(categorical.cardinality(df).collect()) == {
        **{f"c{size}": size for size in sizes},
        "nothing": 0,
    }
    assert categorical.low_cardinality_counts(df, 10, ["c500"]).isEmpty()


def test_amount_bands_are_exact_at_powers_of_ten(spark):
    amounts = (0.0, -0.99, 1.0, 999.9999999999999, -1000.0, 1e15, NAN)
    df = create_transactions_df(
        spark,
        *((1, amount, None, {"fraud_result": 0}) for amount in amounts),
        (1, 50.0, None),
    )
    bands_df = fraud.fraud_by_amount_band(df).select(
        "band_low", "row_count", "fraud_share"
    )
    expected = [
        (0.0, 2, None),
        (1.0, 1, None),
        (100.0, 1, None),
        (1e3, 1, None),
        (1e15, 1, None),
    ]
    assert_same_rows(bands_df.collect(), expected)


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir):
    payments = read_table(spark, data_dir, "payments").toPandas()
    for row in profiles.profile_quartiles_approx(spark, data_dir).collect():
        values = payments[row.column_name].dropna()
        assert (row.present_count, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for level, estimate in zip(numeric.QUARTILES, (row.q1, row.median, row.q3)):
            assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


def test_approximate_cardinalities_are_within_tolerance(spark, data_dir, awkward):
    payments = read_table(spark, data_dir, "payments").toPandas()
    estimates = profiles.profile_cardinality_approx(spark, data_dir).collect()
    assert len(estimates) == 9
    for row in estimates:
        assert row.present_count == payments[row.column_name].count()
        assert row.distinct_estimate == pytest.approx(
            payments[row.column_name].nunique(), rel=0.03
        )
    small_df = awkward.withColumn("no_text", F.lit(None).cast("string"))
    assert_same_rows(
        categorical.approximate_cardinality(small_df).collect(),
        [("text", 4, 3), ("no_text", 0, 0)],
    )


def test_report_contains_all_tables_and_summary(spark, small_data_dir, tmp_path):
    report = write_profile(spark, table_path(small_data_dir, "payments"), tmp_path)
    queries_by_table = {
        "histograms": profiles.profile_histogram,
        "outliers": profiles.profile_outliers,
        "missing": profiles.profile_missing,
        "top_values": profiles.top_categories,
        "concentration": profiles.profile_concentration,
        "correlations": profiles.profile_correlation,
        "strong_pairs": profiles.top_correlations,
        "headline": profiles.profile_headline,
    }
    for name, query in queries_by_table.items():
        assert_same_rows(
            report.read(name).collect(), query(spark, small_data_dir).collect()
        )
    topics = [
        line.partition(":")[0] for line in report.read_text("summary.txt").splitlines()
    ]
    assert topics == [
        "Size",
        "Fraud",
        "Amounts",
        "Concentration",
        "Concentration",
        "Concentration",
    ]


def test_profile_handles_empty_input(spark, tmp_path):
    create_transactions_df(spark).write.parquet(str(tmp_path / "log"))
    report = write_profile(spark, tmp_path / "log", tmp_path / "report")
    assert {row.present_count for row in report.read("columns").collect()} == {0}
    assert report.read("correlations").count() == 25
    assert "median unknown" in report.read_text("summary.txt")
