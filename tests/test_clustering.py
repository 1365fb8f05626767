"""Tests for k-means customer segmentation and cluster-based risk labels."""

import numpy as np
import pytest

from riskspark.models.clustering import cluster_customers, sweep_cluster_counts
from riskspark.operators.segments import segment_profiles
from riskspark.plans.labelling import compare_labels, label_by_cluster
from riskspark.queries import labels
from riskspark.schema import RFM
from riskspark.sources.tables import read_table, create_small_df, table_path
from tests.support import (
    LABELLED_SCHEMA,
    assert_same_rows,
    collect_by_key,
    create_transactions_df,
)


def create_customers_df(spark, points):
    return create_small_df(
        spark, [(i, *point, 0) for i, point in enumerate(points)], LABELLED_SCHEMA
    )


def standardise_features(pdf):
    points = pdf[list(RFM)].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def find_min_inertia(points, k, n_init=40):
    """Return the lowest inertia across ``n_init`` k-means runs with k-means++ initialisation."""
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(25):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        min_inertia = min(
            min_inertia, squared_distances(points, centroids).min(axis=1).sum()
        )
    return min_inertia


def assert_good_clustering(pdf):
    points = standardise_features(pdf)
    assignments = pdf.cluster.to_numpy()
    sq_distances = squared_distances(
        points, [points[assignments == cluster].mean(axis=0) for cluster in range(3)]
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 1.1 * find_min_inertia(points, 3)
    return np.sqrt(assigned_sq_distances)


def test_recovers_synthetic_clusters_ordered_by_risk(spark):
    rng = np.random.default_rng(0)
    centroids = [(170, 2, 100.0), (40, 30, 5000.0), (3, 90, 20000.0)]
    points = [
        (r + int(rng.integers(3)), f, m + rng.random())
        for r, f, m in centroids
        for _ in range(30)
    ]
    clustering = cluster_customers(
        create_customers_df(spark, [*points, (None, 1, 1.0), (1, 1, float("nan"))])
    )
    actual = {
        key: (row.cluster, row.is_high_risk)
        for key, row in collect_by_key(clustering.labels).items()
    }
    assert actual == {
        customer_id: (customer_id // 30, int(customer_id < 30))
        for customer_id in range(90)
    }
    profiles_df = clustering.profiles.select("cluster", "customers", "is_riskiest")
    assert_same_rows(
        profiles_df.collect(), [(0, 30, True), (1, 30, False), (2, 30, False)]
    )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    two_points_df = create_customers_df(spark, [(1, 5, 0.1)] * 7 + [(9, 5, 0.3)] * 2)
    result_df = (
        cluster_customers(two_points_df, starts=2)
        .customers.groupBy("recency", "cluster")
        .max("distance")
    )
    assert_same_rows(result_df.collect(), [(1, 1, 0.0), (9, 0, 0.0)])
    sweep_df = sweep_cluster_counts(two_points_df, [2, 3], starts=1)
    assert_same_rows(sweep_df.collect(), [(2, 9, 18.0, 0.0, 1.0, [7, 2])])
    assert sweep_cluster_counts(
        two_points_df.where("recency = 1"), [2], starts=1
    ).isEmpty()
    empty_clustering = cluster_customers(two_points_df.limit(0))
    assert empty_clustering.customers.isEmpty() and empty_clustering.profiles.isEmpty()


def test_cluster_label_flags_least_engaged_cluster(spark, data_dir):
    labels_pdf = labels.cluster_label(spark, data_dir).toPandas()
    assert_good_clustering(labels_pdf)
    cluster_means = labels_pdf.groupby("cluster")[list(RFM)].mean()
    risk_scores = (cluster_means / cluster_means.max()) @ [1, -1, -1]
    assert (
        labels_pdf.is_high_risk == (labels_pdf.cluster == risk_scores.idxmax())
    ).all()
    (riskiest,) = labels.riskiest_cluster(spark, data_dir).collect()
    assert (riskiest.risk_score, riskiest.share) == pytest.approx(
        (risk_scores.max(), labels_pdf.is_high_risk.mean())
    )


def test_distances_and_profiles_match_cluster_assignments(spark, data_dir):
    customers_df = read_table(spark, data_dir, "labelled_customers").dropna()
    clustered_pdf = (
        labels.rfm_clusters(spark, data_dir)
        .join(customers_df, "customer_id", "full")
        .toPandas()
    )
    np.testing.assert_allclose(
        clustered_pdf.distance, assert_good_clustering(clustered_pdf), atol=1e-9
    )
    profiles_pdf = (
        labels.cluster_profiles(spark, data_dir).orderBy("cluster").toPandas()
    )
    assert (
        profiles_pdf.risk_score.is_monotonic_decreasing
        and profiles_pdf.customers.sum() == len(clustered_pdf)
    )
    np.testing.assert_allclose(
        profiles_pdf.filter(like="mean_"),
        clustered_pdf.groupby("cluster")[list(RFM)].mean(),
    )


def test_sweep_inertia_is_close_to_reference_for_every_k(spark, data_dir):
    points = standardise_features(
        read_table(spark, data_dir, "labelled_customers").dropna().toPandas()
    )
    results_by_k = collect_by_key(labels.cluster_count_sweep(spark, data_dir), "k")
    assert set(results_by_k) == set(range(2, 9))
    for k, row in results_by_k.items():
        assert row.inertia <= 1.25 * find_min_inertia(points, k)
        assert row.explained == pytest.approx(1 - row.inertia / (points**2).sum())
        assert row.cluster_sizes == sorted(row.cluster_sizes, reverse=True)
        assert (len(row.cluster_sizes), sum(row.cluster_sizes)) == (k, len(points))


def test_compare_labels_cross_tabulates_customers_with_timestamps(
    spark, small_data_dir, tmp_path
):
    output = compare_labels(spark, table_path(small_data_dir, "payments"), tmp_path)
    expected_df = labels.training_dataset(spark, small_data_dir).dropna()
    labels_df = output.read("labels")
    assert_same_rows(
        labels_df.select("customer_id", "behaviour_flag").collect(),
        expected_df.drop(*RFM).collect(),
    )
    crosstab_df = (
        output.read("agreement")
        .where("customers > 0")
        .select("behaviour_flag", "cluster_flag", "customers")
    )
    assert_same_rows(
        crosstab_df.collect(),
        labels_df.groupBy("behaviour_flag", "cluster_flag").count().collect(),
    )


def test_labelling_requires_at_least_three_customers(spark, tmp_path):
    transactions_df = create_transactions_df(
        spark, (1, 1.0, "2024-01-01"), (2, 2.0, "2024-01-05"), (3, 3.0, None)
    )
    transactions_df.write.parquet(str(tmp_path / "log"))
    with pytest.raises(ValueError, match="3 or more customers"):
        label_by_cluster(spark, tmp_path / "log", tmp_path / "out")


def test_segment_profiles_ignore_features_with_zero_max_and_break_ties_by_segment(
    spark,
):
    rows = [
        ("b", 0, 1, 0.0),
        ("a", 0, 1, 0.0),
        ("c", 0, 2, 0.0),
        (None, 9, 9, 9.0),
        ("d", None, 1, 1.0),
    ]
    customers_df = create_small_df(
        spark,
        rows,
        "segment string, recency bigint, frequency bigint, monetary_total double",
    )
    profiles_df = segment_profiles(customers_df, "segment").select(
        "segment", "risk_score", "is_riskiest"
    )
    assert_same_rows(
        profiles_df.collect(),
        [("a", -0.5, True), ("b", -0.5, False), ("c", -1.0, False)],
    )
    assert segment_profiles(customers_df.limit(0), "segment").isEmpty()
