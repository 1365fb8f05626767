"""Tests for forest training, serialization and scoring, checked against node-by-node reference traversals."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from riskspark.functions.values import feature_vector
from riskspark.models import forest as forests
from riskspark.models import forest_training
from riskspark.models.forest import Forest, forest_size
from riskspark.models.forest_training import (
    BINS,
    UNLIMITED,
    ForestSettings,
    FittedForest,
    fit_forest,
)
from riskspark.models.runs import open_registry
from riskspark.models.scoring import EFFECT_COLUMNS, feature_importance
from riskspark.models.trees import LEAF, NODES_TYPE, LeafValueAggregator, Trees
from riskspark.models.tuning import cross_validate
from riskspark.schema import RFM
from riskspark.sources.tables import create_small_df
from tests.support import collect_by_key, labelled_customers


@pytest.fixture(scope="module")
def grown(spark):
    customers_df = labelled_customers(spark, 300)
    points = customers_df.select(*RFM).toPandas().to_numpy(float)
    return (
        FittedForest.fit(
            customers_df, ForestSettings(6, UNLIMITED), RFM, seed=0, max_rows=300
        ),
        points,
    )


def path(nodes, row):
    """Return the nodes on a row's decision path through a stored tree."""
    visited = [nodes[0]]
    while (node := visited[-1]).feature is not None:
        visited.append(
            nodes[
                (
                    node.left_node
                    if row[node.feature] <= node.threshold
                    else node.right_node
                )
            ]
        )
    return visited


@pytest.mark.parametrize(
    "limits",
    [(6, UNLIMITED, 2), (4, 3, 2), (6, UNLIMITED, 20), (2, 5, 8), (6, 1, 1000)],
)
def test_pruning_stops_traversal_at_configured_limits(grown, limits):
    (forest, points), settings = grown, ForestSettings(*limits)
    trees, expected = forest.trees, []
    for root in trees.roots[: settings.trees]:
        for point in points:
            node, depth = root, 0
            while (
                trees.feature[node] != LEAF
                and depth < settings.depth_limit
                and forest.rows[node] >= limits[2]
            ):
                node = trees.children[
                    node, int(point[trees.feature[node]] > trees.threshold[node])
                ]
                depth = depth + 1
            expected.append(node)
    pruned_trees = forest.cut_back(settings)
    assert pruned_trees.leaves(points).ravel().tolist() == expected
    assert (
        trees.stops(pruned_trees)[trees.leaves(points)[: settings.trees]]
        .ravel()
        .tolist()
        == expected
    )


def test_leaf_aggregator_caches_by_cell_and_matches_per_point_traversal(
    grown, monkeypatch
):
    forest, points = grown
    trees = forest.trees
    traversal_counts = []
    original_leaves = Trees.leaves
    boundary_points = np.column_stack(
        [np.resize(trees.cuts(feature), 100) for feature in range(len(RFM))]
    )
    points = np.vstack(
        [
            [np.nan] * 3,
            [np.inf] * 3,
            [-np.inf] * 3,
            boundary_points,
            boundary_points + 1e-6,
            points,
        ]
    )
    expected = trees.probability[trees.leaves(points)].sum(axis=0)

    def spy_leaves(self, batch):
        traversal_counts.append(len(batch))
        return original_leaves(self, batch)

    monkeypatch.setattr(Trees, "leaves", spy_leaves)
    aggregator = LeafValueAggregator(trees, [trees.probability], len(RFM))
    np.testing.assert_array_equal(
        aggregator.at(points.repeat(5, axis=0)), [expected.repeat(5)]
    )
    np.testing.assert_array_equal(aggregator.at(points), [expected])
    assert traversal_counts[0] <= len(points) and traversal_counts[1] == 0


def test_trees_round_trip_through_arrow(grown):
    forest, points = grown
    trees = forest.cut_back(ForestSettings(4, 7, 5))
    restored = Trees.from_arrow(pa.chunked_array([trees.to_arrow(RFM)]), RFM)
    np.testing.assert_array_equal(
        restored.probability[restored.leaves(points)],
        trees.probability[trees.leaves(points)],
    )


# Synthetic trees with deliberately corrupted root nodes.
@pytest.mark.parametrize(
    "root",
    [("age", 1.0, 1, 2, 0.5), ("recency", 1.0, 0, 2, 0.5), ("recency", 1.0, 1, 3, 0.5)],
)
def test_corrupted_tree_is_rejected(spark, root):
    leaf = (None, None, None, None, 0.5)
    with pytest.raises(ValueError, match="saved tree"):
        Forest(
            create_small_df(
                spark, [(1, [root, leaf, leaf])], f"tree_id bigint, nodes {NODES_TYPE}"
            )
        )


@pytest.fixture(scope="module")
def forest(spark):
    return fit_forest(
        labelled_customers(spark, 1500), ForestSettings(trees=25, max_depth=6)
    )


def test_scores_and_feature_contributions_match_reference_traversal(spark, forest):
    trees = [row.nodes for row in forest.trees.collect()]
    assert len(trees) == 25
    customers_df = labelled_customers(spark, 50, seed=1)
    for row in forest.explain(
        forest.score(customers_df, "score"), EFFECT_COLUMNS
    ).collect():
        paths = [path(nodes, row) for nodes in trees]
        assert (
            row.score
            == pytest.approx(
                np.mean([tree_path[-1].probability for tree_path in paths])
            )
            == row.probability
        )
        edges = [
            edge
            for tree_path in paths
            for edge in zip(tree_path, tree_path[1:])
            if edge[0].feature == "recency"
        ]
        assert row.recency_effect == pytest.approx(
            sum(child.probability - parent.probability for parent, child in edges) / 25
        )


def test_missing_feature_yields_null_score(spark, forest):
    incomplete_df = create_small_df(
        spark,
        [(None, 1.0, 1.0), (1.0, 1.0, float("nan"))],
        " double, ".join(RFM) + " double",
    )
    assert [row.probability for row in forest.score(incomplete_df).collect()] == [
        None,
        None,
    ]


def test_forests_exceeding_broadcast_limit_are_rejected_before_loading(
    spark, small_data_dir, monkeypatch
):
    registry = open_registry(spark, small_data_dir)
    _, node_count = forest_size(registry.load().model.trees)
    monkeypatch.setattr(forests, "MAX_BROADCAST_NODES", node_count)
    registry.load()
    monkeypatch.setattr(Trees, "from_arrow", lambda *_: pytest.fail("read the trees"))
    with pytest.raises(ValueError, match="served together"):
        registry.load_all()
    monkeypatch.setattr(forests, "MAX_BROADCAST_NODES", node_count - 1)
    with pytest.raises(ValueError, match="served together"):
        registry.load()


def test_forest_is_independent_of_row_order_and_partitioning(spark, forest):
    shuffled_df = (
        labelled_customers(spark, 1500).orderBy("monetary_total").repartition(5)
    )
    refitted_forest = fit_forest(shuffled_df, ForestSettings(trees=25, max_depth=6))
    assert collect_by_key(refitted_forest.trees, "tree_id") == collect_by_key(
        forest.trees, "tree_id"
    )


def test_stored_forest_scores_match_mllib(spark, monkeypatch):
    fitted_models = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        fitted_models.append(original_fit(estimator, df))
        return fitted_models[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    customers_df = labelled_customers(spark, 1000)
    scored_df = fit_forest(customers_df, ForestSettings(trees=10, max_depth=4)).score(
        customers_df, "stored"
    )
    for row in (
        fitted_models[0]
        .transform(scored_df.withColumn("features", feature_vector(RFM)))
        .collect()
    ):
        assert row.stored == pytest.approx(row.probability[1])
    root_only_forest = fit_forest(
        customers_df, ForestSettings(trees=3, max_depth=2, min_split=2000)
    )
    assert (
        root_only_forest.score(customers_df).select("probability").distinct().count()
        == 1
    )


def test_large_forest_is_trained_in_batches_and_merged(spark, monkeypatch):
    batches_by_seed = {}
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        model = original_fit(estimator, df)
        predictions = model.transform(df).select("probability").collect()
        batches_by_seed[estimator.getSeed()] = (
            estimator.getNumTrees(),
            np.array([row.probability[1] for row in predictions]),
        )
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(forest_training, "LEAVES_PER_BATCH", 3 * 2**8)
    customers_df = labelled_customers(spark, 12_000)
    settings = ForestSettings(trees=8, max_depth=8)
    forest = fit_forest(customers_df, settings)
    trees = collect_by_key(forest.trees, "tree_id")
    assert [num_trees for _, (num_trees, _) in sorted(batches_by_seed.items())] == [
        3,
        3,
        2,
    ]
    assert len({tuple(tree.nodes) for tree in trees.values()}) == 8
    for feature in RFM:
        assert (
            len(
                {
                    node.threshold
                    for tree in trees.values()
                    for node in tree.nodes
                    if node.feature == feature
                }
            )
            < BINS
        )
    expected = (
        sum(
            num_trees * probabilities
            for num_trees, probabilities in batches_by_seed.values()
        )
        / 8
    )
    np.testing.assert_allclose(
        np.sort(forest.score(customers_df).toPandas().probability), np.sort(expected)
    )

    batches_by_seed.clear()
    shuffled_df = customers_df.orderBy("monetary_total").repartition(5)
    smaller_forest = fit_forest(
        shuffled_df, ForestSettings(trees=4, max_depth=8), grid=[settings]
    )
    assert len(batches_by_seed) == 2 and collect_by_key(
        smaller_forest.trees, "tree_id"
    ) == {tree_id: trees[tree_id] for tree_id in range(4)}


def test_batched_training_splits_on_rare_value_when_other_features_are_constant(
    spark, monkeypatch
):
    monkeypatch.setattr(forest_training, "LEAVES_PER_BATCH", 10 * 2**3)
    is_rare = (F.col("customer_id") < 10).cast("int")
    columns = {
        "recency": 7 * is_rare,
        "frequency": F.lit(1),
        "monetary_total": F.lit(0.0),
        "is_high_risk": is_rare,
    }
    forest = fit_forest(
        labelled_customers(spark, 1000).withColumns(columns),
        ForestSettings(trees=20, max_depth=3),
    )
    splits = {
        (node.feature, node.threshold)
        for tree in forest.trees.collect()
        for node in tree.nodes
        if node.feature
    }
    assert splits == {("recency", 3.5)}


def test_held_out_labels_do_not_leak_into_cross_validation(spark):
    random_labels_df = labelled_customers(spark, 3000).withColumn(
        "is_high_risk", F.pmod(F.hash("customer_id"), F.lit(2))
    )
    cv_result = cross_validate(random_labels_df, [ForestSettings(20, UNLIMITED)])
    assert cv_result.cv_auc(cv_result.best) == pytest.approx(0.5, abs=0.04)


def test_feature_importance_ranks_predictive_feature_first(spark):
    train_df, test_df = (
        labelled_customers(spark, 1200, seed).withColumn(
            "is_high_risk", (F.col("recency") > 120).cast("int")
        )
        for seed in (0, 1)
    )
    importances = collect_by_key(
        feature_importance(
            fit_forest(train_df, ForestSettings(trees=20)), train_df, test_df
        ),
        "feature",
    )
    assert importances["recency"].place == 1 and importances["recency"].importance > 0.9
    assert sum(row.importance for row in importances.values()) == pytest.approx(1)
    assert [importances[feature].auc_drop for feature in RFM] == pytest.approx(
        [0.5, 0, 0], abs=0.06
    )
