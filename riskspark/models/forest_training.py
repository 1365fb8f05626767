"""Random forest training with MLlib, using the same approach at any scale.

MLlib has no minimum split size, so that setting is applied by pruning after training. Pruning can also
reduce the depth or tree count, so one fitted forest can be reused for several tuning candidates.

MLlib keeps all trees of a fit in the driver JVM, using many times the memory of their array form. Large forests
are therefore trained in concurrent batches that share training data and thresholds but use different seeds.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.values import feature_vector, number
from riskspark.models.forest import Forest
from riskspark.models.trees import LEAF, NODES_TYPE, Trees
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.ranking import with_bin_index
from riskspark.operators.split import stratified_sample
from riskspark.operators.validation import drop_incomplete_rows, count_labels
from riskspark.schema import CUSTOMER, LABEL, RFM, SEED
from riskspark.sources.scratch import materialise, new_scratch_path

# "Unlimited" depth maps to the maximum depth MLlib supports.
UNLIMITED = 0
MAX_DEPTH = 30

# The size of a deep tree scales with its training rows, and every scoring task holds all trees in memory.
MAX_TRAINING_ROWS = 25_000

# The bins per feature for candidate splits, and the rows per task when aggregating split statistics.
BINS = 64
ROWS_PER_TASK = 10_000

# The maximum leaves per batch of trees, and MLlib's approximate heap usage per leaf in bytes.
LEAVES_PER_BATCH = 500_000
HEAP_PER_LEAF = 120

# MLlib adds the partition index to the seed, so batch seeds are spaced far apart to avoid overlap.
SEED_STRIDE = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``min_split`` and ``min_leaf`` count rows in a tree's bootstrap sample."""

    trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 1

    def __post_init__(self):
        if (
            self.trees < 1
            or not 0 <= self.max_depth <= MAX_DEPTH
            or self.min_split < 2
            or self.min_leaf < 1
        ):
            raise ValueError(f"A forest cannot have {self}")

    @property
    def depth_limit(self) -> int:
        return MAX_DEPTH if self.max_depth == UNLIMITED else self.max_depth

    def most_leaves(self, rows: int) -> int:
        """Return the maximum leaf count of a tree fitted on ``rows`` rows."""
        return min(rows, 2**self.depth_limit)

    def batches(self, rows: int) -> list[Self]:
        """Split the forest into per-batch settings, each small enough for a single fit on ``rows`` rows."""
        batch_size = max(1, LEAVES_PER_BATCH // self.most_leaves(rows))
        return [
            replace(self, trees=min(batch_size, self.trees - start))
            for start in range(0, self.trees, batch_size)
        ]

    def heap(self, rows: int) -> int:
        """Estimate MLlib's heap usage in bytes when fitting this forest on ``rows`` rows."""
        return HEAP_PER_LEAF * self.trees * self.most_leaves(rows)

    def grown_for(self, grid: Iterable[Self]) -> Self:
        """Return settings for a forest that can be pruned to this one or any grid entry with the same ``min_leaf``."""
        candidates = [
            self,
            *(other for other in grid if other.min_leaf == self.min_leaf),
        ]
        max_trees = max(c.trees for c in candidates)
        max_depth = max(c.depth_limit for c in candidates)
        return ForestSettings(max_trees, max_depth, min_leaf=self.min_leaf)


@dataclass(frozen=True)
class FittedForest:
    """Trees fitted by MLlib, with each node's bootstrap sample count in ``rows``."""

    trees: Trees
    rows: np.ndarray

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        settings: ForestSettings,
        features: Sequence[str],
        seed: int,
        max_rows: int,
        required_trees: int | None = None,
    ) -> Self:
        """Fit on a stratified sample of ``max_rows`` customers, or on all customers if there are fewer.

        If ``required_trees`` is set, fit only the leading batches needed to produce that many trees.
        """
        label_counts = count_labels(customers, at_least=1)
        sample_df = stratified_sample(
            customers.select(CUSTOMER, *features, LABEL), max_rows, seed, label_counts
        )
        row_count = min(sum(label_counts), max_rows)
        batches = settings.batches(row_count)
        # MLlib bootstraps by row position, so repartition and sort to make the fit independent of the input layout.
        # Each task shuffles counts for every node, so use fewer partitions when more batches share the cores.
        num_partitions = math.ceil(row_count / (ROWS_PER_TASK * len(batches)))
        partitioned_df = sample_df.repartition(
            num_partitions, CUSTOMER
        ).sortWithinPartitions(*sample_df.columns)
        if len(batches) == 1:
            return cls._fit_batch(
                _materialise_training_data(partitioned_df, features),
                settings,
                len(features),
                seed,
            )

        binned_df, thresholds = _bin_features(materialise(partitioned_df), features)
        # Sort by features so adjacent rows reach the same nodes, which improves CPU cache locality.
        training_df = _materialise_training_data(
            binned_df.sortWithinPartitions(*features, CUSTOMER, LABEL), features
        )
        required_batches = batches[
            : math.ceil((required_trees or settings.trees) / batches[0].trees)
        ]
        fit_jobs = [
            partial(
                cls._fit_batch,
                training_df,
                batch,
                len(features),
                seed + index * SEED_STRIDE,
            )
            for index, batch in enumerate(required_batches)
        ]
        fitted_batches = run_concurrently(
            customers.sparkSession, fit_jobs, batches[0].heap(row_count)
        )
        trees = Trees.joined([batch.trees for batch in fitted_batches]).unbinned(
            thresholds
        )
        return cls(trees, np.concatenate([batch.rows for batch in fitted_batches]))

    def cut_back(self, settings: ForestSettings) -> Trees:
        """Keep the first ``settings.trees`` trees and prune splits the settings disallow, preserving node indices."""
        depth = np.zeros(len(self.rows), int)
        for level, parents in enumerate(self.trees.splits_by_level()):
            depth[parents] = level
        can_split = (depth < settings.depth_limit) & (self.rows >= settings.min_split)
        return replace(
            self.trees,
            roots=self.trees.roots[: settings.trees],
            feature=np.where(can_split, self.trees.feature, LEAF),
            children=np.where(
                can_split[:, None],
                self.trees.children,
                np.arange(len(can_split))[:, None],
            ),
        )

    @classmethod
    def _fit_batch(
        cls, training_df: DataFrame, settings: ForestSettings, features: int, seed: int
    ) -> Self:
        estimator = RandomForestClassifier(
            labelCol=LABEL,
            numTrees=settings.trees,
            maxDepth=settings.depth_limit,
            minInstancesPerNode=settings.min_leaf,
            featureSubsetStrategy=str(math.isqrt(features)),
            maxBins=BINS,
            # Cache node ids to avoid resending the partially built trees to the executors at every level.
            cacheNodeIds=True,
            seed=seed,
        )
        return cls._from_mllib(training_df.sparkSession, estimator.fit(training_df))

    @classmethod
    def _from_mllib(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> Self:
        """Save the model and read its nodes from Parquet, where node ids start at 0 at each tree's root."""
        path = new_scratch_path(spark, "forest")
        model.save(path)
        model_df = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")
        nodes = model_df.selectExpr(
            "treeID",
            "id",
            "split.featureIndex",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "leftChild",
            "rightChild",
            "impurityStats[0] + impurityStats[1]",
            "impurityStats[1]",
        )
        columns = (
            nodes.toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
            .columns
        )
        _, node_id, feature, threshold, left, right, row_counts, positives = (
            column.to_numpy() for column in columns
        )
        is_leaf = left < 0
        root_offset = np.arange(len(node_id)) - node_id
        children = np.column_stack(
            [root_offset + np.where(is_leaf, node_id, child) for child in (left, right)]
        )
        feature = np.where(is_leaf, LEAF, feature).astype(np.intp)
        return cls(
            Trees(
                np.flatnonzero(node_id == 0),
                feature,
                threshold,
                children,
                positives / row_counts,
            ),
            row_counts,
        )


def fit_forest(
    customers: DataFrame,
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = RFM,
    seed: int = SEED,
    max_rows: int = MAX_TRAINING_ROWS,
    grid: Iterable[ForestSettings] = (),
) -> Forest:
    """Fit a forest on customers with no missing features, using a stratified sample if they exceed ``max_rows``.

    Pass the tuning ``grid`` that the settings came from to reproduce the exact forest evaluated during tuning.
    """
    complete_df = drop_incomplete_rows(customers, features)
    fitted = FittedForest.fit(
        complete_df, settings.grown_for(grid), features, seed, max_rows, settings.trees
    )
    trees = pa.table(
        {
            "tree_id": np.arange(settings.trees),
            "nodes": fitted.cut_back(settings).to_arrow(features),
        }
    )
    return Forest(
        customers.sparkSession.createDataFrame(
            trees, f"tree_id bigint, nodes {NODES_TYPE}"
        ),
        features,
    )


def _materialise_training_data(
    customers: DataFrame, features: Sequence[str]
) -> DataFrame:
    return materialise(
        customers.select(feature_vector(features).alias("features"), LABEL)
    )


def _bin_features(
    customers: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace each feature with its bin index, and return the result with the bin thresholds.

    Without pre-binning, MLlib would choose different thresholds for each batch.
    """
    customers = customers.withColumns({name: number(name) for name in features})
    feature_quantiles = customers.approxQuantile(
        list(features), np.linspace(0, 1, BINS**2).tolist(), 1 / BINS**2
    )
    thresholds = [_bin_thresholds(quantiles) for quantiles in feature_quantiles]
    for name, edges in zip(features, thresholds):
        customers = (
            with_bin_index(customers, name, edges.tolist(), "_bin")
            .drop(name)
            .withColumnRenamed("_bin", name)
        )
    return customers, thresholds


def _bin_thresholds(quantiles: Sequence[float]) -> np.ndarray:
    """Return midpoint thresholds for ``BINS`` roughly equal-frequency bins, or one bin per distinct value if fewer."""
    values, counts = np.unique(quantiles, return_counts=True)
    bin_indices = np.arange(BINS - 1)
    end_indices = np.searchsorted(
        np.cumsum(counts), (bin_indices + 1) * len(quantiles) / BINS
    )
    # A value frequent enough to span several bins gets just one; the rest go to adjacent values.
    end_indices = (
        np.minimum(np.maximum.accumulate(end_indices - bin_indices), len(values) - BINS)
        + bin_indices
    )
    midpoints = (values[:-1] / 2 + values[1:] / 2)[end_indices[end_indices >= 0]]
    return np.unique(midpoints[np.isfinite(midpoints)])
