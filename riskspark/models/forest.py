"""Inference for a random forest stored as a table of ``tree_id`` and ``nodes``."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.values import any_null, number, total
from riskspark.models.trees import LeafValueAggregator, Trees, to_feature_matrix
from riskspark.operators.validation import require_columns
from riskspark.schema import PROBABILITY, RFM

# At 40 bytes per node, this caps a job's broadcast forests at 400 MB.
MAX_BROADCAST_NODES = 10_000_000

# Returns the values to sum over the leaves a row reaches: one array per output, with one value per node.
NodeValues = Callable[[Trees], Sequence[np.ndarray]]


class Forest:
    """A random forest that predicts the mean leaf probability across its trees.

    The trees are size-checked, collected and broadcast once, at construction. DataFrames and micro-batches
    are then scored in a single pass without a shuffle.
    """

    model_type = "random_forest"

    def __init__(self, trees: DataFrame, features: Sequence[str] = RFM):
        self.trees = trees.select("tree_id", "nodes")
        self.features = list(features)
        self.tree_count, node_count = forest_size(self.trees)
        if not self.tree_count:
            raise ValueError("The forest has no trees")
        check_broadcast_size(node_count)
        local_trees = Trees.from_arrow(
            self.trees.toArrow().sort_by("tree_id")["nodes"], self.features
        )
        self._shared = trees.sparkSession.sparkContext.broadcast(vars(local_trees))

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the high-risk probability, or null if any feature is missing."""
        return self._mean_over_trees(
            df, lambda trees: [trees.probability], [output_col]
        )

    def explain(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add ``base_rate``, one contribution column per feature, and their sum as ``probability``.

        The change in probability at each split on the decision path is attributed to the split feature.
        """
        base_rate = self.trees.agg(F.avg(F.col("nodes")[0]["probability"])).first()[0]
        contribution_fn = partial(Trees.credits, features=len(self.features))
        explained_df = self._mean_over_trees(
            df.withColumn("base_rate", F.lit(base_rate)), contribution_fn, output_cols
        )
        return explained_df.withColumn(
            PROBABILITY, sum(map(F.col, output_cols), F.col("base_rate"))
        )

    def impurity_importance(self, training: DataFrame) -> dict[str, float]:
        """Return each feature's share of the total Gini impurity decrease on the training data.

        A split's impurity decrease is proportional to the sum of squared probability changes over its rows.
        """
        gain_cols = [f"_{name}_gain" for name in self.features]
        gains = self._mean_over_trees(
            training,
            partial(Trees.credits, features=len(gain_cols), power=2),
            gain_cols,
        )
        totals = gains.agg(*map(F.sum, gain_cols)).first()
        return {
            name: gain / (sum(totals) or 1.0)
            for name, gain in zip(self.features, totals)
        }

    def _mean_over_trees(
        self, df: DataFrame, node_values: NodeValues, output_cols: Sequence[str]
    ) -> DataFrame:
        require_columns(df, self.features)
        feature_values = [number(name) for name in self.features]
        summed_df = df.withColumn(
            "_sums", _sums(self._shared, node_values, len(output_cols), feature_values)
        )
        means = (
            F.col(f"_sums.sum_{index}") / self.tree_count
            for index in range(len(output_cols))
        )
        output_exprs = {
            name: F.when(~any_null(feature_values), mean)
            for name, mean in zip(output_cols, means)
        }
        return summed_df.withColumns(output_exprs).drop("_sums")


def forest_size(trees: DataFrame) -> tuple[int, int]:
    """Return the tree count and the total node count."""
    return tuple(trees.agg(F.count("*"), total(F.size("nodes"))).first())


def check_broadcast_size(nodes: int) -> None:
    """Raise ``ValueError`` if the node count exceeds the broadcast limit."""
    if nodes > MAX_BROADCAST_NODES:
        raise ValueError(
            f"{nodes:,} nodes are more than the {MAX_BROADCAST_NODES:,} that can be served together;"
            " load fewer forests, or fit with a lower max_rows or max_depth"
        )


def _sums(
    broadcast_trees: Broadcast,
    node_values: NodeValues,
    width: int,
    values: Sequence[Column],
) -> Column:
    field_names = [f"sum_{index}" for index in range(width)]
    # Each task gets its own copy of this cache and reuses it across Arrow batches.
    task_cache = {}

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def sum_leaf_values(*columns: pa.Array) -> pa.Array:
        if not task_cache:
            trees = Trees(**broadcast_trees.value)
            task_cache["sums"] = LeafValueAggregator(
                trees, node_values(trees), len(columns)
            )
        return pa.StructArray.from_arrays(
            list(task_cache["sums"].at(to_feature_matrix(columns))), field_names
        )

    return sum_leaf_values(*values)
