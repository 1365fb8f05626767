"""Decision trees stored as flat arrays for vectorised traversal across trees and rows."""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
NODES_TYPE = "array<struct<feature: string, threshold: double, left_node: int, right_node: int, probability: double>>"

# Chunks of (sample, tree) traversals are sized to fit the CPU cache. Finished traversals are dropped every few steps.
TRAVERSALS_PER_CHUNK = 32_768
STEPS_PER_CHECK = 3

# Sums are cached only if the threshold grid has at most this many cells. Each task uses 8 bytes per cell per sum.
MAX_CACHED_CELLS = 2**20


def to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow double columns into a matrix with one row per sample."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


@dataclass
class Trees:
    """Flat node arrays for a collection of decision trees.

    Values at or below a node's threshold go to its left child. Both child indices of a leaf point to the leaf itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    probability: np.ndarray

    @staticmethod
    def from_arrow(trees: pa.ChunkedArray, features: Sequence[str]) -> "Trees":
        """Deserialise trees from an Arrow column of ``NODES_TYPE``."""
        sizes = pc.list_value_length(trees).to_numpy().astype(np.intp)
        ends = np.cumsum(sizes)
        roots = ends - sizes
        feature_name, threshold, left, right, probability = (
            pc.list_flatten(trees).combine_chunks().flatten()
        )
        feature_index = pc.index_in(feature_name, pa.array(features, feature_name.type))
        feature = feature_index.fill_null(LEAF).to_numpy().astype(np.intp)
        node, root, end = (
            ids[:, None]
            for ids in (
                np.arange(len(feature_name)),
                roots.repeat(sizes),
                ends.repeat(sizes),
            )
        )
        children = np.where(
            feature[:, None] == LEAF,
            node,
            to_feature_matrix([left.fill_null(0), right.fill_null(0)]) + root,
        )
        in_bounds = ((children > node) & (children < end))[feature != LEAF]
        if (
            feature_index.null_count > feature_name.null_count
            or not in_bounds.all()
            or not sizes.all()
        ):
            raise ValueError(
                "A saved tree is empty, splits on an unknown feature or has a misplaced child"
            )
        return Trees(
            roots,
            feature,
            threshold.fill_null(0).to_numpy(),
            children,
            to_feature_matrix([probability]).ravel(),
        )

    @staticmethod
    def joined(parts: Sequence["Trees"]) -> "Trees":
        """Concatenate tree collections, preserving their order."""
        offsets = np.cumsum([0, *(len(part.feature) for part in parts)])
        return Trees(
            np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.feature for part in parts]),
            np.concatenate([part.threshold for part in parts]),
            np.concatenate(
                [part.children + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.probability for part in parts]),
        )

    def unbinned(self, bin_edges: Sequence[np.ndarray]) -> "Trees":
        """Convert thresholds from bin indices to feature values, given each feature's upper bin edges."""
        threshold = self.threshold.copy()
        for index, edges in enumerate(bin_edges):
            split_mask = self.feature == index
            threshold[split_mask] = edges[self.threshold[split_mask].astype(np.intp)]
        return Trees(
            self.roots, self.feature, threshold, self.children, self.probability
        )

    def to_arrow(self, features: Sequence[str]) -> pa.ListArray:
        """Serialise each tree as one ``NODES_TYPE`` value, omitting nodes unreachable from its root."""
        tree_by_node = np.full(len(self.feature), -1)
        tree_by_node[self.roots] = np.arange(len(self.roots))
        for parents in self.splits_by_level():
            tree_by_node[self.children[parents]] = tree_by_node[parents, None]
        nodes = np.argsort(tree_by_node, kind="stable")[
            np.count_nonzero(tree_by_node < 0) :
        ]
        tree_ids = tree_by_node[nodes]
        offsets = np.searchsorted(tree_ids, np.arange(len(self.roots) + 1))
        local_index = np.zeros(len(self.feature), np.int32)
        local_index[nodes] = np.arange(len(nodes)) - offsets[tree_ids]
        is_leaf = self.feature[nodes] == LEAF
        fields = {
            "feature": pa.array(features).take(
                pa.array(self.feature[nodes], mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold[nodes], mask=is_leaf),
            "left_node": pa.array(local_index[self.children[nodes, 0]], mask=is_leaf),
            "right_node": pa.array(local_index[self.children[nodes, 1]], mask=is_leaf),
            "probability": pa.array(self.probability[nodes]),
        }
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)

    def stops(self, pruned: "Trees") -> np.ndarray:
        """Map each node to the leaf that replaces it in the ``pruned`` trees, or to itself if it is retained."""
        node_map = np.arange(len(self.feature), dtype=np.int32)
        for parents in self.splits_by_level():
            pruned_parents = parents[pruned.feature[node_map[parents]] == LEAF]
            node_map[self.children[pruned_parents]] = node_map[pruned_parents, None]
        return node_map

    def leaves(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf index for each sample, with shape (trees, samples)."""
        values = samples.ravel()
        children = self.children.ravel()
        current_nodes = np.repeat(self.roots, len(samples))
        row_offsets = np.tile(
            np.arange(len(samples)) * samples.shape[1], len(self.roots)
        )
        for chunk_start in range(0, len(current_nodes), TRAVERSALS_PER_CHUNK):
            active = np.arange(
                chunk_start, min(chunk_start + TRAVERSALS_PER_CHUNK, len(current_nodes))
            )
            while len(active):
                node = current_nodes.take(active)
                offset = row_offsets.take(active)
                for _ in range(STEPS_PER_CHECK):
                    goes_right = values.take(
                        offset + self.feature.take(node)
                    ) > self.threshold.take(node)
                    node = children.take(2 * node + goes_right)
                current_nodes[active] = node
                active = active.take(np.flatnonzero(self.feature.take(node) != LEAF))
        return current_nodes.reshape(len(self.roots), len(samples))

    def cuts(self, feature: int) -> np.ndarray:
        """Return a feature's distinct split thresholds in ascending order."""
        return np.unique(
            self.threshold[(self.feature == feature) & (self.threshold < math.inf)]
        )

    def credits(self, features: int, power: int = 1) -> np.ndarray:
        """Return feature contributions along the decision path to each node, with shape (features, nodes).

        A contribution is the sum of the probability changes at that feature's splits, each raised to ``power``.
        """
        contributions = np.zeros((features, len(self.feature)))
        for parents in self.splits_by_level():
            for child in self.children[parents].T:
                contributions[:, child] = contributions[:, parents]
                contributions[self.feature[parents], child] += (
                    self.probability[child] - self.probability[parents]
                ) ** power
        return contributions

    def splits_by_level(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes at each depth, in breadth-first order."""
        nodes = self.roots
        while len(parents := nodes[self.feature[nodes] != LEAF]):
            yield parents
            nodes = self.children[parents].ravel()


class LeafValueAggregator:
    """Sums each array of node values over the leaves that a sample reaches.

    Split thresholds divide the feature space into cells. All samples in a cell reach the same leaves,
    so sums are cached per cell.
    """

    def __init__(self, trees: Trees, node_values: Sequence[np.ndarray], features: int):
        self._trees, self._lines = trees, node_values
        self._cuts = [trees.cuts(feature) for feature in range(features)]
        self._shape = [len(edges) + 1 for edges in self._cuts]
        num_cells = math.prod(self._shape)
        self._known = (
            np.full((len(node_values), num_cells), np.nan)
            if num_cells <= MAX_CACHED_CELLS
            else None
        )

    def at(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value sums, with one column per sample."""
        if self._known is None:
            return self._walk(samples)
        # NaN never compares greater than a threshold, so it belongs in the first bin.
        bins = [
            np.where(np.isnan(values), 0, edges.searchsorted(values))
            for edges, values in zip(self._cuts, samples.T)
        ]
        cells = np.ravel_multi_index(bins, self._shape)
        cache_misses = np.flatnonzero(np.isnan(self._known[0, cells]))
        new_cells, first_indices = np.unique(cells[cache_misses], return_index=True)
        self._known[:, new_cells] = self._walk(samples[cache_misses[first_indices]])
        return self._known.take(cells, axis=1)

    def _walk(self, samples: np.ndarray) -> np.ndarray:
        leaves = self._trees.leaves(samples)
        # Sum one tree at a time, because NumPy's sum would round differently for a single-sample batch.
        return np.array([sum(node_values.take(leaves)) for node_values in self._lines])
