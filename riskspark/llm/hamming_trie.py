"""Hamming-distance matching of 64-bit fingerprints using a binary trie self-join.

Trie nodes are traversed in pairs. Taking opposite branches adds one to a pair's distance, and the pair is
pruned once that exceeds the maximum. The trie is implicit in the sorted fingerprints: a node is a
contiguous range, and its children are the subranges whose next bit is 0 and 1.

Nothing can be pruned near the root, so the bits are split into ``max_distance + 1`` bands. Matching
fingerprints must agree on at least one band, and each band has its own trie that starts with that band and
requires an exact match on it. A *cell* is a node pair below that prefix. Oversized cells are split further in
Spark, and the rest are traversed locally within a task.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrays import lengths_to_bounds, run_bounds
from riskspark.llm.blocks import block_count, hash_block_id, salted_left_join
from riskspark.llm.components import EDGE_SCHEMA, union_sets
from riskspark.sources.scratch import materialise

BITS = 64
CELL_ROWS = 250_000
BITS_PER_DESCENT = 4
PAIRS_PER_STEP = 65_536


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one distinct, non-null ``fingerprint`` per row and is scanned several times. Each task
    processes cells of at most ``max_cell_rows`` rows, and emits fewer edges than rows however many pairs match.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The bit distance must be between 0 and {BITS - 1}")
    band_bits = depth = BITS // (max_distance + 1)
    members = fingerprints.select(
        "fingerprint",
        F.posexplode(
            F.array(
                *(
                    _rotate_fingerprint(band * band_bits)
                    for band in range(max_distance + 1)
                )
            )
        ).alias("band", "path"),
        F.lit(0).cast("bigint").alias("errors"),
    )
    edge_dfs = []
    while True:
        members = _with_cells(members, depth)
        cell_sizes = members.groupBy("cell").agg(F.count("*").alias("rows"))
        is_oversized = (F.col("rows") > max_cell_rows) & F.lit(depth < BITS)
        num_rows, any_oversized = cell_sizes.agg(
            F.sum("rows"), F.bool_or(is_oversized)
        ).first()
        num_blocks = block_count(
            fingerprints.sparkSession, num_rows or 0, max_cell_rows
        )
        if not any_oversized:
            return reduce(
                DataFrame.union,
                edge_dfs,
                _join_cells(members, num_blocks, BITS - band_bits, max_distance),
            )
        members = materialise(
            salted_left_join(members, cell_sizes.filter(is_oversized), "cell", "path")
        )
        edge_dfs.append(
            _join_cells(
                members.filter("rows IS NULL"),
                num_blocks,
                BITS - band_bits,
                max_distance,
            )
        )
        step_bits = min(BITS_PER_DESCENT, BITS - depth)
        depth += step_bits
        members = _descend(
            members.filter("rows IS NOT NULL"), step_bits, depth, max_distance
        )


def _rotate_fingerprint(shift: int) -> Column:
    """Rotate the fingerprint left by ``shift`` bits to get its path in a band's trie."""
    return F.shiftleft("fingerprint", shift).bitwiseOR(
        F.shiftrightunsigned("fingerprint", (BITS - shift) % BITS)
    )


def _with_cells(members: DataFrame, depth: int) -> DataFrame:
    """Add a ``cell`` key for each row's node pair: its own node and that node XORed with the ``errors`` mask."""
    prefix = F.shiftrightunsigned("path", BITS - depth)
    paired_prefix = prefix.bitwiseXOR(F.shiftrightunsigned("errors", BITS - depth))
    cell = F.struct("band", "errors", F.least(prefix, paired_prefix).alias("node"))
    return members.select(
        "fingerprint",
        "band",
        "path",
        "errors",
        cell.alias("cell"),
        (prefix > paired_prefix).alias("side"),
    )


def _descend(
    members: DataFrame, step_bits: int, depth: int, max_distance: int
) -> DataFrame:
    """Pair each row's node at ``depth`` with every branch of the paired node that stays within ``max_distance``."""
    branches = members.withColumn(
        "branch",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(2**step_bits - 1))),
    )
    error_mask = F.col("errors").bitwiseOR(F.shiftleft("branch", BITS - depth))
    return branches.withColumn("errors", error_mask).filter(
        F.bit_count("errors") <= max_distance
    )


def _join_cells(
    members: DataFrame, num_blocks: int, remaining_bits: int, max_distance: int
) -> DataFrame:
    sort_keys = ["band", "errors", "node", "side", "path"]

    def find_block_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in sort_keys])
        band, errors, node, side, paths = (rows[name].to_numpy() for name in sort_keys)
        bounds = run_bounds(band, errors, node)
        starts, ends = bounds[:-1], bounds[1:]
        splits = ends - np.diff(lengths_to_bounds(side)[bounds])
        cells = np.stack(
            [
                starts,
                splits,
                np.where(errors[starts] == 0, starts, splits),
                ends,
                np.zeros_like(starts),
            ]
        )

        fingerprints, inverse = np.unique(
            rows["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            paths.view(np.uint64), cells, remaining_bits, max_distance
        ):
            roots = union_sets(roots, inverse[left], inverse[right])
        return pa.table({"node": fingerprints, "parent": fingerprints[roots]}).filter(
            roots != np.arange(len(roots))
        )

    with_blocks = members.select(
        hash_block_id(num_blocks, "cell").alias("block"),
        "cell.*",
        "side",
        "path",
        "fingerprint",
    )
    return (
        with_blocks.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(find_block_edges, EDGE_SCHEMA)
    )


def _find_close_pairs(
    paths: np.ndarray, cells: np.ndarray, remaining_bits: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse the last ``remaining_bits`` levels from ``cells`` and yield leaf pairs within ``max_distance``.

    Each node pair is a column of five values: the start and end of both ranges, and the accumulated distance.
    """
    zero_counts_by_level = {}
    stack = [(remaining_bits, cells)]
    while stack:
        remaining_bits, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack += [
                (remaining_bits, half) for half in np.array_split(pairs, 2, axis=1)
            ]
            continue
        left, left_end, right, right_end, distances = pairs
        num_leaf_pairs = (
            (left_end - left) * (right_end - right) * (distances <= max_distance)
        )
        # When both nodes have a single leaf, compute the Hamming distance directly instead of descending.
        singletons = np.flatnonzero((num_leaf_pairs == 1) & (left != right))
        matches = singletons[
            np.bitwise_count(paths[left[singletons]] ^ paths[right[singletons]])
            <= max_distance
        ]
        yield left[matches], right[matches]

        left, left_end, right, right_end, distances = pairs.compress(
            num_leaf_pairs > 1, axis=1
        )
        if not len(left):
            continue
        if remaining_bits not in zero_counts_by_level:
            zero_counts_by_level[remaining_bits] = lengths_to_bounds(
                paths & np.uint64(1 << (remaining_bits - 1)) == 0
            ).astype(np.int32)
        cum_zeros = zero_counts_by_level[remaining_bits]
        left_split = left + cum_zeros[left_end] - cum_zeros[left]
        right_split = right + cum_zeros[right_end] - cum_zeros[right]
        children = [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            np.compress(
                left != right,
                [left_split, left_end, right, right_split, distances + 1],
                axis=1,
            ),
        ]
        stack.append((remaining_bits - 1, np.concatenate(children, axis=1)))
