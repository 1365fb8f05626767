"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Each candidate shard keeps one list per dimension, sorted by that component. A query scans all lists in
lockstep, descending where its own component is positive and ascending where it is negative, and scores every
row it visits. The query's inner product with the last components read is an upper bound on the score of any
unvisited row, so the scan stops once the kth best score exceeds that bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark.llm.arrays import as_matrix, expand_ranges
from riskspark.llm.blocks import block_count, hash_block_id
from riskspark.llm.vectors import is_finite
from riskspark.operators.validation import require_columns

SHARD_ROWS = 65_536
QUERY_ROWS = 65_536
QUERIES_PER_SCAN = 256
MATMUL_BATCH_ROWS = 4096

NO_SCORE = np.iinfo(np.int64).min
RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "variant", "vec_id", "score")]
)


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Ties go to the smaller id, and candidates with
    the query's own id are excluded. Rows with a null id, vector or component are dropped, and shorter vectors
    are zero-padded. Duplicate candidates are ranked separately. Duplicate queries are deduplicated, but
    different vectors with the same id are searched separately. The job fails if scores could overflow.
    Other columns are ignored, and the result is empty if either input is empty.

    Each task searches ``shard_rows`` candidates for ``query_rows`` queries; neither affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = _select_valid_vectors(queries).distinct()
    candidates = _select_valid_vectors(candidates)
    num_shards = block_count(spark, candidates.count(), shard_rows)
    num_batches = max(1, math.ceil(queries.count() / query_rows))

    def replicate_to_tasks(
        df: DataFrame, first_task: Column, num_tasks: int, step: int
    ) -> GroupedData:
        """Replicate rows so task ``shard * num_batches + batch`` gets that candidate shard and query batch."""
        task_id = F.explode(
            F.sequence(first_task, first_task + (num_tasks - 1) * step, F.lit(step))
        )
        return (
            df.withColumn("task", task_id)
            .repartitionById(num_shards * num_batches, "task")
            .groupBy("task")
        )

    def search(query_table: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(query_table, shard, k) if len(shard) else [], RESULT_SCHEMA
        )

    variants_df = queries.withColumn("variant", F.xxhash64("embedding"))
    query_groups = replicate_to_tasks(
        variants_df,
        hash_block_id(num_batches, "vec_id", "embedding"),
        num_shards,
        step=num_batches,
    )
    candidate_groups = replicate_to_tasks(
        candidates,
        hash_block_id(num_shards, "vec_id", "embedding") * num_batches,
        num_batches,
        step=1,
    )
    shard_top_k_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search, from_arrow_schema(RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


class SortedLists:
    """An index of integer vectors ordered by id, with row indices sorted by ascending value in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.lists = np.argsort(self.vectors.T).astype(np.int32)
        self.largest = max(-int(vectors.min(initial=0)), int(vectors.max(initial=0)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows, their scores (``NO_SCORE`` if unfilled) and the number of rows scored.

        Queries share one scan whose depth doubles at each step, so each row is fetched once for all of them.
        """
        top_rows = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), NO_SCORE)
        num_scored = np.zeros(len(queries), np.int64)
        visited = np.zeros(len(self.ids), bool)
        active = np.arange(len(queries))
        depth = 0
        dimensions = np.arange(queries.shape[1])
        while len(active) and not visited.all():
            active_queries, next_depth = queries[active], min(
                2 * depth + 1, len(self.ids)
            )
            new_rows = self._read(active_queries, depth, next_depth, visited)
            for batch_start in range(0, len(new_rows), MATMUL_BATCH_ROWS):
                rows = new_rows[batch_start : batch_start + MATMUL_BATCH_ROWS]
                products = self._products(active_queries, rows)
                products[query_ids[active, None] == self.ids[rows]] = NO_SCORE
                top_rows[active], top_scores[active] = _merge_top_k(
                    top_rows[active], top_scores[active], rows, products
                )
            num_scored[active] += len(new_rows)

            low, high = (
                self.vectors[self.lists[:, position], dimensions]
                for position in (next_depth - 1, -next_depth)
            )
            upper_bound = np.maximum(active_queries * low, active_queries * high).sum(
                axis=1
            )
            # An unvisited row that equals the kth score could still win the tie-break.
            active = active[top_scores[active, -1] <= upper_bound]
            depth = next_depth
        return top_rows, top_scores, num_scored

    def _read(
        self, queries: np.ndarray, depth: int, next_depth: int, visited: np.ndarray
    ) -> np.ndarray:
        """Return the unvisited rows between two list depths and mark them in ``visited`` in place."""
        previously_visited = visited.copy()
        visited[self.lists[(queries < 0).any(axis=0), depth:next_depth]] = True
        visited[self.lists[:, ::-1][(queries > 0).any(axis=0), depth:next_depth]] = True
        # Id order acts as an extra list, and is the only one that an all-zero query scans.
        visited[depth:next_depth] = True
        return np.flatnonzero(visited & ~previously_visited)

    def _products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Doubles are much faster, and exact as long as no sum can reach 2**53."""
        max_abs_sum = (
            np.abs(queries.astype(np.float64)).sum(axis=1).max() * self.largest
        )
        if max_abs_sum >= 2**63:
            raise ValueError(
                "The inner products could overflow 64 bits; scale the vectors down"
            )
        dtype = np.float64 if max_abs_sum < 2**53 else np.int64
        return (queries.astype(dtype) @ self.vectors[rows].astype(dtype).T).astype(
            np.int64
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "embedding"])
    if not df.schema["embedding"].dataType.simpleString().endswith("int>"):
        raise ValueError(
            "The embeddings must be arrays of integers; quantise them first"
        )
    valid_df = df.where(F.col("vec_id").isNotNull() & is_finite("embedding"))
    return valid_df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<bigint>")
    )


def _search_shard(
    query_table: pa.Table, shard: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    index = SortedLists(shard["vec_id"].to_numpy(), as_matrix(shard["embedding"]))
    num_dims = index.vectors.shape[1]
    for batch in query_table.to_batches(QUERIES_PER_SCAN):
        query_ids = batch["vec_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        top_rows, top_scores, _ = index.search(
            query_ids, as_matrix(batch["embedding"], num_dims)[:, :num_dims], k
        )
        query_idx, ranks = np.nonzero(top_scores != NO_SCORE)
        columns = [
            query_ids[query_idx],
            variants[query_idx],
            index.ids[top_rows[query_idx, ranks]],
            top_scores[query_idx, ranks],
        ]
        yield pa.record_batch(columns, RESULT_SCHEMA)


def _merge_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge newly scored rows into each query's current top k and return the updated rows and scores."""
    num_queries, k = top_rows.shape
    threshold = top_scores[:, -1]
    if np.count_nonzero(new_scores >= threshold[:, None]) > 4 * top_scores.size:
        threshold = np.maximum(threshold, np.partition(new_scores, -k, axis=1)[:, -k])
    query_idx, column_idx = np.nonzero(new_scores >= threshold[:, None])
    rows = np.append(top_rows, new_rows[column_idx])
    scores = np.append(top_scores, new_scores[query_idx, column_idx])
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    order = np.lexsort([rows, ~scores, query_idx])
    _, positions = expand_ranges(
        np.searchsorted(query_idx[order], np.arange(num_queries)),
        np.full(num_queries, k),
    )
    return rows[order[positions]].reshape(num_queries, k), scores[
        order[positions]
    ].reshape(num_queries, k)
