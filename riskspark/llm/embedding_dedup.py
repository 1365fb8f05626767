"""Near-duplicate embedding detection with multi-pass sorted LSH (Charikar, 2002; Hernández and Stolfo, 1995).

A vector's *signature* holds the signs of its projections onto 62 random hyperplane normals. Each pass sorts by
an independent signature, which places similar vectors nearby, and checks cosine similarity in a sliding window.

The window alone would miss matches in dense clusters, so an LSH bucket (vectors sharing a signature prefix) that
exceeds the window is compared exhaustively, in pairs of fixed-size tiles. Two vectors are therefore always
compared in a pass where their prefixes match, which determines the number of passes for a target recall.

The largest buckets skip most of these comparisons. Vectors within half the threshold angle of a bucket's centroid
all match each other, so this *clique* is counted in aggregate and compared only with vectors outside it.

Pairs are never materialised. Each pair is counted in the first pass that compares it, and tasks return only the
number of new links per vector and enough edges to preserve connectivity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.arrays import as_matrix, to_list_array
from riskspark.llm.blocks import salted_left_join
from riskspark.llm.components import connected_components, union_sets
from riskspark.llm.vectors import is_finite
from riskspark.operators.ranking import running_totals, bucket_by_order
from riskspark.operators.validation import require_columns
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

MIN_COSINE = 0.98
RECALL = 0.999
WINDOW = 64
TILE_ROWS = 2048
SIGNATURE_BITS = 62
MATMUL_BATCH_ROWS = 128

# Only this many of the largest buckets get a clique; the rest are compared exhaustively.
MAX_CLIQUES = 256
NO_CLIQUE = -1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    recall: float = RECALL,
    window: int = WINDOW,
    tile_rows: int = TILE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Two rows are linked if their ``embedding`` values have the same dimension and a double-precision cosine
    similarity of at least ``min_cosine``, and their ``within`` values are equal and non-null (``None`` compares
    all rows). There are no false positives. A matching pair is found with probability at least ``recall``.
    Exact duplicates are always found, as they are collapsed into one vector before the search.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Duplicate rows
    count as separate vectors. Rows with a null id are linked as usual but never kept. Other columns are
    ignored, and empty input returns no rows. Each task compares two tiles of ``tile_rows`` vectors.
    """
    require_columns(vectors, ["vec_id", "embedding", *filter(None, [within])])
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 0 < window <= tile_rows):
        raise ValueError(
            "The cosine and the recall must lie between 0 and 1, and the window must fit a tile"
        )
    label = F.col(within).cast("string") if within else F.lit("")
    is_valid = (
        label.isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda value: value != 0)
    )
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), label, "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors.select(
        "vec_id",
        "embedding",
        label.alias("label"),
        F.when(is_valid, content_hash).alias("content"),
    )

    by_content = rows.filter(F.col("content").isNotNull()).groupBy("content")
    nodes = by_content.agg(
        *(F.first(name).alias(name) for name in ("embedding", "label")),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    nodes = materialise(
        nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )
    prefix_bits, num_passes = plan_passes(nodes.count(), min_cosine, recall, window)
    lsh_columns = {
        "signatures": _lsh_signatures(num_passes, seed),
        "clique": _assign_clique(
            _find_dense_centres(nodes, prefix_bits, tile_rows, seed), min_cosine
        ),
    }
    hashed = materialise(
        nodes.withColumns(lsh_columns).select(
            "node", "label", "width", "copies", *lsh_columns
        )
    )
    tile_edges = _compare_tiles(
        nodes, _compute_rank_windows(hashed, prefix_bits, window), min_cosine, tile_rows
    )
    edges = materialise(tile_edges.union(_build_clique_edges(hashed)))

    joined = salted_left_join(
        rows.select("vec_id", "content"),
        _summarise_components(nodes, edges),
        "content",
        "vec_id",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def plan_passes(
    num_vectors: int, min_cosine: float, recall: float, window: int
) -> tuple[int, int]:
    """Return the signature prefix length and the number of passes needed to reach ``recall``.

    The prefix length is chosen so that a bucket of unrelated vectors fills about half a window.
    """
    prefix_bits = min(SIGNATURE_BITS, (2 * num_vectors // window).bit_length())
    miss_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    return prefix_bits, (
        math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob > 0 else 1
    )


def _lsh_signatures(num_passes: int, seed: int) -> Column:
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        vectors = _l2_normalise(embeddings)
        # Generate row by row so that each coordinate's coefficients do not depend on the batch's maximum dimension.
        planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], num_passes, SIGNATURE_BITS)
        )
        bit_weights = 1 << np.arange(SIGNATURE_BITS)
        signatures = np.column_stack(
            [
                (vectors @ planes[:, index] > 0) @ bit_weights
                for index in range(num_passes)
            ]
        )
        return to_list_array(
            np.arange(len(vectors) + 1) * num_passes, signatures.ravel()
        )

    return F.arrow_udf(compute_signatures, "array<bigint>")("embedding")


def _find_dense_centres(
    nodes: DataFrame, prefix_bits: int, size_threshold: int, seed: int
) -> list[tuple[str, np.ndarray]]:
    """Return the label and unit centroid of the largest buckets in an extra LSH pass, largest first."""
    bucket_keys = ["label", "width", "prefix"]
    hashed = nodes.withColumn(
        "prefix",
        F.shiftright(_lsh_signatures(1, seed)[0], SIGNATURE_BITS - prefix_bits),
    )
    oversized = (
        hashed.groupBy(*bucket_keys).count().filter(F.col("count") > size_threshold)
    )
    top_buckets = oversized.orderBy(F.desc("count"), *bucket_keys).take(MAX_CLIQUES)
    if not top_buckets:
        return []
    members = hashed.join(
        F.broadcast(
            create_small_df(nodes.sparkSession, top_buckets, oversized.schema.toDDL())
        ),
        bucket_keys,
    )
    means = members.groupBy(*bucket_keys).agg(
        Summarizer.mean(array_to_vector(F.col("embedding").cast("array<double>")))
    )
    centroids = {
        tuple(key): mean.toArray() / mean.norm(2) for *key, mean in means.collect()
    }
    return [
        (bucket.label, centroids[bucket[: len(bucket_keys)]]) for bucket in top_buckets
    ]


def _assign_clique(
    centroids: list[tuple[str, np.ndarray]], min_cosine: float
) -> Column:
    """Return the index of the first centroid within half the threshold angle of each vector, or ``NO_CLIQUE``."""
    # The epsilon prevents rounding error from admitting a pair just below the threshold.
    min_centroid_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def assign_batch(labels: pa.Array, embeddings: pa.Array) -> pa.Array:
        vectors = _l2_normalise(embeddings)
        dims = embeddings.value_lengths().to_numpy()
        labels = labels.to_numpy(zero_copy_only=False)
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        for clique_id, (label, centroid) in enumerate(centroids):
            if len(
                candidates := np.flatnonzero(
                    (clique_ids == NO_CLIQUE)
                    & (labels == label)
                    & (dims == len(centroid))
                )
            ):
                clique_ids[
                    candidates[
                        vectors[candidates, : len(centroid)] @ centroid
                        >= min_centroid_cosine
                    ]
                ] = clique_id
        return pa.array(clique_ids)

    return F.arrow_udf(assign_batch, "int")("label", "embedding")


def _build_clique_edges(hashed: DataFrame) -> DataFrame:
    members = hashed.filter(F.col("clique") != NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "parent", "size - copies AS n_links"
    )


def _compute_rank_windows(
    hashed: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return each node's ``rank``, comparison window (``first`` to ``last``) and clique rank range for every pass."""
    per_pass = hashed.select(
        "node",
        "label",
        "width",
        "clique",
        F.posexplode("signatures").alias("pass", "signature"),
    )
    per_pass = per_pass.withColumn(
        "prefix", F.shiftright("signature", SIGNATURE_BITS - prefix_bits)
    )
    group_keys = ["pass", "width"]
    sort_keys = [
        F.col(name) for name in ("label", "prefix", "clique", "signature", "node")
    ]
    ranked = running_totals(
        bucket_by_order(per_pass, group_keys, sort_keys),
        group_keys,
        sort_keys,
        {"rank": F.lit(1)},
    )
    join_key = F.struct(F.struct(*group_keys, "label", "prefix").alias("run"), "clique")
    ranked = materialise(
        ranked.select("node", (F.col("rank") - 1).alias("rank"), join_key.alias("part"))
    )

    by_bucket = Window.partitionBy("part.run")
    oversized_buckets = (
        ranked.groupBy("part")
        .agg(F.min("rank").alias("part_first"), F.max("rank").alias("part_last"))
        .withColumns(
            {
                "run_first": F.min("part_first").over(by_bucket),
                "run_last": F.max("part_last").over(by_bucket),
            }
        )
        .filter(F.col("run_last") - F.col("run_first") > window)
    )
    rank_window = F.struct(
        "part.run.pass",
        "rank",
        F.greatest(F.least(F.col("rank") - window, "run_first"), F.lit(0)).alias(
            "first"
        ),
        F.greatest(F.col("rank") + window, "run_last").alias("last"),
        F.when(
            F.col("part.clique") != NO_CLIQUE, F.struct("part_first", "part_last")
        ).alias("mates"),
    )
    with_bounds = salted_left_join(
        ranked, oversized_buckets, "part", F.floor(F.col("rank") / window)
    )
    return with_bounds.groupBy("node", "part.clique").agg(
        F.sort_array(F.collect_list(rank_window)).alias("places")
    )


def _compare_tiles(
    nodes: DataFrame, rank_windows: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Compare each vector with the tiles overlapping its window in every pass, skipping tiles inside its clique."""

    def tile_index(rank_col: str) -> Column:
        return F.floor(F.col(rank_col) / tile_rows)

    def tile_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    def link_tile_pair(rows: pa.Table) -> pa.Table:
        return _link_tiles(rows, min_cosine, tile_rows)

    start = tile_index("first")
    end = tile_index("last") + 1
    skip_start = F.ceil(F.col("mates.part_first") / tile_rows)
    skip_end = F.floor((F.col("mates.part_last") + 1) / tile_rows)
    candidate_tiles = F.when(
        skip_start < skip_end,
        F.concat(tile_range(start, skip_start), tile_range(skip_end, end)),
    ).otherwise(tile_range(start, end))
    node_columns = ["node", "label", "width", "copies", "clique", "embedding"]
    per_pass = nodes.join(rank_windows, "node").select(
        *node_columns, "places", F.inline("places")
    )
    per_tile_pair = per_pass.withColumn("other", F.explode(candidate_tiles)).select(
        *node_columns,
        F.col("places.rank").alias("ranks"),
        F.col("places.last").alias("lasts"),
        "pass",
        F.least(tile_index("rank"), "other").alias("low_tile"),
        F.greatest(tile_index("rank"), "other").alias("high_tile"),
    )
    tile_pairs = per_tile_pair.groupBy("pass", "width", "low_tile", "high_tile")
    return tile_pairs.applyInArrow(
        link_tile_pair, "node bigint, parent bigint, n_links bigint"
    )


def _link_tiles(rows: pa.Table, min_cosine: float, tile_rows: int) -> pa.Table:
    """Compare each row of the low tile with the higher-ranked rows of the high tile that fall within its window."""
    current_pass, low_tile, high_tile = (
        rows[name][0].as_py() for name in ("pass", "low_tile", "high_tile")
    )
    rows = rows.take(np.argsort(as_matrix(rows["ranks"])[:, current_pass]))
    ranks = as_matrix(rows["ranks"]).T.copy()
    last_ranks = as_matrix(rows["lasts"]).T.copy()
    vectors = _l2_normalise(rows["embedding"])
    copies = rows["copies"].to_numpy()
    nodes = rows["node"].to_numpy()
    labels = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    clique_ids = np.where(
        rows["clique"].to_numpy() == NO_CLIQUE,
        -1 - np.arange(len(nodes)),
        rows["clique"].to_numpy(),
    )
    low_end, high_start = np.searchsorted(
        ranks[current_pass], [(low_tile + 1) * tile_rows, high_tile * tile_rows]
    )
    window_ends = np.searchsorted(
        ranks[current_pass], last_ranks[current_pass], "right"
    )

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for batch_start in range(0, low_end, MATMUL_BATCH_ROWS):
        left = slice(batch_start, min(batch_start + MATMUL_BATCH_ROWS, low_end))
        right = slice(max(batch_start, high_start), window_ends[left].max())
        adjacency = (vectors[left] @ vectors[right].T >= min_cosine) & (
            ranks[current_pass, right] > ranks[current_pass, left, None]
        )
        adjacency &= (labels[right] == labels[left, None]) & (
            clique_ids[right] != clique_ids[left, None]
        )
        for pass_index in reversed(range(current_pass + 1)):
            if not adjacency.any():
                break
            rank = ranks[pass_index]
            last_rank = last_ranks[pass_index]
            in_window = (rank[right] <= last_rank[left, None]) & (
                rank[left, None] <= last_rank[right]
            )
            adjacency &= in_window if pass_index == current_pass else ~in_window
        else:
            link_counts[left] += adjacency @ copies[right]
            link_counts[right] += copies[left] @ adjacency
            roots = _union_adjacent(roots, left, right, adjacency)
    return pa.table(
        {"node": nodes, "parent": nodes[roots], "n_links": link_counts}
    ).filter(link_counts > 0)


def _union_adjacent(
    roots: np.ndarray, left: slice, right: slice, adjacency: np.ndarray
) -> np.ndarray:
    """Union the sets connected by an adjacency matrix, using one edge per row and column in each iteration."""
    while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
        rows = np.flatnonzero(unmerged.any(axis=1))
        columns = np.flatnonzero(unmerged.any(axis=0))
        rows, columns = np.append(rows, unmerged.argmax(axis=0)[columns]), np.append(
            unmerged.argmax(axis=1)[rows], columns
        )
        roots = union_sets(roots, left.start + rows, right.start + columns)
    return roots


def _summarise_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct vector's link count, including exact duplicates, and its component's smallest id."""
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_roots = nodes.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    root = F.coalesce("parent", "node")
    with_roots = materialise(
        with_roots.select(
            "content", "first_id", n_links.alias("n_links"), root.alias("root")
        )
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_left_join(with_roots, components, "root", "content").select(
        "content", "n_links", "component_id"
    )


def _l2_normalise(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale non-zero vectors to unit length. Max-abs scaling first avoids overflow and underflow when squaring."""
    vectors = as_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
