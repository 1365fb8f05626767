import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from riskspark.llm import embedding_dedup as dedup
from riskspark.llm import queries, queries_sql
from riskspark.llm.embedding_dedup import find_near_duplicate_vectors, plan_passes
from riskspark.llm.top_k import SortedLists, top_k_by_inner_product
from riskspark.sources.tables import create_small_df
from tests.llm.support import find_connected_components, add_extra_columns
from tests.support import assert_matches_sql, assert_same_rows

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
LABELLED_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def top_k_brute_force(query_vectors, rows, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (3, 1000), (24, 10)])
def test_top_k_matches_brute_force_across_shards_and_ties(spark, width, spread):
    rows = list(
        enumerate(
            np.random.default_rng(width)
            .integers(-spread, spread, (600, width))
            .tolist()
        )
    )
    query_vectors = [*rows[::15], (-1, [0] * width)]
    input_dfs = (
        create_small_df(spark, input_rows, INTEGER_VECTOR_SCHEMA)
        for input_rows in (query_vectors, rows)
    )
    result_df = top_k_by_inner_product(*input_dfs, k=7, shard_rows=2000, query_rows=8)
    assert_same_rows(result_df.collect(), top_k_brute_force(query_vectors, rows, 7))


@pytest.mark.parametrize("query", [[3, 1, 2], [-1, 0, 5], [0, 0, -2]])
def test_threshold_search_terminates_early_with_exact_results(query):
    vectors = np.random.default_rng(0).normal(0, 30, (20_000, 3)).astype(np.int64)
    top_ids, _, num_scored = SortedLists(np.arange(len(vectors)), vectors).search(
        np.array([-1]), np.array([query]), 10
    )
    assert (
        top_ids[0].tolist()
        == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    )
    assert num_scored[0] < len(vectors) / 5


def test_top_k_handles_edge_cases(spark):
    large = 2**30 + 1
    valid_rows = [
        (1, [1, 2]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (4, [1, 1, 9]),
        (1, [-1, 0]),
        (5, [large, 1]),
        (6, [large, 2]),
    ]
    df = create_small_df(
        spark,
        [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9])],
        INTEGER_VECTOR_SCHEMA,
    )
    df = add_extra_columns(df, "score", "shard", "rank")
    query_vectors = {(vec_id, tuple(vector)) for vec_id, vector in valid_rows}
    assert_same_rows(
        top_k_by_inner_product(df, df, 20).collect(),
        top_k_brute_force(query_vectors, valid_rows, 20),
    )
    assert top_k_by_inner_product(df, df.limit(0), 3).isEmpty()
    assert top_k_by_inner_product(df.limit(0), df, 3).isEmpty()


def test_top_k_raises_on_potential_score_overflow(spark):
    df = create_small_df(spark, [(1, [2**40]), (2, [2**40])], INTEGER_VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="overflow"):
        top_k_by_inner_product(df, df, 1).collect()


def test_nearest_embeddings_query_matches_sql(spark, data_dir, tmp_path):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        queries_sql.NEAREST_EMBEDDINGS,
        data_dir,
    )
    rows = [
        (0, [0.5, -0.01]),
        (-20, [-1.0, 0.3]),
        (1, [0.2, 0.2]),
        (40, [math.nan, 1.0]),
        (2, [math.inf, 0.0]),
    ]
    df = create_small_df(
        spark, [*rows, (3, None)], "vec_id bigint, embedding array<float>"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_matches_sql(
        queries.nearest_embeddings(spark, tmp_path),
        queries_sql.NEAREST_EMBEDDINGS,
        tmp_path,
    )


def make_synthetic_vectors():
    """Generate random vectors, a dense cluster far larger than a window, a loose cluster, a chain and duplicates."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 16))
    dense_cluster = points[0] + rng.normal(0, 0.03, (150, 16))
    loose_cluster = points[1] + rng.normal(0, 0.13, (25, 16))
    angles = np.arange(12)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    points = np.concatenate(
        [
            points,
            dense_cluster,
            loose_cluster,
            chain,
            np.repeat(points[2:3], 30, axis=0),
            3 * points[3:9],
        ]
    )
    labels = (rng.random(len(points)) < 0.1).astype(int)
    order = rng.permutation(len(points))
    return points[order], labels[order]


@pytest.mark.parametrize(
    "tuning", [{}, {"window": 8, "tile_rows": 64}, {"within": None}]
)
def test_near_duplicates_match_brute_force(spark, tuning):
    points, labels = make_synthetic_vectors()
    df = create_small_df(
        spark,
        zip(range(len(points)), points.tolist(), labels.tolist()),
        LABELLED_VECTOR_SCHEMA,
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (
        (labels[:, None] == labels) | ("within" in tuning)
    )
    roots = find_connected_components(range(len(points)), lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert_same_rows(find_near_duplicate_vectors(df, **tuning).collect(), expected)


def test_counts_dense_cluster_edges_without_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows_sent = spark.sparkContext.accumulator(0)
    link_tiles = dedup._link_tiles
    monkeypatch.setattr(
        dedup,
        "_link_tiles",
        lambda rows, *args: rows_sent.add(len(rows)) or link_tiles(rows, *args),
    )
    points = np.concatenate(
        [1 + rng.normal(0, 0.02, (1000, 16)), rng.normal(size=(500, 16))]
    )
    df = create_small_df(
        spark,
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
        LABELLED_VECTOR_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(df, window=8, tile_rows=64).select(
        "vec_id", "n_links", "component_id"
    )
    assert sorted(result_df.collect()) == [
        (i, 999, 0) if i < 1000 else (i, 0, i) for i in range(1500)
    ]
    assert (
        rows_sent.value < 3 * len(points) * plan_passes(len(points), 0.98, 0.999, 8)[1]
    )


def test_near_duplicate_detection_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (None, [1e-200, 1e-200], 1),
        (5, [1e200, 1e200], 1),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (5, 3, 2, False),
    ]
    df = add_extra_columns(
        create_small_df(spark, rows, LABELLED_VECTOR_SCHEMA), "node", "content", "kept"
    )
    assert_same_rows(find_near_duplicate_vectors(df).collect(), expected)
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()


@pytest.mark.parametrize("vectors", [100, 10**6, 10**10])
def test_plan_passes_meets_target_recall_at_any_scale(vectors):
    num_bits, num_passes = plan_passes(vectors, 0.98, 0.999, 64)
    assert vectors / 2**num_bits <= 32
    assert 1 - (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_passes >= 0.999
