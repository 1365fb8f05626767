"""Queries recover from the loss of executor state, and their plans avoid Cartesian and nested loop joins."""

import re

import pytest

from riskspark.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.nearest_embeddings,
        queries.source_mixture,
        queries.packed_sequences,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.archived_pages,
    ],
    ids=lambda query: query.__name__,
)
def test_query_recovers_from_cache_and_shuffle_data_loss(
    spark, small_data_dir, capsys, query
):
    result_df = query(spark, small_data_dir)
    expected = result_df.collect()
    java_context = spark.sparkContext._jsc
    for cached_rdd in list(java_context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    assert_same_rows(result_df.collect(), expected)
    result_df.explain()
    assert expected and not re.search("Cartesian|NestedLoop", capsys.readouterr().out)
