from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskspark.llm import mixing, queries
from riskspark.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    tempered_weights,
    to_integer_weights,
)
from riskspark.sources.tables import read_table, create_small_df
from tests.llm.support import add_extra_columns
from tests.support import assert_same_table, session_settings


def create_source_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, source string, text string")


def assert_proportional_mix(schedule, weights):
    slot_counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        assert all(
            abs(
                slot_counts[name]
                - Fraction(num_slots * weights[name], sum(weights.values()))
            )
            < 1
            for name in weights
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_its_share(quotas):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(earliest_deadline_first(quotas))
        for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(quotas))], dict(enumerate(quotas))
    )


def test_slots_match_sequential_earliest_deadline_first_schedule(spark):
    weights = {"a": 7, "b": 3, "c": 1, None: 2}
    docs = create_source_documents_df(
        spark,
        [
            (doc_id, ["a", "b", "c", None, "c", "other"][doc_id % 6], "x")
            for doc_id in range(900)
        ],
    )
    rows = (
        mix_sources(docs, weights, budget=200, block_size=2, size=F.lit(1))
        .orderBy("slot", "offset")
        .collect()
    )
    assert [(row.slot, row.offset) for row in rows] == [
        divmod(position, 2) for position in range(200)
    ]
    assert len({row.doc_id for row in rows}) == 200 and all(
        row.release <= row.slot < row.deadline for row in rows
    )

    slot_counts, expected = Counter(), []
    for slot in range(100):
        eligible_sources = [
            name for name in weights if slot_counts[name] * 13 // weights[name] <= slot
        ]
        expected.append(
            min(
                eligible_sources,
                key=lambda name: -(-(slot_counts[name] + 1) * 13 // weights[name]),
            )
        )
        slot_counts[expected[-1]] += 1
    assert [row.source for row in rows[::2]] == expected
    assert_proportional_mix(expected, weights)


def test_byte_shares_match_weights_regardless_of_partitioning(spark):
    docs = create_source_documents_df(
        spark,
        [
            (doc_id, "hot" if doc_id % 4 else "rare", "é" * (doc_id % 50))
            for doc_id in range(2000)
        ],
    )
    mixed_df = mix_sources(
        docs, {"hot": 0.4, "rare": 0.6}, budget=30_000, block_size=300
    )
    sizes = mixing.source_sizes(mixed_df)
    assert abs(sizes["hot"] - 12_000) < 100 and abs(sizes["rare"] - 18_000) < 100
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_table(
            mix_sources(docs.repartition(7), {"hot": 2, "rare": 3}, 30_000, 300),
            mixed_df,
        )


def test_repeats_small_source_up_to_max_epochs(spark):
    docs = create_source_documents_df(
        spark,
        [(doc_id, "small" if doc_id < 3 else "large", "x") for doc_id in range(100)],
    )
    rows = mix_sources(
        docs, {"small": 1, "large": 1}, budget=40, block_size=1, max_epochs=4
    ).collect()
    assert sorted((row.doc_id, row.epoch) for row in rows if row.source == "small") == [
        divmod(n, 4) for n in range(12)
    ]
    assert [row.epoch for row in rows if row.source == "large"] == [0] * 20


def test_handles_null_empty_duplicate_and_oversized_inputs(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "xy"),
        (3, "a", "xy"),
        (None, "a", "z"),
        (4, None, "x" * 2_000_000),
    ]
    docs = add_extra_columns(
        create_source_documents_df(spark, rows), "size", "row", "quota", "slot", "a.b"
    )
    mixed_rows = mix_sources(
        docs, {"a": 1, None: 1, "absent": 1, "unwanted": 0}, budget=10**7, block_size=10
    ).collect()
    assert Counter(row[:7] for row in mixed_rows) == Counter(
        (*row, "size", "row", "quota", "a.b") for row in rows
    )
    assert len({(row.slot, row.offset) for row in mixed_rows}) == len(rows)
    assert mix_sources(docs, {}, budget=100).isEmpty()
    assert queries.build_tempered_mixture(docs.limit(0)).isEmpty()


def test_computes_integer_and_tempered_weights():
    assert to_integer_weights({"b": 0.25, None: 0.25, "a": 0.5, "c": 0}) == {
        "a": 2,
        "b": 1,
        None: 1,
    }
    assert tempered_weights({"a": 900, "b": 100}, 100, 0.5) == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert tempered_weights({"a": 900, "b": 100}, 800, 0.5) == pytest.approx(
        {"a": 0.875, "b": 0.125}
    )
    with pytest.raises(ValueError, match="not negative"):
        to_integer_weights({"a": -1})


def test_source_mixture_samples_target_shares_without_duplicates(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    mixed_df = queries.source_mixture(spark, data_dir)
    sizes = mixing.source_sizes(docs)
    sampled_sizes = mixing.source_sizes(docs.join(mixed_df.select("doc_id"), "doc_id"))
    budget = queries.MIXTURE_SHARE * sum(sizes.values())
    tolerance = (
        2 * mixing.BLOCK_SIZE + docs.agg(F.max(F.octet_length("text"))).first()[0]
    )
    assert (
        mixed_df.count() == mixed_df.select("doc_id").distinct().count() < docs.count()
    )
    for name, share in tempered_weights(sizes, budget, 0.5).items():
        assert abs(sampled_sizes[name] - share * budget) < tolerance
