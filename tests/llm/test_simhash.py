import random

import numpy as np
import pytest
import xxhash

from riskspark.llm import queries
from riskspark.llm.components import connected_components
from riskspark.llm.hamming_trie import find_spanning_edges
from riskspark.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from riskspark.sources.tables import read_table, create_small_df
from tests.llm.support import (
    generate_text,
    find_connected_components,
    create_documents_df,
    add_extra_columns,
)
from tests.support import assert_same_rows


def reference_simhash(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (b" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], "uint64"
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_simhash_matches_reference_implementation(spark, shingle_words):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one  TWO",
        "\x0bA b\x0cc d ",
        "É é\x1cx \0 y z",
        "a b c " * 500,
    ]
    texts.append(generate_text(1, 100_000, "cc"))
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", simhash("text", shingle_words))
        .collect()
    )
    assert dict(actual) == {
        doc_id: signed(reference_simhash(text, shingle_words))
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(3, 10_000), (3, 150), (0, 10_000), (6, 10_000)]
)
def test_trie_join_components_match_brute_force(spark, distance, cell_rows):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    # Half of the fingerprints share their first band, creating a skewed trie cell that Spark has to split further.
    fingerprints += [rng.getrandbits(48 if i % 2 else 64) for i in range(60)]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    edges_df = find_spanning_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        cell_rows,
    )
    expected = {
        node: fingerprints[root]
        for node, root in zip(
            fingerprints,
            find_connected_components(fingerprints, within_hamming_distance(distance)),
        )
    }
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_merges_chains_and_stars_across_blocks(spark):
    shuffled = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((300, leaf) for leaf in range(200, 300)),
    ]
    edges += [(7, 7), (900, 900), (None, 3), (1, 0), (1, 0)]
    components_df = connected_components(
        create_small_df(spark, edges, "node bigint, parent bigint"), links_per_block=20
    )
    groups = (range(41), range(100, 140), range(200, 301))
    assert sorted(components_df.collect()) == [
        (node, group[0]) for group in groups for node in group[1:]
    ]


def make_edge_case_rows():
    text = generate_text(1, 2000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, text + " more"),
        (3, text.upper()),
        (None, text),
        (4, generate_text(2, 50)),
    ]
    return rows + [
        (4, generate_text(3, 50)),
        (7, None),
        (6, ""),
        (8, " "),
        (None, generate_text(4, 50)),
        (None, generate_text(4, 50)),
    ]


def test_near_duplicate_groups_handle_edge_cases(spark):
    groups_df = find_near_duplicate_groups(
        add_extra_columns(
            create_documents_df(spark, make_edge_case_rows()), "fingerprint", "identity"
        )
    )
    expected = [
        (5, 3),
        (3, 3),
        (9, 3),
        (3, 3),
        (None, 3),
        (4, 4),
        (4, 4),
        (7, 6),
        (6, 6),
        (8, 6),
        *[(None, None)] * 2,
    ]
    assert_same_rows(groups_df.select("doc_id", "component_id").collect(), expected)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = add_extra_columns(
        create_documents_df(spark, make_edge_case_rows()), "row", "copy", "identity"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(doc_id, "row", "copy", "identity") for doc_id in (3, 4, 4, 6, None)]
    assert_same_rows(deduplicated_df.drop("text").collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_documents_query_matches_brute_force(
    spark, small_data_dir, tmp_path
):
    docs_df = read_table(spark, small_data_dir, "documents").select("doc_id", "text")
    docs_df.union(
        docs_df.selectExpr("-1 - doc_id", "text || ' and more'")
    ).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(read_table(spark, tmp_path, "documents").collect())
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_connected_components(fingerprints, within_hamming_distance(3))
    expected = [
        (row.doc_id, f"{fingerprint:016x}", rows[root].doc_id)
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert len(set(roots)) < len(set(fingerprints))
    assert_same_rows(
        queries.near_duplicate_documents(spark, tmp_path).collect(), expected
    )
