import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskspark.llm import queries
from riskspark.llm.arrays import lengths_to_bounds
from riskspark.llm.repeats import (
    remove_repeats,
    find_repeat_groups,
    deduplicate_substrings,
)
from riskspark.llm.segments import Segmenter
from riskspark.llm.suffix_array import find_repeats
from riskspark.sources.tables import read_table
from tests.llm.support import generate_text, create_documents_df, add_extra_columns
from tests.support import assert_same_rows, collect_by_key


def remove_repeats_brute_force(rows, window=50):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for sort_key, data in sorted(encoded_docs):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], sort_key)
    for (doc_id, _), (sort_key, data) in zip(rows, encoded_docs):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] < sort_key:
                removed_mask[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_repeats_removed(spark, rows, window=50, **tuning):
    result_rows = remove_repeats(
        create_documents_df(spark, rows), window, **tuning
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, remove_repeats_brute_force(rows, window))


def make_edge_case_corpus():
    passage = generate_text(0, 60)
    line = generate_text(1, 12, "cc")
    texts = [
        f"{generate_text(seed, 15)} {passage[seed:]} {generate_text(-seed, 15, 'bb')}\n{line}"
        for seed in range(2, 40)
    ]
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 50,
        "x" * 5000,
        "ab\0" * 400,
        "\0" * 70,
        "\0" * 90,
    ]
    texts += [passage[:30], passage[30:60], passage, passage]
    rows = list(zip(random.Random(0).sample(range(-20, 100), len(texts)), texts))
    return (
        rows
        + [
            (None, passage),
            (None, generate_text(77, 30)),
            (None, generate_text(77, 30)),
            (200, generate_text(78, 30)),
        ]
        * 2
    )


@pytest.mark.parametrize(
    "tuning", [{}, {"block_bytes": 3000}, {"block_bytes": 3000, "crowded": 5}]
)
def test_remove_repeats_matches_brute_force_regardless_of_partitioning(spark, tuning):
    assert_repeats_removed(spark, make_edge_case_corpus(), **tuning)


@pytest.mark.parametrize("window", [8, 21])
def test_remove_repeats_matches_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("aaaaab", k=rng.randint(0, 120))))
        for doc_id in range(60)
    ]
    assert_repeats_removed(spark, rows, window, block_bytes=700, crowded=40)


def test_documents_are_scanned_and_shuffled_once(spark, small_data_dir, capsys):
    result_df = remove_repeats(
        read_table(spark, small_data_dir, "documents"), block_bytes=200_000
    )
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan") == 1
        and len(re.findall(r"- Exchange \w+\(\w*\(?block#", final_plan)) == 1
    )


def test_finds_repeats_throughout_very_long_document(spark):
    long_text = generate_text(5, 150_000)
    assert_repeats_removed(
        spark, [(1, long_text[-80:]), (2, long_text), (3, long_text[400_000:400_100])]
    )


def test_handles_empty_input_and_input_without_repeats(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
    assert (
        find_repeat_groups(
            create_documents_df(spark, [(1, None), (2, generate_text(2, 40))])
        ).collect()
        == []
    )


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = create_documents_df(spark, [(1, "x" * 60), (2, "x" * 60 + "y")])
    docs_df = add_extra_columns(docs_df, "block", "others", "kept", "a.b", "row")
    row = collect_by_key(remove_repeats(docs_df), "doc_id")[2]
    assert (row.block, row.others, row["a.b"], bytes(row.kept)) == (
        "block",
        "others",
        "a.b",
        b"y",
    )
    assert tuple(collect_by_key(deduplicate_substrings(docs_df), "doc_id")[2]) == (
        2,
        "y",
        "block",
        "others",
        "kept",
        "a.b",
        "row",
    )


def test_deduplication_drops_partial_characters_and_fully_duplicated_documents(spark):
    # In documents 1 and 2, the characters before the shared text have the same last UTF-8 byte and those after it
    # have the same first byte, so the removed span splits two characters.
    shared_text = generate_text(3, 20)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"ĩ{shared_text}è"),
            (2, f"<é{shared_text}é>"),
            (3, shared_text),
            (4, None),
            (5, ""),
        ],
    )
    docs_df = docs_df.union(create_documents_df(spark, [(6, f"{shared_text}è")]))
    assert dict(deduplicate_substrings(docs_df).collect()) == {
        1: f"ĩ{shared_text}è",
        2: "<>",
        4: "",
        5: "",
    }


def test_repeat_groups_list_all_occurrences_and_account_for_removed_bytes(spark):
    rows = [
        (doc_id, text or "")
        for doc_id, (_, text) in enumerate(make_edge_case_corpus())
        if len(text or "") < 1000
    ]
    encoded_docs = {doc_id: text.encode() for doc_id, text in rows}
    occurrences = sorted(
        find_repeat_groups(create_documents_df(spark, rows), block_bytes=5000).collect()
    )
    removed_masks = {
        doc_id: np.zeros(len(data), bool) for doc_id, data in encoded_docs.items()
    }
    for _, group in groupby(occurrences, lambda row: row.repeat_id):
        group = list(group)
        assert (
            len(
                {
                    encoded_docs[row.doc_id][row.start : row.start + row.length]
                    for row in group
                }
            )
            == 1
        )
        assert len(group) > 1 and {row.occurrences for row in group} == {
            len(set(group))
        }
        assert {row.first_doc_id for row in group} == {min(row.doc_id for row in group)}
        for row in group:
            removed_masks[row.doc_id][row.start : row.start + row.length] |= (
                row.doc_id > row.first_doc_id
            )
    expected = {
        doc_id: size - len(remaining)
        for doc_id, size, _, remaining in remove_repeats_brute_force(rows)
    }
    assert {doc_id: mask.sum() for doc_id, mask in removed_masks.items()} == expected


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("\0ab", min_size=3, max_size=9),
        st.integers(1, 2),
        min_size=1,
        max_size=6,
    )
)
def test_find_repeats_returns_exactly_the_maximal_repeats(counts):
    strings = list(counts)
    occurrences = defaultdict(set)
    contexts = defaultdict(list)
    for string_id, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences[string[start:end]].add((string_id, start, end - start))
                for sentinel in (
                    (string_id, copy_id) for copy_id in range(counts[string])
                ):
                    contexts[string[start:end]].append(
                        (string[:start][-1:] or sentinel, string[end:][:1] or sentinel)
                    )
    maximal = [
        repeat
        for repeat, sides in contexts.items()
        if all(len(set(side)) > 1 for side in zip(*sides))
    ]

    padded = np.array(
        [list(string.encode().ljust(9, b"\0")) for string in strings], np.uint8
    )
    repeats = find_repeats(
        padded,
        np.array([len(string) for string in strings]),
        np.array(list(counts.values())),
        3,
    )
    groups = [
        sorted(match[1:] for match in group)
        for _, group in groupby(zip(*repeats), lambda match: match[0])
    ]
    assert sorted(groups) == sorted(sorted(occurrences[repeat]) for repeat in maximal)


def test_segments_cover_each_window_once_and_identical_windows_share_anchor():
    texts = [
        generate_text(1, 6000).encode(),
        b"short",
        b"",
        generate_text(1, 6000).encode()[777:],
        b"z" * 300,
    ]
    data = b"".join(texts)
    bounds = lengths_to_bounds([len(text) for text in texts])
    _, starts, lengths, anchors = Segmenter(50).cut(
        np.frombuffer(data, np.uint8), bounds
    )
    offsets = [
        offset
        for start, length in zip(starts, lengths)
        for offset in range(start, start + length - 49)
    ]
    assert offsets == [
        offset
        for start, end in zip(bounds, bounds[1:])
        for offset in range(start, end - 49)
    ]
    windows = [data[offset : offset + 50] for offset in offsets]
    assert len(set(zip(windows, np.repeat(anchors, lengths - 49)))) == len(set(windows))


def test_repeated_passages_query_matches_brute_force(spark, small_data_dir):
    rows = (
        read_table(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in remove_repeats_brute_force(rows)
    ]
    assert_same_rows(
        queries.repeated_passages(spark, small_data_dir).collect(), expected
    )
