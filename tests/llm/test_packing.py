from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from riskspark.llm import queries
from riskspark.llm.packing import LENGTHS, pack_best_fit, pack_documents
from riskspark.sources.tables import read_table
from tests.llm.support import generate_text, create_documents_df, add_extra_columns
from tests.support import assert_same_table

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def unpack_sequences(sequences):
    """Reassemble the tokens for each document ID from packed sequences, ordered by start offset."""
    pieces = defaultdict(list)
    for sequence in sequences:
        assert len(sequence.input_ids) == sequence.n_tokens <= sequence.capacity
        tokens = sequence.input_ids
        for doc_id, start, length in sequence.pieces:
            pieces[doc_id].append((start, tokens[:length]))
            tokens = tokens[length:]
        assert not tokens
    return {
        doc_id: [token for _, part in sorted(parts) for token in part]
        for doc_id, parts in pieces.items()
    }


def test_best_fit_matches_hand_computed_example():
    # 11 needs a bin of 16; 6 opens a bin of 8 (lowest cost per token); 5 fills the first bin; the last bin shrinks to 4.
    assert pack_best_fit([11, 6, 5, 3, 2], COSTS) == ([0, 1, 0, 2, 1], [16, 8, 4])


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_brute_force_search(sizes):
    free_space, loads, expected = [], [], []
    for size in sizes:
        candidates = [
            (free, bin_index)
            for bin_index, free in enumerate(free_space)
            if free >= size
        ]
        if not candidates:
            free_space.append(8 if size <= 8 else 16)
            loads.append(0)
        expected.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[expected[-1]] -= size
        loads[expected[-1]] += size
    assert pack_best_fit(sizes, COSTS) == (
        expected,
        [min(length for length in COSTS if length >= load) for load in loads],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(" \n\t\x01\x02\x1c\x85\xa0\u3000's1a.é客", max_size=30)
        | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [tokenizer.encoding.encode_ordinary(text or "") for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_long_text_encoding_matches_unchunked_encoding(tokenizer):
    text = generate_text(1, 30_000, "bb").replace("pf ", "pf  \n\n ")
    char_runs = [" " * 2_000_000, "x" * 200_000, "客" * 50_000]
    tokens, *run_tokens = tokenizer.encode(pa.array([text, *char_runs])).to_pylist()
    assert tokens == tokenizer.encoding.encode_ordinary(text)
    assert list(map(tokenizer.encoding.decode, run_tokens)) == char_runs


def test_preserves_all_tokens_for_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (None, "kari"),
        (5, generate_text(5, 3000)),
        (6, "to"),
        (6, "to"),
    ]
    docs = add_extra_columns(create_documents_df(spark, rows), "shard", "capacity")
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encoding.encode_ordinary(text or ""),
            tokenizer.end_of_text,
        ]
    packed_df = pack_documents(docs, tokenizer, COSTS, shard_bytes=8000)
    assert unpack_sequences(packed_df.collect()) == expected
    assert_same_table(
        pack_documents(docs.repartition(3), tokenizer, COSTS, shard_bytes=8000),
        packed_df,
    )
    assert pack_documents(docs.limit(0), tokenizer).isEmpty()


def test_duplicate_rows_do_not_skew_shards(spark, tokenizer):
    rows = (
        [(None, generate_text(1, 12))] * 600
        + [(-1, None)] * 601
        + [(n, generate_text(n, 12)) for n in range(300)]
    )
    docs = create_documents_df(spark, rows)
    sequences = sorted(pack_documents(docs, tokenizer, shard_bytes=4000).collect())
    pieces = [
        (row.sequence_id >> 32, piece.doc_id)
        for row in sequences
        for piece in row.pieces
    ]
    assert Counter(doc_id for _, doc_id in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(Counter(shard for shard, _ in pieces).values()) < 150
    assert (
        sorted(
            pack_documents(docs.repartition(3), tokenizer, shard_bytes=4000).collect()
        )
        == sequences
    )


def test_keep_order_preserves_file_and_row_order(spark, tokenizer, tmp_path):
    doc_ids = [(37 * position) % 90 for position in range(90)]
    for part, start in (("00002", 0), ("99999", 30), ("100000", 60)):
        part_ids = doc_ids[start : start + 30]
        table = pa.table(
            {
                "doc_id": part_ids,
                "text": [generate_text(n, 1 + n % 9) for n in part_ids],
                "_metadata": part_ids,
                "place": part_ids,
            }
        )
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=7)
    docs = spark.read.parquet(str(tmp_path))
    sequences = sorted(
        pack_documents(
            docs, tokenizer, COSTS, shard_bytes=400, keep_order=True
        ).collect()
    )
    assert unpack_sequences(sequences) == unpack_sequences(
        pack_documents(docs, tokenizer, COSTS).collect()
    )

    start_positions = [
        (doc_ids.index(row.pieces[0].doc_id), row.pieces[0].start) for row in sequences
    ]
    shard_by_doc = {
        piece.doc_id: row.sequence_id >> 32 for row in sequences for piece in row.pieces
    }
    assert start_positions == sorted(start_positions)
    assert [shard_by_doc[doc_id] for doc_id in doc_ids] == sorted(
        shard_by_doc.values()
    ) and len(set(shard_by_doc.values())) > 3


def test_keep_order_handles_edge_case_empty_and_in_memory_inputs(
    spark, tokenizer, tmp_path
):
    docs = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "kari"),
            (5, generate_text(5, 300)),
            (6, "to"),
            (6, "to"),
        ],
    )
    docs.write.parquet(str(tmp_path / "docs"))
    parquet_df = spark.read.parquet(str(tmp_path / "docs"))
    expected = pack_documents(docs, tokenizer, COSTS)
    assert unpack_sequences(
        pack_documents(parquet_df, tokenizer, COSTS, keep_order=True).collect()
    ) == unpack_sequences(expected.collect())
    assert pack_documents(
        parquet_df.filter("doc_id < 0"), tokenizer, keep_order=True
    ).isEmpty()
    assert_same_table(pack_documents(docs, tokenizer, COSTS, keep_order=True), expected)


def test_packed_sequences_round_trip_with_minimal_padding(spark, data_dir, tokenizer):
    sequences = queries.packed_sequences(spark, data_dir).collect()
    texts = {
        doc_id: tokenizer.encoding.decode(tokens[:-1])
        for doc_id, tokens in unpack_sequences(sequences).items()
    }
    assert texts == dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(
        row.capacity == min(length for length in LENGTHS if length >= row.n_tokens)
        for row in sequences
    )
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )
