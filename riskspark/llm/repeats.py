"""Exact substring deduplication using a distributed suffix array.

A single suffix array would be many times the size of the corpus. However, suffixes can only form a repeat if
their first ``min_bytes`` are equal, in which case they share an anchor (see ``segments``). The array can
therefore be partitioned by anchor, skipping anchors that occur only once:

1. *Blocks* of documents send their anchors to hash *buckets*, which return those that occur more than once.
2. Blocks send the distinct segments for these anchors.
3. Buckets build and scan an enhanced suffix array of the segments (see ``suffix_array``). They send each
   block the positions of maximal repeats in its segments and the first document containing each repeat.

Hashes are used only for partitioning; repeats are found by comparing bytes. To limit skew, a *hot* anchor, such
as one in a line shared by a third of the documents, is split: each of its windows is routed by its own hash.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.functions.values import column
from riskspark.llm.arrays import (
    lengths_to_bounds,
    distinct_rows,
    expand_ranges,
    concat_bytes,
    to_list_array,
    align_to_char_boundaries,
    release_freed_memory,
    run_bounds,
    splitmix64,
    stable_argsort,
    split_bytes,
    to_struct_array,
)
from riskspark.llm.blocks import block_count, hash_block_id, total_text_bytes
from riskspark.llm.parcels import (
    MESSAGE_SCHEMA,
    to_structured_array,
    deserialise_records,
    serialise_records,
)
from riskspark.llm.segments import WORD_BYTES, Segmenter
from riskspark.llm.suffix_array import find_repeats
from riskspark.operators.validation import require_columns

MIN_BYTES = 50
SEGMENTS_PER_ARRAY = 2048
BEFORE_ALL = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Every block sends a message to every bucket. For very large corpora, block size therefore scales with the
# square root of corpus size, so that each message still covers BYTES_PER_MESSAGE of text.
BLOCK_BYTES = 8 * 2**20
BYTES_PER_MESSAGE = 512

# An anchor is hot once its segment count reaches the block size divided by this value: about 10,000 by default.
BYTES_PER_HOT_SEGMENT = 800

ANCHOR_DTYPE = np.dtype([("anchor", np.uint32), ("count", np.uint32)])
SHARED_ANCHOR_DTYPE = np.dtype([("anchor", np.uint32), ("crowded", bool)])
MATCH_DTYPE = np.dtype(
    [
        ("segment", np.int32),
        ("offset", np.uint16),
        ("length", np.uint16),
        ("first_doc", np.int64),
    ]
)
REPEAT_MATCH_DTYPE = np.dtype(
    [*MATCH_DTYPE.descr, ("repeat", np.int64), ("count", np.int64)]
)

REMOVAL_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
)
OCCURRENCE_SCHEMA = "repeat_id bigint, length int, occurrences bigint, first_doc_id bigint, doc_id bigint, start bigint"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int | None = None,
    crowded: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns the input rows and columns, with ``text`` replaced by ``n_bytes`` (its UTF-8 size), ``removed``
    (the maximal removed spans, as half-open byte ranges) and ``kept`` (the remaining bytes). Existing columns
    with those names are replaced. Substrings are matched against the original input and never span documents.
    With ``whole_characters``, removed spans are extended to character boundaries.

    Null text is treated as empty. Rows with the same ``doc_id``, including duplicates, are not deduplicated
    against each other, and null ids sort last. Empty input returns no rows.

    Each task holds about ``block_bytes`` of text (8 MB by default, rising to 230 MB for a 100 TB corpus), or a
    single document if that is larger. Anchors with at least ``crowded`` segments are treated as hot and split.
    Neither setting affects the result.
    """
    search, blocks = _partition_documents(
        docs, min_bytes, block_bytes, crowded, MATCH_DTYPE
    )
    schema = StructType([blocks.schema["others"], *StructType.fromDDL(REMOVAL_SCHEMA)])
    remove_spans = partial(search.cut_texts, whole_characters=whole_characters)
    return _run_search(search, blocks, remove_spans, schema).select(
        "others.*", "n_bytes", "removed", "kept"
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate ``text`` with ``remove_repeats``, dropping documents whose text is removed entirely.

    If a removed span splits a character, the whole character is removed. Null text becomes empty.
    """
    other_columns = F.struct(*(column(name) for name in docs.columns if name != "text"))
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", other_columns.alias("row")),
        min_bytes,
        whole_characters=True,
    )
    remaining = deduplicated.filter((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    return remaining.select("row.*", F.col("kept").cast("string").alias("text")).select(
        *map(column, docs.columns)
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int | None = None,
    crowded: int | None = None,
) -> DataFrame:
    """Return one row per occurrence of the repeats found by ``remove_repeats``, including those within a document.

    Rows with the same ``repeat_id`` refer to the same ``length`` bytes, at offset ``start`` in ``doc_id``. Each
    row also has the group's ``occurrences`` count and ``first_doc_id``. Repeats are maximal within their segments,
    which are shorter than twice ``min_bytes``, so a long passage appears as a sequence of overlapping groups. This
    keeps the output size linear where near duplicates would produce quadratically many longer repeats.
    """
    search, blocks = _partition_documents(
        docs.select("doc_id", "text"),
        min_bytes,
        block_bytes,
        crowded,
        REPEAT_MATCH_DTYPE,
    )
    return _run_search(search, blocks, search.list_occurrences, OCCURRENCE_SCHEMA)


def _partition_documents(
    docs: DataFrame,
    min_bytes: int,
    block_bytes: int | None,
    crowded: int | None,
    match_dtype: np.dtype,
):
    require_columns(docs, ["doc_id", "text"])
    total_bytes = total_text_bytes(docs)
    block_bytes = block_bytes or max(
        BLOCK_BYTES, math.isqrt(total_bytes * BYTES_PER_MESSAGE)
    )
    crowded = crowded or max(block_bytes, BLOCK_BYTES) // BYTES_PER_HOT_SEGMENT
    n_blocks = block_count(docs.sparkSession, total_bytes, block_bytes)
    blocks = docs.select(
        hash_block_id(n_blocks, "doc_id", "text").alias("block"),
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("binary"),
        F.struct(
            *(
                column(name)
                for name in docs.drop("text", "n_bytes", "removed", "kept").columns
            )
        ).alias("others"),
    )
    return _Search(Segmenter(min_bytes), n_blocks, crowded, match_dtype), blocks


def _run_search(
    search: "_Search", blocks: DataFrame, finalise: Callable, schema: StructType | str
) -> DataFrame:
    """Build a single plan for the three steps, shuffling the texts once and reading that shuffle three times."""

    def repartition(rows: DataFrame, id_column: str = "receiver") -> DataFrame:
        return rows.repartitionById(search.buckets, id_column)

    def apply_per_bucket(messages: DataFrame, step: Callable) -> DataFrame:
        buckets = repartition(messages).groupBy("receiver")
        return buckets.applyInArrow(
            lambda key, received: step(key[0].as_py(), received), MESSAGE_SCHEMA
        )

    def apply_per_block(
        messages: DataFrame, step: Callable, output_schema: StructType | str
    ) -> DataFrame:
        cogrouped = texts.cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda key, rows, received: step(key[0].as_py(), rows, received),
            output_schema,
        )

    texts = repartition(blocks, "block").groupBy("block")
    anchors = texts.applyInArrow(
        lambda key, rows: search.send_anchors(key[0].as_py(), rows), MESSAGE_SCHEMA
    )
    shared_anchors = repartition(apply_per_bucket(anchors, search.answer_anchors))
    matches = apply_per_bucket(
        apply_per_block(shared_anchors, search.send_segments, MESSAGE_SCHEMA),
        search.answer_segments,
    )
    responses = shared_anchors.withColumn("is_finding", F.lit(False)).union(
        matches.withColumn("is_finding", F.lit(True))
    )
    return apply_per_block(repartition(responses), finalise, schema)


class _Block:
    """A block's concatenated texts, sorted so that the layout is independent of input row order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].fill_null(NO_ID).to_numpy()
        self.data, self.bounds = concat_bytes(self.rows["text"])


class _Places(NamedTuple):
    """Occurrences of distinct strings, sorted by string. Each has an ``owner`` (text or segment) and a ``start``."""

    bounds: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    @classmethod
    def of(
        cls, string_idx: np.ndarray, owner: np.ndarray, start: np.ndarray
    ) -> "_Places":
        order = stable_argsort(string_idx)
        return cls(run_bounds(string_idx[order]), owner[order], start[order])

    def combine(self, operation: np.ufunc, owner_values: np.ndarray) -> np.ndarray:
        """Aggregate ``owner_values`` over the occurrences of each string using ``operation``."""
        return operation.reduceat(owner_values[self.owner], self.bounds[:-1])

    def locate(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand each match to all occurrences of its string, returning the matches, owners and start offsets."""
        string_idx = matches["segment"]
        match_idx, occurrence_idx = expand_ranges(
            self.bounds[string_idx], np.diff(self.bounds)[string_idx]
        )
        matches = matches.take(match_idx)
        return (
            matches,
            self.owner[occurrence_idx],
            self.start[occurrence_idx] + matches["offset"],
        )


class _OutgoingSegments(NamedTuple):
    """The distinct strings a block sends, their positions ``in_segments``, and the segments' positions ``in_texts``."""

    addresses: np.ndarray
    contents: np.ndarray
    in_segments: _Places
    in_texts: _Places


@dataclass(frozen=True)
class _Search:
    """The per-block and per-bucket search steps. An *address* is a bucket id followed by 32 bits of an anchor."""

    segmenter: Segmenter
    buckets: int
    crowded: int
    finding: np.dtype

    @property
    def segment(self) -> np.dtype:
        numeric_fields = [
            ("anchor", np.uint32),
            ("segment", np.int32),
            ("count", np.int32),
            ("first_doc", np.int64),
        ]
        return np.dtype([*numeric_fields, ("contents", self.segmenter.contents_type)])

    def send_anchors(self, block_id: int, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        addresses = np.sort(
            self._addresses(self.segmenter.cut(block.data, block.bounds)[-1])
        )
        runs = run_bounds(addresses)
        addresses = addresses[runs[:-1]]
        counts = np.diff(runs)
        return serialise_records(
            block_id,
            addresses >> 32,
            to_structured_array(ANCHOR_DTYPE, anchor=addresses, count=counts),
        )

    def answer_anchors(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        block_ids, received = deserialise_records(messages, ANCHOR_DTYPE)
        order = stable_argsort(received["anchor"])
        anchors = received["anchor"][order]
        runs = run_bounds(anchors)
        counts = np.repeat(
            np.diff(lengths_to_bounds(received["count"][order])[runs]), np.diff(runs)
        )
        shared_idx = np.flatnonzero(counts > 1)
        responses = to_structured_array(
            SHARED_ANCHOR_DTYPE,
            anchor=anchors[shared_idx],
            crowded=counts[shared_idx] >= self.crowded,
        )
        return serialise_records(bucket_id, block_ids[order[shared_idx]], responses)

    def send_segments(
        self, block_id: int, rows: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        block = _Block(rows)
        addresses, contents, in_segments, in_texts = self._shipment(
            block, shared_anchors
        )
        records = to_structured_array(
            self.segment,
            anchor=addresses,
            segment=np.arange(len(addresses)),
            count=in_segments.combine(np.add, np.diff(in_texts.bounds)),
            first_doc=in_segments.combine(
                np.minimum, in_texts.combine(np.minimum, block.ids)
            ),
            contents=contents,
        )
        return serialise_records(block_id, addresses >> 32, records)

    def answer_segments(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        block_ids, received = deserialise_records(messages, self.segment)
        order = stable_argsort(received["anchor"])
        anchor_bounds = run_bounds(received["anchor"][order])
        array_bounds = anchor_bounds[
            run_bounds(anchor_bounds[:-1] // SEGMENTS_PER_ARRAY)
        ]
        matched_idx = []
        matches = []
        next_repeat_id = bucket_id << 32
        for start, end in pairwise(array_bounds):
            record_idx, batch_matches = self._scan(
                received.take(order[start:end]), next_repeat_id
            )
            next_repeat_id += len(batch_matches)
            record_idx = order[start + record_idx]
            if self.finding == MATCH_DTYPE:
                record_idx, batch_matches = _cuts(received, record_idx, batch_matches)
            matched_idx.append(record_idx)
            matches.append(batch_matches)
        matched_idx = np.concatenate(matched_idx)
        request_order = stable_argsort(matched_idx)
        return serialise_records(
            bucket_id,
            block_ids[matched_idx[request_order]],
            np.concatenate(matches).take(request_order),
        )

    def cut_texts(
        self, _: int, rows: pa.Table, responses: pa.Table, whole_characters: bool
    ) -> pa.Table:
        block, in_texts, matches = self._read_answers(rows, responses)
        matches, text_idx, starts = in_texts.locate(
            _merge_matches(matches["segment"], matches)[1]
        )
        is_duplicate = block.ids[text_idx] > matches["first_doc"]
        text_idx, starts, ends = (
            text_idx[is_duplicate],
            starts[is_duplicate],
            (starts + matches["length"])[is_duplicate],
        )
        if whole_characters:
            starts = np.maximum(
                align_to_char_boundaries(block.data, starts, -1), block.bounds[text_idx]
            )
            ends = np.minimum(
                align_to_char_boundaries(block.data, ends, 1),
                block.bounds[text_idx + 1],
            )
        text_idx, starts, ends = _merge_spans(text_idx, starts, ends)

        span_bounds = np.searchsorted(text_idx, np.arange(len(block.bounds)))
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        spans = to_struct_array(
            start=starts - block.bounds[text_idx], end=ends - block.bounds[text_idx]
        )
        return pa.table(
            {
                "others": block.rows["others"],
                "n_bytes": np.diff(block.bounds),
                "removed": to_list_array(span_bounds, spans),
                "kept": split_bytes(
                    block.data[keep_mask],
                    block.bounds - lengths_to_bounds(ends - starts)[span_bounds],
                ),
            }
        )

    def list_occurrences(self, _: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block, in_texts, matches = self._read_answers(rows, responses)
        matches, text_idx, starts = in_texts.locate(matches)
        return pa.table(
            {
                "repeat_id": matches["repeat"].copy(),
                "length": matches["length"].astype(np.int32),
                "occurrences": matches["count"].copy(),
                "first_doc_id": pa.array(
                    matches["first_doc"].copy(), mask=matches["first_doc"] == NO_ID
                ),
                "doc_id": block.rows["doc_id"].take(text_idx),
                "start": starts - block.bounds[text_idx],
            }
        )

    def _addresses(self, anchors: np.ndarray) -> np.ndarray:
        bucket_ids = (
            (anchors >> np.uint64(32)) * np.uint64(self.buckets)
        ) >> np.uint64(32)
        return bucket_ids.astype(np.int64) << 32 | anchors.astype(np.uint32)

    def _shipment(self, block: _Block, responses: pa.Table) -> _OutgoingSegments:
        """Return the block's distinct segments with a shared anchor, split into distinct windows if it is hot."""
        bucket_ids, shared_anchors = deserialise_records(responses, SHARED_ANCHOR_DTYPE)
        shared_addresses = np.append(bucket_ids << 32 | shared_anchors["anchor"], NO_ID)
        text_idx, starts, lengths, anchors = self.segmenter.cut(
            block.data, block.bounds
        )
        addresses = self._addresses(anchors)
        anchor_idx = np.searchsorted(shared_addresses, addresses)
        candidates = np.flatnonzero(shared_addresses[anchor_idx] == addresses)
        contents = self.segmenter.contents(
            block.data, starts[candidates], lengths[candidates]
        )
        unique_idx, segment_idx = distinct_rows(contents)
        in_texts = _Places.of(segment_idx, text_idx[candidates], starts[candidates])
        unique_candidates = candidates[unique_idx]

        is_hot = shared_anchors["crowded"][anchor_idx[unique_candidates]]
        window_size = self.segmenter.window
        regular_idx = np.flatnonzero(~is_hot)
        hot_idx = np.flatnonzero(is_hot)
        parent_idx, offsets = expand_ranges(
            0, lengths[unique_candidates[hot_idx]] - window_size + 1
        )
        window_starts = starts[unique_candidates[hot_idx]][parent_idx] + offsets
        windows = self.segmenter.contents(block.data, window_starts, window_size)
        unique_window_idx, window_idx = distinct_rows(windows)
        window_addresses = self._addresses(
            _window_hashes(block.data, window_starts[unique_window_idx], window_size)
        )

        release_freed_memory()
        string_idx = np.append(
            np.arange(len(regular_idx)), len(regular_idx) + window_idx
        )
        return _OutgoingSegments(
            np.append(addresses[unique_candidates[regular_idx]], window_addresses),
            np.append(
                contents.take(unique_idx[regular_idx]), windows.take(unique_window_idx)
            ),
            _Places.of(
                string_idx,
                np.append(regular_idx, hot_idx[parent_idx]),
                np.append(np.zeros_like(regular_idx), offsets),
            ),
            in_texts,
        )

    def _scan(
        self, records: np.ndarray, first_repeat_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find repeats and return ``(record indices, matches)``. ``records`` must hold complete anchor groups."""
        unique_idx, string_idx = distinct_rows(records["contents"])
        order = stable_argsort(string_idx)
        bounds = run_bounds(string_idx[order])
        counts = np.add.reduceat(records["count"][order], bounds[:-1], dtype=np.int64)
        first_doc = np.minimum.reduceat(records["first_doc"][order], bounds[:-1])

        strings = records["contents"][unique_idx]
        repeats = find_repeats(
            strings["bytes"],
            strings["length"].astype(np.int64),
            counts,
            self.segmenter.window,
        )
        group_starts = run_bounds(repeats.repeat)[:-1]
        occurrence_idx, sorted_idx = expand_ranges(
            bounds[repeats.string], np.diff(bounds)[repeats.string]
        )
        repeat_idx = repeats.repeat[occurrence_idx]
        return order[sorted_idx], to_structured_array(
            self.finding,
            segment=records["segment"][order[sorted_idx]],
            offset=repeats.offset[occurrence_idx],
            length=repeats.length[occurrence_idx],
            first_doc=np.minimum.reduceat(first_doc[repeats.string], group_starts)[
                repeat_idx
            ],
            repeat=first_repeat_id + repeat_idx,
            count=np.add.reduceat(counts[repeats.string], group_starts)[repeat_idx],
        )

    def _read_answers(
        self, rows: pa.Table, responses: pa.Table
    ) -> tuple[_Block, _Places, np.ndarray]:
        """Decode bucket responses, returning the block, its distinct segments' positions and their matches."""
        block = _Block(rows)
        is_match = responses["is_finding"]
        _, _, in_segments, in_texts = self._shipment(
            block, responses.filter(pc.invert(is_match))
        )
        matches, segment_idx, offsets = in_segments.locate(
            deserialise_records(responses.filter(is_match), self.finding)[1]
        )
        matches["segment"], matches["offset"] = segment_idx, offsets
        return block, in_texts, matches


def _window_hashes(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
        for offset in (
            *range(0, window_size - WORD_BYTES, WORD_BYTES),
            window_size - WORD_BYTES,
        ):
            hashes = splitmix64(hashes + words[starts + offset])
    return hashes


def _cuts(
    segments: np.ndarray, record_idx: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce matches to the minimal set that removes the same bytes from ``segments``.

    For segments that occur once in their block, the document id comparison is done here rather than in the block.
    """
    is_singleton = segments["count"][record_idx] == 1
    is_candidate = ~is_singleton | (
        segments["first_doc"][record_idx] > matches["first_doc"]
    )
    matches["first_doc"][is_singleton] = BEFORE_ALL
    return _merge_matches(record_idx[is_candidate], matches.compress(is_candidate))


def _merge_matches(
    segment_idx: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge matches by segment and first document. Segments are short enough that all repeats within one overlap."""
    order = np.lexsort([matches["first_doc"], segment_idx])
    segment_idx = segment_idx[order]
    matches = matches.take(order)
    group_starts = run_bounds(segment_idx, matches["first_doc"])[:-1]
    merged = matches.take(group_starts)
    merged["offset"] = np.minimum.reduceat(matches["offset"], group_starts)
    merged["length"] = (
        np.maximum.reduceat(matches["offset"] + matches["length"], group_starts)
        - merged["offset"]
    )
    return segment_idx[group_starts], merged


def _merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text."""
    order = stable_argsort(starts)
    text_idx = text_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        text_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )
