"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.arrays import (
    lengths_to_bounds,
    split_ranges,
    expand_ranges,
    concat_bytes,
    find_true_runs,
    chunk_by_bytes,
)
from riskspark.llm.blocks import salted_left_join
from riskspark.llm.components import connected_components
from riskspark.llm.hamming_trie import BITS, CELL_ROWS, find_spanning_edges
from riskspark.operators.concurrency import ensure_min_partitions
from riskspark.operators.validation import require_columns
from riskspark.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PORTION_BYTES = 2**19

SPACE = ord(" ")
LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if there are fewer; repeated shingles count each time.
    Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(chunk, shingle_words)
                    for chunk in chunk_by_bytes(texts, PORTION_BYTES)
                ]
            )
        )

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; 0 is not special-cased.
    Each distinct fingerprint is searched once, but duplicate rows are all returned. Rows with a null id are
    clustered normally, and a component of only such rows has a null id. Texts are hashed in full, other columns
    are ignored, and empty input returns no rows. ``cell_rows`` limits task size and does not affect the result.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, cell_rows
    )
    labels_df = groups_df.select(
        "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )
    labelled_df = salted_left_join(
        fingerprints_df, labels_df, "fingerprint", "identity"
    )
    return labelled_df.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each ``find_near_duplicate_groups`` group.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    _, groups_df = _cluster_fingerprints(docs, shingle_words, max_distance, CELL_ROWS)
    canonical_keys_df = groups_df.filter(F.col("identity") == F.col("keeper")).select(
        "identity"
    )
    canonical_df = docs.select(_row_key(), F.struct("*").alias("row")).join(
        canonical_keys_df.hint("merge"), "identity", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(F.lit(0)))
    return (
        canonical_df.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids and sorts by id, nulls last."""
    fields = (
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the minimum row key per fingerprint (``identity``) and component (``keeper``)."""
    require_columns(docs, ["doc_id", "text"])
    texts_df = ensure_min_partitions(docs.select("doc_id", "text"))
    fingerprints_df = materialise(
        texts_df.select(_row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, cell_rows)
    ).toDF("fingerprint", "root")
    clustered_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    clustered_df = materialise(clustered_df)
    canonical_keys_df = clustered_df.groupBy("root").agg(
        F.min("identity").alias("keeper")
    )
    return fingerprints_df, salted_left_join(
        clustered_df, canonical_keys_df, "root", "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, bounds = _shingle_hashes(texts, shingle_words)
    # Count eight bit positions at once, one per byte lane, in runs short enough that no lane overflows.
    text_idx, starts, _ = split_ranges(bounds[:-1], bounds[1:], np.iinfo(np.uint8).max)
    lane_sums = [
        np.add.reduceat(hashes >> np.uint64(bit) & LOW_BIT_OF_EACH_BYTE, starts)
        for bit in range(8)
    ]
    bit_counts = np.stack(
        [lanes.astype("<u8").view(np.uint8) for lanes in lane_sums], axis=1
    ).reshape(-1, BITS)
    votes = np.zeros((len(texts), BITS), np.int64)
    np.add.at(votes, text_idx, bit_counts.astype(np.int64))
    return (
        np.packbits(2 * votes > np.diff(bounds)[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's bounds within it."""
    data, bounds = concat_bytes(pc.ascii_lower(texts))
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = find_true_runs(in_word, bounds)
    # Normalise to one space after each word so that every shingle is a slice of the same buffer.
    normalised = np.insert(data[in_word], np.cumsum(ends - starts), SPACE).tobytes()
    word_starts = lengths_to_bounds(ends - starts + 1)
    first_words = np.searchsorted(starts, bounds)

    word_counts = np.diff(first_words)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, np.sign(word_counts))
    text_idx, start_word = expand_ranges(first_words[:-1], shingle_counts)
    end_word = np.minimum(start_word + shingle_words, first_words[text_idx + 1])
    slices = map(
        slice, word_starts[start_word].tolist(), (word_starts[end_word] - 1).tolist()
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(normalised.__getitem__, slices), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(start_word)), lengths_to_bounds(
        shingle_counts
    )
