"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

Document pieces are assigned, longest first, to the open sequence with the tightest fit (Ding et al., 2024). If none
has space, a new sequence is opened at the length with the lowest cost per token that fits the piece. Finally, each
sequence is downsized to the cheapest length that fits its contents (Friesen and Langston, 1986).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.values import total
from riskspark.llm.arrays import (
    lengths_to_bounds,
    split_ranges,
    to_list_array,
    release_freed_memory,
    run_bounds,
    to_struct_array,
)
from riskspark.llm.blocks import broadcast_with_code, shuffle_partitions
from riskspark.llm.tokens import Tokenizer
from riskspark.operators.ranking import running_totals, bucket_by_order
from riskspark.operators.skew import lookup_join
from riskspark.operators.validation import require_columns
from riskspark.sources.scratch import materialise

LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_BYTES = 4 * 2**20

# Minimum size counted per row when sharding by hash, even for empty text. This bounds the rows per shard.
MIN_ROW_BYTES = 32

SEQUENCE_SCHEMA = (
    "sequence_id bigint, capacity int, n_tokens int, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: int>>, input_ids array<int>"
)


def training_costs(
    lengths: Sequence[int] = LENGTHS, overhead: int = 128, model_width: int = 4096
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens: fixed overhead plus token and attention costs.

    Attention cost is quadratic in the length, and equals the token cost at twelve times the model width
    (Kaplan et al., 2020).
    """
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    shard_bytes: int = SHARD_BYTES,
    keep_order: bool = False,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, ``pieces`` and unpadded ``input_ids``.

    ``costs`` maps each allowed length to its cost and defaults to ``training_costs()``. The end-of-text token is
    appended to every document, so null or empty text yields only that token. Only documents longer than the
    longest sequence are split, and no tokens are dropped: each entry in ``pieces`` records its ``doc_id``, its
    ``start`` token offset in that document and its ``length``. Duplicate rows and null ids are packed as usual,
    ties are broken by id and text, other columns are ignored, and empty input returns no sequences.

    Documents are hash-partitioned into shards of about ``shard_bytes``, each tokenised and packed by one task,
    so the text is shuffled once and the result does not depend on the cluster. Duplicate rows (same id and text)
    that would overflow a shard are salted across all shards.

    With ``keep_order``, shards are instead contiguous row ranges of the table's Parquet files, in file name order,
    and ``sequence_id`` increases with the position of each sequence's first piece. This preserves a stored mixture
    or curriculum for training, as documents are only reordered within their shard. Input that is not read from
    Parquet has no stored order and falls back to hash partitioning.
    """
    require_columns(docs, ["doc_id", "text"])
    costs = dict(training_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError("There must be a permitted length, and all must be positive")
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), rows, broadcast_tokenizer.value, costs)

    assign_shards = (
        _shard_in_stored_order
        if keep_order and _has_stored_order(docs)
        else _shard_by_hash
    )
    sharded, num_shards = assign_shards(docs, shard_bytes)
    sharded = sharded.select(
        "shard",
        "place",
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
    )
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack items by best fit in the given order, and return each item's bin index and each bin's final capacity."""
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_total_cost = sorted(costs, key=lambda length: (costs[length], length))
    bin_ids, loads, open_bins = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size,))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(
                length for length in lengths_by_unit_cost if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        loads[bin_id] += size
        insort(open_bins, (free_space - size, bin_id))
    return bin_ids, [
        next(length for length in lengths_by_total_cost if length >= load)
        for load in loads
    ]


def _has_stored_order(docs: DataFrame) -> bool:
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def _shard_by_hash(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a hash-based ``shard`` and a constant ``place``, along with the shard count."""
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("draw"))
    row_bytes = F.greatest(F.octet_length("text"), F.lit(MIN_ROW_BYTES))
    key_sizes = rows.groupBy("draw").agg(
        F.count("*").alias("copies"), F.sum(row_bytes).alias("size")
    )
    is_hot_key = (F.col("copies") > 1) & (F.col("size") > shard_bytes)
    total_bytes, num_hot_keys = key_sizes.agg(
        total("size"), F.count_if(is_hot_key)
    ).first()
    if num_hot_keys:
        num_parts = F.ceil(F.col("size") / shard_bytes).alias("parts")
        rows = _salt_hot_keys(
            rows, materialise(key_sizes.filter(is_hot_key).select("draw", num_parts))
        )
    num_shards = total_bytes // shard_bytes + 1
    shard_id = F.pmod("draw", F.lit(num_shards)).cast("int")
    return (
        rows.select("doc_id", "text", shard_id.alias("shard"), F.lit(0).alias("place")),
        num_shards,
    )


def _salt_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt ``draw`` so each row matching ``hot_keys`` gets its own hash, independent of the storage layout.

    Duplicate rows are indistinguishable, so they are counted and regenerated with a copy index, in ``parts`` chunks.
    """
    joined = lookup_join(rows, hot_keys, "draw")
    duplicate_counts = (
        joined.filter(F.col("parts").isNotNull())
        .groupBy(*joined.columns)
        .agg(F.count("*").alias("copies"))
    )
    chunks = duplicate_counts.withColumn(
        "part", F.expr("explode(sequence(0, least(parts, copies) - 1))")
    )
    indexed = chunks.repartition(shuffle_partitions(rows.sparkSession), "draw", "part")
    indexed = indexed.withColumn(
        "copy", F.expr("explode(sequence(part, copies - 1, parts))")
    )
    salted = indexed.withColumn("draw", F.xxhash64("draw", "copy"))
    return (
        joined.filter(F.col("parts").isNull())
        .select(*rows.columns)
        .union(salted.select(*rows.columns))
    )


def _shard_in_stored_order(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Like ``_shard_by_hash``, but split each file into equal contiguous row ranges, based on its text size."""
    metadata = docs.metadataColumn("_metadata")
    rows = docs.select(
        "doc_id",
        "text",
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("place"),
    )
    shards_per_file = F.floor(total(F.octet_length("text")) / shard_bytes) + 1
    files = materialise(
        rows.groupBy("path").agg(
            (F.max("place") + 1).alias("places"), shards_per_file.alias("runs")
        )
    )
    # Sort by path length first so that part 100000 follows part 99999.
    sort_keys = [F.length("path"), F.col("path")]
    files = running_totals(
        bucket_by_order(files, [], sort_keys), [], sort_keys, {"end": F.col("runs")}
    )
    # Hashing the paths keeps the table small enough to broadcast for over a million files.
    path_hash = F.xxhash64("path").alias("file")
    files = materialise(files.select(path_hash, "places", "runs", "end"))
    shard_id = F.expr("int(end - runs + place * runs div places)")
    sharded = lookup_join(
        rows.select("doc_id", "text", "place", path_hash), files, "file"
    ).withColumn("shard", shard_id)
    return sharded, files.agg(F.max("end")).first()[0] or 1


def _pack_shard(
    shard_id: int, rows: pa.Table, tokenizer: Tokenizer, costs: Mapping[int, float]
) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("place", "doc_id", "text")])
    end_of_text = np.int32(tokenizer.end_of_text)
    tokens = [
        np.append(encoded.values.to_numpy(), end_of_text)
        for encoded in tokenizer.encode(rows["text"])
    ]
    release_freed_memory()
    lengths = np.array([len(doc_tokens) for doc_tokens in tokens])
    doc_indices, starts, ends = split_ranges(
        np.zeros_like(lengths), lengths, max(costs)
    )

    longest_first = np.argsort(starts - ends, kind="stable")
    bin_ids, capacities = pack_best_fit((ends - starts)[longest_first].tolist(), costs)
    # Order bins by the input position of their first piece, so that long documents do not all come first.
    first_pieces = longest_first[np.unique(bin_ids, return_index=True)[1]]
    bin_ids = first_pieces[bin_ids]
    capacities = np.array(capacities, np.int32)[np.argsort(first_pieces)]
    order = longest_first[np.argsort(bin_ids, kind="stable")]
    doc_indices, starts, ends = doc_indices[order], starts[order], ends[order]

    piece_bounds = run_bounds(np.sort(bin_ids))
    token_bounds = lengths_to_bounds(ends - starts)[piece_bounds]
    pieces = to_struct_array(
        doc_id=rows["doc_id"].take(doc_indices).combine_chunks(),
        start=starts,
        length=(ends - starts).astype(np.int32),
    )
    input_ids = np.concatenate(
        [
            tokens[index][start:end]
            for index, start, end in zip(doc_indices, starts, ends)
        ]
    )
    return pa.table(
        {
            "sequence_id": (shard_id << 32) + np.arange(len(capacities)),
            "capacity": capacities,
            "n_tokens": np.diff(token_bounds).astype(np.int32),
            "pieces": to_list_array(piece_bounds, pieces),
            "input_ids": to_list_array(token_bounds, input_ids),
        }
    )
