"""Weighted interleaving of sources using a proportionate-fair schedule (Baruah et al., 1996).

Each source's documents are shuffled by hash and split into equal-sized *blocks*. For weight ``w``, block ``j``
(zero-based) is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned
the released block with the earliest deadline. No deadline is missed, so after any ``t`` slots each source's
block count differs from ``w * t`` by less than one.

With integer weights the schedule is periodic, with a period equal to their sum. One period is precomputed,
at a cost independent of the data, and used as a lookup table to assign each document its slot.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.values import column
from riskspark.llm.blocks import shuffle_partitions
from riskspark.operators.ranking import (
    RANGE_BUCKET,
    RANGE_BUCKETS_PER_PARTITION,
    running_totals,
)
from riskspark.operators.validation import require_columns
from riskspark.sources.tables import create_small_df

BLOCK_SIZE = 16_384
MAX_PERIOD = 100_000
MAX_SOURCES = 10_000
SCHEDULE_COLUMNS = ("epoch", "block", "release", "deadline", "slot", "offset")

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: int,
    block_size: int = BLOCK_SIZE,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample a mixture of total size ``budget``, with each ``source`` represented in proportion to ``weights``.

    ``size`` defaults to the UTF-8 byte length of ``text``. Every row has a size of at least 1, even for null or
    empty text. A document belongs to the block in which it starts. Adds or replaces columns for the
    document's ``epoch``, its source's ``block``, that block's ``release``, ``deadline`` and ``slot``, and its
    ``offset`` in the block. Sort by slot and offset to get the mixture order.

    Sources that exceed their share are randomly downsampled. Smaller sources are repeated for up to ``max_epochs``
    epochs in total, after which their slots stay empty. Sources without a positive weight are excluded; a null
    source uses the key ``None``. Duplicate rows count separately. Deadline ties are broken by source name.
    Null ids are sampled as usual, texts longer than a block are not split, and empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "text", "source"])
    if block_size < 1 or max_epochs < 1:
        raise ValueError("The block size and the number of epochs must be at least 1")
    quotas = to_integer_weights(weights)
    period = sum(quotas.values())
    num_slots = math.ceil(budget / block_size)
    schedule = [
        (source_id, turn, slot)
        for source_id, source_slots in enumerate(
            earliest_deadline_first(list(quotas.values()))
        )
        for turn, slot in enumerate(source_slots)
    ]
    # Safe to broadcast: neither lookup table can exceed MAX_PERIOD + MAX_SOURCES rows.
    schedule = F.broadcast(
        create_small_df(
            docs.sparkSession,
            schedule,
            "number int, turn bigint, slot_in_period bigint",
        )
    )
    sources = [
        (source_id, *source_quota)
        for source_id, source_quota in enumerate(quotas.items())
    ]
    sources = F.broadcast(
        create_small_df(
            docs.sparkSession, sources, "number int, name string, quota bigint"
        )
    )

    # Alias the input columns instead of nesting them in a struct, so unused ones are pruned before the shuffle.
    passthrough_columns = {
        f"carried_{index}": name
        for index, name in enumerate(docs.drop(*SCHEDULE_COLUMNS).columns)
    }
    rows = docs.select(
        *(
            column(name).alias(temp_name)
            for temp_name, name in passthrough_columns.items()
        ),
        F.col("source").cast("string"),
        _row_size(size).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    # Bucket by the high bits of the hash so that even the largest source is split into task-sized ranges.
    bucket_bits = (
        RANGE_BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    ).bit_length()
    weighted = rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
    bucketed = weighted.withColumn(RANGE_BUCKET, F.shiftright("draw", 64 - bucket_bits))
    with_offsets = running_totals(
        bucketed, ["number"], [F.col("draw"), F.col("size")], {"end": F.col("size")}
    )

    target_size = F.expr(f"(({num_slots} * quota) div {period} + 1) * {block_size}")
    last_epoch = F.least(
        F.lit(max_epochs - 1), F.floor(target_size / F.col("end_total"))
    )
    with_blocks = (
        with_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int")))
        )
        .withColumn("start", F.expr("epoch * end_total + end - size"))
        .withColumn("block", F.expr(f"start div {block_size}"))
        .withColumn("turn", F.expr("block % quota"))
    )
    scheduled = with_blocks.join(schedule, ["number", "turn"]).selectExpr(
        *passthrough_columns,
        "epoch",
        "block",
        f"(block * {period}) div quota AS release",
        f"((block + 1) * {period} + quota - 1) div quota AS deadline",
        f"(block div quota) * {period} + slot_in_period AS slot",
        f"start % {block_size} AS offset",
    )
    return scheduled.filter(F.col("slot") < num_slots).toDF(
        *passthrough_columns.values(), *SCHEDULE_COLUMNS
    )


def source_sizes(docs: DataFrame, size: Column | None = None) -> dict[str | None, int]:
    """Return each source's total size as measured by ``mix_sources``. Raises for more than ``MAX_SOURCES`` sources."""
    totals = docs.groupBy(F.col("source").cast("string")).agg(F.sum(_row_size(size)))
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    _check_source_count(sizes)
    return sizes


def tempered_weights(
    sizes: Weights, budget: float, exponent: float, max_epochs: int = 1
) -> dict[str | None, float]:
    """Return weights proportional to ``size ** exponent``, capped so no source exceeds ``max_epochs`` in ``budget``.

    An exponent below 1 upweights small sources. Weight above a source's cap is redistributed to the others.
    """
    weights = {}
    remaining_weight = 1.0
    normaliser = sum(size**exponent for size in sizes.values())
    for source, size in sorted(
        sizes.items(), key=lambda item: (item[1] ** (1 - exponent), str(item[0]))
    ):
        weights[source] = min(
            remaining_weight * size**exponent / normaliser, max_epochs * size / budget
        )
        remaining_weight = remaining_weight - weights[source]
        normaliser = normaliser - size**exponent
    return weights


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Reduce the positive weights to the smallest integers in the same ratio, sorted by source with ``None`` last.

    Unless the weights are already integers summing to at most ``MAX_PERIOD``, they are first scaled to that
    total and rounded, with a minimum of 1.
    """
    _check_source_count(weights)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda source: (source is None, source),
    )
    total = sum(weights[source] for source in sources)
    scale = (
        1
        if total <= MAX_PERIOD and all(weight % 1 == 0 for weight in weights.values())
        else MAX_PERIOD / total
    )
    scaled_weights = [max(1, round(weights[source] * scale)) for source in sources]
    divisor = math.gcd(*scaled_weights)
    return {
        source: weight // divisor for source, weight in zip(sources, scaled_weights)
    }


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source within one period of ``sum(quotas)`` slots."""
    period, slots = sum(quotas), [[] for _ in quotas]
    releases = defaultdict(list, {0: list(range(len(quotas)))})
    ready = []
    for slot in range(period):
        for source in releases.pop(slot, ()):
            deadline = -(-(len(slots[source]) + 1) * period // quotas[source])
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        releases[max(slot + 1, len(slots[source]) * period // quotas[source])].append(
            source
        )
    return slots


def _row_size(size: Column | None) -> Column:
    return F.greatest(F.octet_length("text") if size is None else size, F.lit(1)).cast(
        "bigint"
    )


def _check_source_count(sources: Weights) -> None:
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mixture can have {MAX_SOURCES} sources at most; group them first"
        )
