"""Format preference pairs as training examples: a shared prompt and two completions with loss masks.

The prompt is the longest common prefix of turns in the chosen and rejected conversations. It is rendered
and tokenised once. Each turn is rendered as ChatML and tokenised independently, so concatenating the prompt
and completion tokens gives exactly the tokens of the full conversation.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskspark.llm.blocks import salted_left_join, broadcast_with_code
from riskspark.llm.tokens import Tokenizer
from riskspark.operators.validation import require_columns

SIDES = ("chosen", "rejected")
TRAINED_ROLES = ("assistant",)
UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024
CHUNK_BYTES = 4 * 2**20

# ChatML special tokens.
START_OF_TURN = "<|im_start|>"
END_OF_TURN = "<|im_end|>"

RENDERED_SCHEMA = (
    "prompt string, chosen string, rejected string, prompt_ids array<int>, chosen_ids array<int>, "
    "rejected_ids array<int>, chosen_mask array<boolean>, rejected_mask array<boolean>, trainable boolean"
)


class RenderedTurns(NamedTuple):
    """The rendered text, token ids and loss mask for a sequence of turns."""

    text: str
    ids: np.ndarray
    mask: np.ndarray


def format_preferences(
    turns: DataFrame,
    tokenizer: Tokenizer,
    trained_roles: Collection[str] = TRAINED_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one training example per preference pair.

    Expects the columns ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``part``, ``prompt_turns``, the text columns ``prompt``, ``chosen`` and ``rejected``, their
    ``*_ids``, a ``*_mask`` for each completion, and ``trainable``. A loss mask selects the text and end-of-turn token
    of each turn from ``trained_roles``. A pair is trainable if both masks select at least one token, so pairs with
    identical sides or a missing side are returned but flagged. Special tokens within a text are encoded as plain text.

    Turns are sorted by number (nulls first), role and text, and duplicate rows are removed. A null role becomes
    ``unknown`` and null text becomes empty. Rows with a null ``pair_id`` or an invalid side are dropped, and other
    columns are ignored. Text is never truncated, and empty input returns no rows.

    To bound row size, conversations are split into parts of ``turns_per_part`` turn numbers, and the two sides are
    compared part by part. Concatenating a pair's parts in order gives its full prompt and completions.
    """
    parts = _split_prompt_and_responses(turns, turns_per_part)
    rendered_schema = StructType.fromDDL(RENDERED_SCHEMA)
    arrow_schema = to_arrow_schema(rendered_schema)
    broadcast_tokenizer = broadcast_with_code(turns.sparkSession, tokenizer)
    keys = ["pair_id", "part", "prompt_turns"]

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_chunk = len(batch) * CHUNK_BYTES // (batch.nbytes + 1) + 1
            for start in range(0, len(batch), rows_per_chunk):
                pairs = batch.slice(start, rows_per_chunk)
                examples = _render_examples(
                    pairs.to_pylist(), broadcast_tokenizer.value, trained_roles
                )
                rendered = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*examples), arrow_schema)
                ]
                yield pa.record_batch(
                    [*pairs.select(keys).columns, *rendered],
                    [*keys, *arrow_schema.names],
                )

    return parts.mapInArrow(
        render_batches, StructType([*parts.select(keys).schema, *rendered_schema])
    )


def encode_turns(turns: Iterable[dict], tokenizer: Tokenizer) -> dict[str, np.ndarray]:
    """Map the newline and each distinct role and text in ``turns`` to its token ids."""
    texts = list({"\n", *(turn[field] for turn in turns for field in ("role", "text"))})
    return {
        text: tokens.values.to_numpy()
        for text, tokens in zip(texts, tokenizer.encode(pa.array(texts)))
    }


def render_chatml(
    turns: Sequence[dict],
    tokenizer: Tokenizer,
    tokens: Mapping[str, np.ndarray],
    trained_roles: Collection[str],
) -> RenderedTurns:
    """Render turns, each with a ``role`` and ``text``, as ChatML. ``tokens`` is the output of ``encode_turns``."""
    newline_ids, chunks, chunk_mask = tokens["\n"], [np.empty(0, np.int32)], [False]
    for turn in turns:
        chunks += [[tokenizer.start_of_turn], tokens[turn["role"]], newline_ids]
        chunks += [tokens[turn["text"]], [tokenizer.end_of_turn], newline_ids]
        is_trained = turn["role"] in trained_roles
        chunk_mask += [False, False, False, is_trained, is_trained, False]
    text = "".join(
        f"{START_OF_TURN}{turn['role']}\n{turn['text']}{END_OF_TURN}\n"
        for turn in turns
    )
    return RenderedTurns(
        text,
        np.concatenate(chunks, dtype=np.int32),
        np.repeat(chunk_mask, [len(ids) for ids in chunks]),
    )


def _render_examples(
    pairs: Sequence[dict], tokenizer: Tokenizer, trained_roles: Collection[str]
) -> Iterator[tuple]:
    """Yield one tuple matching ``RENDERED_SCHEMA`` for each pair."""
    names = ("prompt", *SIDES)
    tokens = encode_turns(
        (turn for pair in pairs for name in names for turn in pair[name]), tokenizer
    )
    for pair in pairs:
        texts, ids, masks = zip(
            *(
                render_chatml(pair[name], tokenizer, tokens, trained_roles)
                for name in names
            )
        )
        yield *texts, *ids, *masks[1:], all(mask.any() for mask in masks[1:])


def _split_prompt_and_responses(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns by pair and part, then split them into ``prompt``, ``chosen`` and ``rejected`` arrays."""
    require_columns(turns, ["pair_id", "side", "turn", "role", "text"])
    part = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    message = F.struct(
        F.make_valid_utf8(role).alias("role"), F.make_valid_utf8(text).alias("text")
    )
    valid_turns = turns.where(
        F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "pair_id",
        part.alias("part"),
        "side",
        F.struct("turn", message.alias("message")).alias("numbered"),
    )

    def collect_messages(side: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("numbered")))
        )["message"].alias(side)

    turns_equal = F.array_append(
        F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)), False
    )
    parts = valid_turns.groupBy("pair_id", "part").agg(*map(collect_messages, SIDES))
    parts = parts.withColumn(
        "agreed", F.array_position(turns_equal, False).cast("int") - 1
    )
    if not turns.where(F.col("turn") >= turns_per_part).isEmpty():
        divergences = (
            parts.where(F.col("chosen") != F.col("rejected"))
            .groupBy("pair_id")
            .agg(F.min("part").alias("fork"))
        )
        parts = salted_left_join(parts, divergences, "pair_id", "part")
        parts = parts.withColumn(
            "agreed",
            F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("agreed")),
        )
    completions = (
        F.slice(side, F.col("agreed") + 1, F.size(side)).alias(side) for side in SIDES
    )
    prompt = F.slice("chosen", 1, F.col("agreed")).alias("prompt")
    return parts.select(
        "pair_id", "part", F.col("agreed").alias("prompt_turns"), prompt, *completions
    )
