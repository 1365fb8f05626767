"""Byte-level BPE tokenization using a public vocabulary file."""

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from riskspark.llm.arrays import (
    lengths_to_bounds,
    split_ranges,
    concat_bytes,
    to_list_array,
    align_to_char_boundaries,
    split_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that cannot end a whitespace character. The regex always splits where whitespace follows one of them.
ENDS_WORD = ~np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Delimits words within one encoder call. It contains a word boundary, so it cannot occur inside a word.
SEPARATOR = "\x01 \x02"

# The regex engine fails on very long runs, so words longer than this are encoded in chunks.
MAX_WORD_BYTES = 32_768


class Tokenizer:
    """An in-memory BPE tokenizer. It can be broadcast, so executors do not need the vocabulary file."""

    def __init__(self, path: str | None = None):
        """Load a BPE rank file, defaulting to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
        if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        with open(
            path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY),
            "rb",
        ) as vocab_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocab_file)
            }
        # Special token ids come after the vocabulary. Input text can never encode to them.
        next_token_id = max(ranks.values()) + 1
        self.end_of_text, self.start_of_turn, self.end_of_turn, self._separator = range(
            next_token_id, next_token_id + 4
        )
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={SEPARATOR: self._separator},
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Tokenize each text in full. Texts must be valid UTF-8; nulls produce no tokens.

        Most words repeat, so each distinct word is encoded once. The result matches encoding each text separately.
        """
        data, text_bounds = concat_bytes(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words = split_bytes(data, word_bounds).dictionary_encode()
        delimited_words = pc.binary_join_element_wise(
            words.dictionary, b"", SEPARATOR.encode()
        )
        joined = concat_bytes(delimited_words)[0].tobytes().decode()
        tokens = self.encoding.encode_to_numpy(joined, allowed_special="all").view(
            np.int32
        )

        is_separator = tokens == self._separator
        token_counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        word_tokens = to_list_array(
            lengths_to_bounds(token_counts), tokens[~is_separator]
        ).take(words.indices)
        return to_list_array(
            word_tokens.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
            word_tokens.values,
        )


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return each word's start offset, including leading whitespace, followed by the last word's end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary[space_offsets] = ENDS_WORD.take(data.take(space_offsets - 1))
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)

    long_words = np.flatnonzero(np.diff(bounds) > MAX_WORD_BYTES)
    _, split_offsets, _ = split_ranges(
        bounds[long_words] + MAX_WORD_BYTES, bounds[long_words + 1], MAX_WORD_BYTES
    )
    return np.insert(
        bounds,
        np.searchsorted(bounds, split_offsets),
        align_to_char_boundaries(data, split_offsets, -1),
    )
