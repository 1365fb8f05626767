"""Text batches stored as flat code point arrays for vectorised character classification."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskspark.llm.arrays import (
    lengths_to_bounds,
    concat_bytes,
    find_true_runs,
    split_bytes,
)

CODE_BYTES = 4


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts."""

    entries: np.ndarray
    """Dictionary index of each word occurrence."""
    text_bounds: np.ndarray
    """Offsets delimiting the words of each text."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end offsets of each word in the flat character array."""
    spellings: np.ndarray
    spelling_bounds: np.ndarray
    """Concatenated lowercase code points of the distinct words, and their offsets."""


class Characters:
    """Concatenated code points of a batch of texts. Nulls are treated as empty, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, texts: pa.Array):
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        self.bounds = lengths_to_bounds([len(text) for text in decoded])
        self.codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply a function to every character, evaluating it once per distinct character."""
        lookup = np.zeros(self.alphabet.max(initial=0) + 1, dtype)
        lookup[self.alphabet] = [function(chr(code)) for code in self.alphabet.tolist()]
        return lookup.take(self.codes)

    def words(self) -> Words:
        """Extract words: runs of letters and combining marks that contain at least one letter."""
        lowercased = self.map(_folded, np.uint32)
        in_word = lowercased != 0
        starts, ends = find_true_runs(in_word, self.bounds)
        encoded = split_bytes(
            lowercased[in_word], lengths_to_bounds(ends - starts) * CODE_BYTES
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        if any(_is_mark(chr(code)) for code in self.alphabet.tolist()):
            has_letter = np.logical_or.reduceat(self.map(str.isalpha, bool), starts)
            word_ids = word_ids[has_letter]
            starts = starts[has_letter]
            ends = ends[has_letter]
        vocab_bytes, vocab_offsets = concat_bytes(encoded.dictionary)
        text_offsets = np.searchsorted(starts, self.bounds)
        return Words(
            word_ids,
            text_offsets,
            starts,
            ends,
            vocab_bytes.view(np.uint32),
            vocab_offsets // CODE_BYTES,
        )


def _is_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


def _folded(character: str) -> int:
    return (
        ord(character.lower()[0]) if character.isalpha() or _is_mark(character) else 0
    )
