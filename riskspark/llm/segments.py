"""Split texts into short overlapping segments so that identical substrings hash to the same bucket.

A *window* is any substring of the minimum repeat length. Its *anchor* is the minimum hash of its shorter
substrings (a minimiser; Roberts et al., 2004), so identical windows have the same anchor regardless of
position. Adjacent windows usually share an anchor, and a run of such windows forms one *segment*.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskspark.llm.arrays import split_ranges, expand_ranges, splitmix64

WORD_BYTES = 8
MAX_WINDOW = 2**15

# Sized so that a chunk of windows and their hashes fits in the CPU cache.
WINDOWS_PER_CHUNK = 32_768


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments that together cover every ``window``-byte substring exactly once."""

    window: int

    def __post_init__(self):
        if not WORD_BYTES <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"The minimum repeat length must be between {WORD_BYTES} and {MAX_WINDOW} bytes"
            )

    @property
    def hashed_bytes(self) -> int:
        """Hashed substring length, about half a window. Longer means fewer chance matches but more segments."""
        return WORD_BYTES * max(1, self.window // (2 * WORD_BYTES))

    @property
    def most_windows(self) -> int:
        """Maximum number of windows per segment."""
        return self.window - self.hashed_bytes + 1

    @property
    def contents_type(self) -> np.dtype:
        """Structured dtype holding a segment's zero-padded bytes and its length."""
        return np.dtype(
            [
                ("bytes", np.uint8, (self.window + self.most_windows - 1,)),
                ("length", np.uint16),
            ]
        )

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, start offset in ``data``, length and 64-bit anchor."""
        run_bounds, anchors = self._anchor_runs(data)
        eligible_texts = np.flatnonzero(np.diff(bounds) >= self.window)
        first_window = bounds[eligible_texts]
        end_window = bounds[eligible_texts + 1] - self.window + 1
        first_run = np.searchsorted(run_bounds, first_window, "right") - 1
        text_idx, run_idx = expand_ranges(
            first_run, np.searchsorted(run_bounds, end_window) - first_run
        )
        starts = np.maximum(run_bounds[run_idx], first_window[text_idx])
        ends = np.minimum(run_bounds[run_idx + 1], end_window[text_idx])
        range_idx, starts, ends = split_ranges(starts, ends, self.most_windows)
        return (
            eligible_texts[text_idx[range_idx]],
            starts,
            ends - starts + self.window - 1,
            anchors[run_idx[range_idx]],
        )

    def contents(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Extract the segments' bytes into an array of ``contents_type``."""
        contents = np.empty(len(starts), self.contents_type)
        contents["length"], width = lengths, contents["bytes"].shape[1]
        contents["bytes"] = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        contents["bytes"] *= (
            np.arange(width, dtype=np.uint16) < contents["length"][:, None]
        )
        return contents

    def _anchor_runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds and anchors of runs of windows that share an anchor, ignoring text boundaries."""
        num_windows = len(data) - self.window + 1
        starts = []
        anchors = [np.empty(0, np.uint64)]
        previous_hash = None
        for chunk_start in range(0, num_windows, WINDOWS_PER_CHUNK):
            min_hashes = self._smallest_hashes(
                data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + self.window - 1]
            )
            run_starts = np.flatnonzero(
                np.append(
                    min_hashes[0] != previous_hash, min_hashes[1:] != min_hashes[:-1]
                )
            )
            starts.append(chunk_start + run_starts)
            anchors.append(splitmix64(min_hashes[run_starts]))
            previous_hash = min_hashes[-1]
        return np.concatenate([*starts, [num_windows]]), np.concatenate(anchors)

    def _smallest_hashes(self, data: np.ndarray) -> np.ndarray:
        word_hashes = splitmix64(
            np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
        )
        num_hashes = len(data) - self.hashed_bytes + 1
        hashes = word_hashes[:num_hashes]
        for offset in range(WORD_BYTES, self.hashed_bytes, WORD_BYTES):
            hashes = hashes * np.uint64(31) + word_hashes[offset : offset + num_hashes]
        covered = 1
        while step := min(covered, self.most_windows - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes
