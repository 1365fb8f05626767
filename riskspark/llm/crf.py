"""Forward-backward for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The computation is vectorised across sequences, one time step per NumPy call. Long sequences are split into
chunks that are processed together to keep that loop short. Chunking is lossless: each chunk is first reduced
to a transfer matrix, and these matrices give the exact incoming messages at both ends of every chunk.
"""

from itertools import pairwise

import numpy as np

from riskspark.llm.arrays import lengths_to_bounds, split_ranges, expand_ranges

CHUNK_LENGTH = 512

# Lower bound on a log potential relative to the maximum, so messages cannot underflow to zero.
MIN_LOG_ODDS = -50.0


def forward_backward(
    scores: np.ndarray,
    offsets: np.ndarray,
    log_transitions: np.ndarray,
    chunk_length: int = CHUNK_LENGTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts summed over all sequences.

    ``scores`` holds a log potential per position and label, ``offsets`` delimits the sequences, and
    ``log_transitions[a, b]`` is the log potential of label ``b`` following label ``a``.
    """
    emissions = np.exp(
        np.maximum(scores - np.maximum.reduce(list(scores.T))[:, None], MIN_LOG_ODDS)
    )
    trans = np.exp(np.maximum(log_transitions - log_transitions.max(), MIN_LOG_ODDS))
    sequence_ids, starts, ends = split_ranges(offsets[:-1], offsets[1:], chunk_length)
    forward_init, backward_init = _boundary_messages(
        emissions, trans, sequence_ids, starts, ends
    )

    chunk_order, positions, steps = _time_major_layout(starts, ends)
    step_emit = emissions.take(positions, axis=0)
    forward = np.empty_like(step_emit)
    backward = np.empty_like(step_emit)
    message = forward_init[chunk_order]
    for start, end in steps:
        forward[start:end] = _normalise_rows(
            message[: end - start] * step_emit[start:end]
        )
        message = forward[start:end] @ trans
    message = backward_init[chunk_order]
    for start, end in reversed(steps):
        backward[start:end] = message[: end - start]
        message[: end - start] = _normalise_rows(
            (backward[start:end] * step_emit[start:end]) @ trans.T
        )

    inverse = np.empty_like(positions)
    inverse[positions] = np.arange(len(positions))
    forward, marginals = forward.take(inverse, axis=0), _normalise_rows(
        forward * backward
    ).take(inverse, axis=0)
    posterior_ratios = marginals[1:] / (forward[:-1] @ trans)
    forward[offsets[1:][np.diff(offsets) > 0] - 1] = 0
    return marginals, trans * (forward[:-1].T @ posterior_ratios)


def _time_major_layout(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Return the chunk order (longest first), the positions in time-major order, and each time step's slice bounds."""
    chunk_order = np.argsort(starts - ends, kind="stable")
    batch_sizes = len(chunk_order) - np.cumsum(np.bincount(ends - starts))[:-1]
    step, batch_index = expand_ranges(0, batch_sizes)
    return (
        chunk_order,
        starts[chunk_order][batch_index] + step,
        list(pairwise(lengths_to_bounds(batch_sizes).tolist())),
    )


def _boundary_messages(
    emissions: np.ndarray,
    trans: np.ndarray,
    sequence_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message into each chunk's first position and the backward message into its last."""
    n_labels = len(trans)
    forward_init = np.ones((len(starts), n_labels))
    backward_init = np.ones((len(starts), n_labels))
    non_final_chunks = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])
    linked_chunks = np.union1d(non_final_chunks, non_final_chunks + 1)

    chunk_order, positions, steps = _time_major_layout(
        starts[linked_chunks], ends[linked_chunks]
    )
    step_emit = emissions.take(positions, axis=0)[:, None, :]
    acc = np.eye(n_labels) * step_emit[: len(linked_chunks)]
    for start, end in steps[1:]:
        prod = (acc[: end - start].reshape(-1, n_labels) @ trans).reshape(
            -1, n_labels, n_labels
        ) * step_emit[start:end]
        acc[: end - start] = _normalise_rows(prod.reshape(end - start, -1)).reshape(
            prod.shape
        )
    transfer_matrices = dict(zip(linked_chunks[chunk_order].tolist(), acc))

    for chunk in non_final_chunks.tolist():
        forward_init[chunk + 1] = _normalise_rows(
            forward_init[chunk] @ transfer_matrices[chunk] @ trans
        )
    for chunk in reversed(non_final_chunks.tolist()):
        backward_init[chunk] = _normalise_rows(
            trans @ transfer_matrices[chunk + 1] @ backward_init[chunk + 1]
        )
    return forward_init, backward_init


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    # Multiplying by a vector of ones is much faster than summing along such a short axis.
    return rows / (rows @ np.ones((rows.shape[-1], 1)))
