"""Pack many small records into a few rows to reduce shuffle overhead.

The overhead of a Spark row exceeds the size of a record of a few bytes. A *message* is a single row holding
all records sent from one group to another as a compressed NumPy array. Numeric fields are byte-shuffled
(stored by byte position), so their high-order bytes form long runs that compress well.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskspark.llm.arrays import lengths_to_bounds, run_bounds, stable_argsort

MESSAGE_SCHEMA = "receiver int, sender int, records int, numbers binary, nested binary"
CODEC = "zstd"


def serialise_records(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialise records into one message per receiver, preserving their order within each message."""
    order = stable_argsort(receivers)
    receivers = receivers.take(order)
    records = records.take(order)
    bounds = run_bounds(receivers)
    codec = pa.Codec(CODEC)
    numbers, nested = _split_record_bytes(records)
    parts = [slice(start, end) for start, end in pairwise(bounds.tolist())]
    return pa.table(
        {
            "receiver": receivers[bounds[:-1]].astype(np.int32),
            "sender": np.full(len(parts), sender, np.int32),
            "records": np.diff(bounds).astype(np.int32),
            "numbers": pa.array(
                [codec.compress(numbers[part].T.tobytes(), True) for part in parts],
                pa.binary(),
            ),
            "nested": pa.array(
                [codec.compress(nested[part].tobytes(), True) for part in parts],
                pa.binary(),
            ),
        }
    )


def deserialise_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise messages into parallel ``(senders, records)`` arrays, sorted by sender regardless of input order."""
    messages = messages.sort_by("sender")
    counts = messages["records"].to_numpy()
    codec = pa.Codec(CODEC)
    records = np.empty(counts.sum(), dtype)
    numbers, nested = _split_record_bytes(records)
    for (start, end), *payloads in zip(
        pairwise(lengths_to_bounds(counts).tolist()),
        messages["numbers"],
        messages["nested"],
    ):
        for target, payload in zip((numbers[start:end].T, nested[start:end]), payloads):
            target[:] = np.frombuffer(
                codec.decompress(payload.as_buffer(), target.size), np.uint8
            ).reshape(target.shape)
    return np.repeat(messages["sender"].to_numpy().astype(np.int64), counts), records


def to_structured_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from equal-length ``fields``, ignoring any that are not in ``dtype``."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _split_record_bytes(records: np.ndarray) -> list[np.ndarray]:
    """Return two byte views of the records, split at the offset of the first nested field."""
    nested_offsets = (
        offset for field, offset in records.dtype.fields.values() if field.names
    )
    return np.hsplit(
        records.view(np.uint8).reshape(-1, records.itemsize),
        [min(nested_offsets, default=records.itemsize)],
    )
