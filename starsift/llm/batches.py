"""Convert between Arrow batches and NumPy arrays within a task, in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2**20


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` each. Texts are never split, so some may be larger."""
    sizes = pc.binary_length(texts).to_numpy() + 64
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    return (slice(start, stop) for start, stop in pairwise(run_bounds(chunk_ids)))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches to limit the amount of ``text`` in each."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a byte translation table to non-null strings. The table must change only ASCII."""
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = data[offsets[0] : offsets[-1]].to_pybytes().translate(table)
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)]
    return pa.Array.from_buffers(texts.type, len(texts), buffers)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by its length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_keyed_batch(
    keys: pa.RecordBatch, row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch from the rows of ``keys`` at ``row_indices``, with ``columns`` appended."""
    key_rows = keys.take(pa.array(row_indices, pa.int64()))
    return pa.record_batch(
        {**dict(zip(key_rows.schema.names, key_rows.columns)), **columns}
    )
