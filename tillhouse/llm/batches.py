"""Batch processing utilities that keep per-task memory usage bounded."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_WHITESPACE = re.compile(rb"\s")


def iter_text_blocks(text: bytes, block_size: int = 1 << 18) -> Iterator[bytes]:
    """Yield consecutive blocks of about ``block_size`` bytes, splitting only before whitespace."""
    start = 0
    while match := _WHITESPACE.search(text, start + block_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. Requires at least one row."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate(([True], key_changed)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. The caller must bound the group size."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
