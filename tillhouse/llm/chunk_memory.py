"""Per-worker cache of encoded chunks.

The cache is an array-backed hash table, so lookups are vectorized over a batch and cache hits need no per-chunk Python
objects. Each key stores the full chunk, so hash collisions cannot cause false hits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import unpack_binary
from tillhouse.llm.permutation import mix64

_KEY_WORDS = 3
_MAX_CHUNK_BYTES = 8 * _KEY_WORDS - 1
_LENGTH_SHIFT = 56
_VALUE_BYTES_PER_CHUNK = 24
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class ChunkCache:
    """Caches binary values for fewer than ``capacity`` short chunks. Entries are 1-based; 0 marks an empty slot."""

    def __init__(self, capacity: int):
        self._slots = np.zeros(1 << (2 * capacity).bit_length(), np.int32)
        self._keys = np.zeros((capacity, _KEY_WORDS), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._data = np.empty(capacity * _VALUE_BYTES_PER_CHUNK, np.uint8)
        self._next = 1

    def __len__(self) -> int:
        return self._next - 1

    def look_up(
        self, chunks: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each chunk, calling ``compute`` on cache misses. ``chunks`` must be distinct."""
        keys = _encode_keys(chunks)
        entries = self._find(keys)
        is_miss = entries == 0
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._next, buffers).take(
            entries[~is_miss]
        )
        computed = compute(chunks.filter(is_miss))
        missing_keys = keys[is_miss]
        if (
            is_cacheable := missing_keys[:, -1] >> _LENGTH_SHIFT <= _MAX_CHUNK_BYTES
        ).any():
            self._remember(
                missing_keys[is_cacheable],
                *unpack_binary(computed.filter(is_cacheable)),
            )
        order = (
            np.where(is_miss, len(cached) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(order)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        slot_indices = _hash_keys(keys)
        while len(pending):
            candidates = self._slots[slot_indices & len(self._slots) - 1]
            differences = self._keys.take(candidates, axis=0) ^ keys.take(
                pending, axis=0
            )
            is_match = np.bitwise_or.reduce(differences.T.copy()) == 0
            entries[pending[is_match]] = candidates[is_match]
            is_collision = ~is_match & (candidates > 0)
            pending = pending[is_collision]
            slot_indices = slot_indices[is_collision] + 1
        return entries

    def _remember(
        self, keys: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        start = self._next
        data_start = int(self._offsets[self._next])
        stop = start + len(keys)
        if stop > len(self._keys) or data_start + len(data) > len(self._data):
            # Frequent chunks tend to be cached early, so evict the newer half to free space for later batches.
            self._next = (start + 1) // 2
            self._slots[self._slots >= self._next] = 0
            return
        self._keys[start:stop], self._offsets[start : stop + 1] = (
            keys,
            data_start + offsets,
        )
        self._data[data_start : data_start + len(data)], self._next = data, stop

        entries = np.arange(start, stop)
        slot_indices = _hash_keys(keys)
        while len(entries):
            slot_indices &= len(self._slots) - 1
            is_empty = self._slots[slot_indices] == 0
            self._slots[slot_indices[is_empty]] = entries[is_empty]
            is_collision = self._slots[slot_indices] != entries
            entries = entries[is_collision]
            slot_indices = slot_indices[is_collision] + 1


def _encode_keys(chunks: pa.Array) -> np.ndarray:
    """Encode each chunk as its zero-padded bytes plus a length byte. Oversized chunks never match a stored key."""
    data, offsets = unpack_binary(chunks)
    padded = np.pad(data, (0, 8 * _KEY_WORDS))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    key_lengths = np.minimum(lengths, _MAX_CHUNK_BYTES)
    columns = [
        words[starts + i] & _PREFIX_BYTE_MASKS.take(key_lengths - i, mode="clip")
        for i in range(0, _MAX_CHUNK_BYTES, 8)
    ]
    columns[-1] |= (
        np.minimum(lengths, _MAX_CHUNK_BYTES + 1).astype(np.uint64) << _LENGTH_SHIFT
    )
    return np.column_stack(columns)


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return (hashes >> 2).view(np.int64)
