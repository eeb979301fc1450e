"""Tests that cached chunk values match recomputed values."""

import random

import pyarrow as pa
import pytest

from tillhouse.llm.chunk_memory import ChunkCache


def value_of(chunk: bytes) -> bytes:
    return chunk[::-1] * (len(chunk) % 5)


def look_up(cache: ChunkCache, chunks: list[bytes]) -> list[bytes]:
    """Look up the chunks, verify their values, and return the cache misses."""
    misses = []

    def compute(uncached: pa.Array) -> pa.Array:
        misses.extend(uncached.to_pylist())
        return pa.array(map(value_of, misses), pa.binary())

    assert cache.look_up(pa.array(chunks, pa.binary()), compute).to_pylist() == list(
        map(value_of, chunks)
    )
    return misses


def test_distinguishes_chunks_differing_only_in_length_or_last_byte():
    chunks = [
        b"",
        *(
            bytes(length) + last_byte
            for length in range(30)
            for last_byte in (b"\0", b"\x17", b"\xff")
        ),
    ]
    cache = ChunkCache(1000)
    assert look_up(cache, chunks) == chunks
    assert look_up(cache, chunks) == [chunk for chunk in chunks if len(chunk) > 23]


@pytest.mark.parametrize("capacity", [1, 60, 500, 10_000])
def test_returns_correct_values_on_cache_overflow(capacity):
    rng = random.Random(1)
    cache = ChunkCache(capacity)
    chunks = sorted({rng.randbytes(rng.randint(1, 26)) for _ in range(3000)})
    for _ in range(200):
        look_up(cache, rng.sample(chunks, rng.randint(1, 100)))
        assert len(cache) < capacity
