"""Bit-sliced Hamming distance search over 64-bit fingerprints within a task.

Each block of 64 fingerprints is transposed into 64 bit planes: word ``b`` holds bit ``b`` of every fingerprint. A
single XOR compares one bit of a probe against the whole block, and carry-save adders accumulate all 64 distances in a
few additional words.
"""

import numpy as np

from tillhouse.llm.batches import expand_ranges

LANES = 64
_ALL_LANES_MASK = np.uint64((1 << LANES) - 1)
_PLANES_PER_CHECK = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes indexed by (bit, block), padding with the last fingerprint."""
    blocks = unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES), "edge")
    ).reshape(-1, LANES, 64)
    packed = np.packbits(blocks.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j`` of fingerprints within Hamming distance ``radius``.

    Every matching pair with ``j < stops[i]`` is returned. Matches beyond that bound may also be included.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    block_counts = (stops - 1) // LANES - indices // LANES + 1
    block_counts[stops == indices + 1] = 0
    probes, blocks = np.repeat(indices, block_counts), expand_ranges(
        indices // LANES, block_counts
    )

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counters = np.array(
        [
            np.full(len(probes), _ALL_LANES_MASK * (bias >> i & 1))
            for i in range(counter_bits)
        ]
    )
    overflow = np.zeros(len(probes), np.uint64)
    for start_bit in range(0, 64, _PLANES_PER_CHECK):
        probe_values = fingerprints[probes]
        for bit in range(start_bit, start_bit + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[plane, blocks] ^ -(probe_values >> plane & 1)
                for plane in (bit, bit + 1)
            )
            half_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | counters[0] & half_sum
            counters[0] ^= half_sum
            for counter in counters[1:]:
                counter ^= carry
                carry &= ~counter
            overflow |= carry
        active = overflow != _ALL_LANES_MASK
        probes, blocks, counters, overflow = (
            probes[active],
            blocks[active],
            counters[:, active],
            overflow[active],
        )

    hits, lanes = np.nonzero(unpack_bits(~overflow))
    left = probes[hits]
    right = blocks[hits] * LANES + lanes
    is_valid = (left < right) & (right < len(fingerprints))
    return left[is_valid], right[is_valid]


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the undirected edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
