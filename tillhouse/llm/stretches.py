"""Executor-side steps of substring deduplication: sampling suffixes and extending their matches to exact byte ranges.

A *window* is any substring of the minimum duplicate length. Its *anchor* is the position in its first half that
minimizes a hash of the next few bytes (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows have
the same anchor offset, so sorting only the suffixes at anchors finds every duplicate. A *span* (or stretch) is the text
covered by all consecutive windows that share an anchor; there is roughly one per fifty bytes::

    |<-- lead -->|<------ core ------>|<--- tail --->|      one span
    [-------------- window -------------]
                 ^ anchor
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import group_starts

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_POSITION_MASK = 0xFFFFFFFF
_WINDOW_BATCH_SIZE = 1 << 16

STRETCH_FIELDS = ("start", "size", "lead", "copies", "opening", "digest")


@dataclass(frozen=True)
class WindowGeometry:
    """Byte lengths derived from the ``window`` size."""

    window: int

    def __post_init__(self):
        if self.window < 16:
            raise ValueError("Repeats must be at least 16 bytes long")

    @property
    def seed(self) -> int:
        """Initial prefix length for prefix doubling."""
        return self.window // 8

    @property
    def core(self) -> int:
        """Number of bytes, starting at an anchor, shared by all windows with that anchor."""
        return 4 * self.seed

    @property
    def slack(self) -> int:
        """Total number of window bytes to the left and right of the core."""
        return self.window - self.core


def sample_spans(text: bytes, geometry: WindowGeometry) -> Iterator[np.ndarray]:
    """Yield the spans of ``text`` as arrays with one row per field in ``STRETCH_FIELDS``.

    ``opening`` is the hash of the seed prefix at the anchor, and ``digest`` is the hash of the whole span. Periodic text
    produces runs of identical spans; each run is emitted once, with its span count in ``copies``.
    """
    for offset in range(0, len(text) - geometry.window + 1, _WINDOW_BATCH_SIZE):
        chunk = text[offset : offset + _WINDOW_BATCH_SIZE + geometry.window - 1]
        anchors = _find_anchors(chunk, geometry)
        starts = group_starts(anchors)
        stops = np.append(starts[1:], len(anchors)) + geometry.window - 1
        digests = _hash_spans(chunk, starts, stops)
        run_starts = group_starts(digests)
        run_lengths = np.append(run_starts[1:], len(starts)) - run_starts
        starts, stops, anchors = (
            starts[run_starts],
            stops[run_starts],
            anchors[starts[run_starts]],
        )
        seed_hashes = _hash_spans(chunk, anchors, anchors + geometry.seed)
        yield np.array(
            [
                offset + starts,
                stops - starts,
                anchors - starts,
                run_lengths,
                seed_hashes,
                digests[run_starts],
            ]
        )


def _find_anchors(text: bytes, geometry: WindowGeometry) -> np.ndarray:
    """Return the anchor of each window. A key's low bits hold its position, so hash ties resolve to the leftmost."""
    ngrams = np.ndarray(len(text) - geometry.core + 1, "<u8", text, strides=1)
    keys = (ngrams * _GOLDEN_RATIO | _POSITION_MASK) ^ (
        _POSITION_MASK - np.arange(len(ngrams), dtype=np.uint64)
    )
    covered = 1
    while covered <= geometry.slack:
        step = min(covered, geometry.slack + 1 - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _POSITION_MASK).view(np.int64)


def _hash_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(text[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def find_duplicate_windows(
    ranks: np.ndarray,
    run_lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    left_lengths: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask where ``[i, d]`` is true if the window starting ``d`` bytes before span ``i``'s anchor is a duplicate.

    All spans with the same core rank must be passed together. ``left`` and ``right`` hold the bytes on either side of
    each core, ordered outward and padded to the slack length; ``left_lengths`` and ``right_lengths`` are their unpadded
    lengths. This is the final prefix-doubling step, vectorized over ``d``: two windows are equal if their ranks match
    on both sides of the anchor.
    """
    num_spans, slack = left.shape
    offsets = np.arange(slack + 1)
    in_bounds = (offsets <= left_lengths[:, None]) & (
        slack - offsets <= right_lengths[:, None]
    )
    rank_pairs = (
        _compute_prefix_ranks(ranks, left).astype(np.int64) * num_spans
        + _compute_prefix_ranks(ranks, right)[:, ::-1]
    )
    _, inverse, counts = np.unique(
        (rank_pairs * (slack + 1) + offsets)[in_bounds],
        return_inverse=True,
        return_counts=True,
    )
    is_duplicate = in_bounds & (run_lengths[:, None] > 1)
    is_duplicate[in_bounds] |= counts[inverse] > 1
    return is_duplicate


def _compute_prefix_ranks(groups: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Rank each row by its group and first ``n`` bytes, for every ``n`` from 0 to the row width."""
    num_rows, width = strings.shape
    order = np.lexsort((np.ascontiguousarray(strings).view(f"S{width}")[:, 0], groups))
    groups, strings = groups[order], strings[order]
    differs = np.column_stack((groups[1:] != groups[:-1], strings[1:] != strings[:-1]))
    ranks = np.zeros((num_rows, width + 1), np.int32)
    ranks[order[1:]] = np.logical_or.accumulate(differs, axis=1).cumsum(
        axis=0, dtype=np.int32
    )
    return ranks
