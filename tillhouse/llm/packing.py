"""Sequence packing under multiple constraints, modeled as vector bin packing.

An example's demand vector consists of its tokens, one segment and its loss tokens. Sequences are filled using the
dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): among the examples that fit, select the one whose
demand has the largest dot product with the remaining capacity, both normalized by the limits. A sequence with spare
loss-token capacity therefore favors long responses, and one with spare segment capacity favors small examples.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.corpus import doc_id
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.tokens import encode_token_ids
from tillhouse.operators.ordered import with_window_columns
from tillhouse.storage.scratch import materialize_and_cleanup, materialize

_ID_BYTES = 4
_MAX_HOT_IDS = 1000
_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
    "example_id",
)
_PACKED_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INTEGER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def encode_instructions(
    pairs: DataFrame, tokenizer: BroadcastTokenizer, end_id: int
) -> DataFrame:
    """Encode (``doc_id``, ``prompt``, ``response``) rows as ``ids`` and a ``loss_mask`` that excludes the prompt."""
    encoded = pairs.select(
        doc_id(),
        encode_token_ids(tokenizer, "prompt").alias("prompt"),
        encode_token_ids(tokenizer, "response", end_id).alias("response"),
    )
    mask = F.concat(
        _build_loss_mask("prompt", F.lit(False)),
        _build_loss_mask("response", F.lit(True)),
    )
    return encoded.select(
        "doc_id", F.concat("prompt", "response").alias("ids"), mask.alias("loss_mask")
    )


def encode_conversations(
    turns: DataFrame,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    *,
    loss_role: str = "assistant",
    part_tokens: int = 32_768,
) -> DataFrame:
    """Encode (``conv_id``, ``turn``, ``role``, ``text``) rows as ``ids`` and a ``loss_mask`` per conversation.

    Every turn ends with ``end_id``; null or empty text yields only that token. Only ``loss_role`` turns contribute to
    the loss. Turns are ordered by ``turn``, nulls first, with ties broken by content. Duplicate rows are kept, and a
    null ``conv_id`` is treated as its own conversation.

    The output ``doc_id`` is the ``conv_id``. Very long conversations are split into multiple rows at turn boundaries so
    they need not fit in one task: a turn's ``part`` is its token offset floor-divided by ``part_tokens``.
    """
    if part_tokens < 1:
        raise ValueError("part_tokens must be at least 1")

    def build_examples() -> DataFrame:
        columns = {
            "doc_id": F.col("conv_id").cast("long"),
            "turn": F.col("turn"),
            "bears_loss": F.col("role").eqNullSafe(loss_role),
            "ids": encode_token_ids(tokenizer, end_id=end_id),
            "row": F.monotonically_increasing_id(),
        }
        encoded = materialize(turns.select(*columns.values()).toDF(*columns))
        sort_keys = ["turn", "bears_loss", F.xxhash64("ids"), "row"]
        cumulative = with_window_columns(
            encoded, ["doc_id"], sort_keys, totals={"reach": _token_count("ids")}
        )
        part = F.floor((F.col("reach") - _token_count("ids")) / part_tokens).alias(
            "part"
        )
        segment = F.struct(
            "reach",
            "ids",
            _build_loss_mask("ids", F.col("bears_loss")).alias("loss_mask"),
        )
        parts = cumulative.groupBy("doc_id", part).agg(
            F.sort_array(F.collect_list(segment)).alias("segments")
        )
        return parts.select("doc_id", "part", *_concat_segments())

    return materialize_and_cleanup(build_examples)


def _token_count(ids_col: str) -> Column:
    return (F.length(ids_col) / _ID_BYTES).cast("int")


def _build_loss_mask(ids_col: str, include_in_loss: Column) -> Column:
    return F.repeat(
        F.when(include_in_loss, "\x01").otherwise("\x00"), _token_count(ids_col)
    ).cast("binary")


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    loss_mask: str | None = None,
    max_gap: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack every token of ``examples`` into exactly one sequence and return one row per packed piece.

    ``examples`` has ``doc_id`` and ``ids`` as produced by :func:`tokens.encode_token_ids`. ``loss_mask`` names a binary
    column with one byte per token, where 0 excludes the token from the loss; tokens not covered by the mask are
    included. An example is split only if it exceeds a limit on its own or, when ``max_gap`` is set, to fill a sequence
    that would otherwise leave more than ``max_gap`` tokens unused. Examples with null or empty ids are skipped,
    duplicate rows are each packed, and other columns are dropped.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, its ``loss_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` and ``loss_mask``. ``example_id`` distinguishes rows
    that share a ``doc_id``, such as upsampled copies in a mixture. Example and sequence ids are unique but not consecutive.

    Examples are hash-partitioned into pools of about ``pool_size``, which are packed independently. This takes one
    shuffle and leaves one partially filled sequence per pool. The result is independent of input partitioning, unless a
    ``doc_id`` is so frequent that its rows must be salted by partition id.
    """
    examples = examples.select(
        doc_id(),
        "ids",
        (F.col(loss_mask) if loss_mask else F.lit(None))
        .cast("binary")
        .alias("loss_mask"),
    )

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for pool_id, pool_rows in groupby(rows, itemgetter(0)):
            next_id = pool_id << 32
            unsplit = (
                _example_to_piece(example_id, *example)
                for example_id, (_, *example) in enumerate(pool_rows, next_id)
            )
            pieces = (
                piece for example in unsplit for piece in _split_to_fit(example, limits)
            )
            for pending in _batch_pieces(pieces, 2 * pool_size):
                sequences = list(_fill_sequences(pending, limits, max_gap))
                yield _to_record_batch(sequences, next_id)
                next_id += len(sequences)

    # Pools are few and similar in size, so round-robin assignment balances tasks better than hash partitioning.
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        examples.select(_assign_pool(examples, pool_size).alias("pool"), "*")
        .repartitionById(num_partitions, (F.col("pool") % num_partitions).cast("int"))
        .sortWithinPartitions("pool", "doc_id", "ids", "loss_mask")
        .mapInArrow(pack_pools, from_arrow_schema(_PACKED_PIECES_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack` output into one row per sequence, with ``ids``, ``loss_mask``, ``doc_ids`` and ``offsets``."""
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids", "loss_mask"))
    ).alias("segments")
    metadata_cols = F.expr("segments.doc_id AS doc_ids"), F.expr(
        "segments.offset AS offsets"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(segments)
        .select("sequence_id", *_concat_segments(), *metadata_cols)
    )


def _concat_segments() -> list[Column]:
    """Concatenate ``ids`` and ``loss_mask`` across ``segments`` via hex, as Spark joins only string arrays in one pass."""
    concat_expr = (
        "unhex(array_join(transform(segments.{0}, bytes -> hex(bytes)), '')) AS {0}"
    )
    return [F.expr(concat_expr.format(name)) for name in ("ids", "loss_mask")]


def _assign_pool(examples: DataFrame, pool_size: int) -> Column:
    """Hash ``doc_id`` to a pool. Hot ids that would overflow one (fewer than ``_MAX_HOT_IDS``) are salted by partition id."""
    row_count = examples.count()
    hot_ids = (
        examples.groupBy("doc_id")
        .count()
        .where(F.col("count") > max(pool_size, row_count / _MAX_HOT_IDS))
    )
    hot_hashes = [row[0] for row in hot_ids.select(F.xxhash64("doc_id")).collect()]
    salt = (
        F.when(F.xxhash64("doc_id").isin(hot_hashes), F.spark_partition_id())
        if hot_hashes
        else F.lit(None)
    )
    return F.pmod(F.xxhash64("doc_id", salt), F.lit(row_count // pool_size + 1))


class _Piece(NamedTuple):
    example_id: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview
    mask: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.mask), 1, np.count_nonzero(self.mask)

    def fitting_length(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within both limits."""
        head = self.mask[:max_tokens]
        return (
            len(head)
            if np.count_nonzero(head) <= max_loss_tokens
            else int(np.flatnonzero(head)[max_loss_tokens])
        )

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        byte_offset = length * _ID_BYTES
        head = self._replace(ids=self.ids[:byte_offset], mask=self.mask[:length])
        return head, self._replace(
            start=self.start + length,
            ids=self.ids[byte_offset:],
            mask=self.mask[length:],
        )


def _example_to_piece(
    example_id: int, document_id: int | None, ids: bytes | None, mask: bytes | None
) -> _Piece:
    num_tokens = len(ids or b"") // _ID_BYTES
    mask_array = np.frombuffer((mask or b"").ljust(num_tokens, b"\x01"), np.uint8)[
        :num_tokens
    ]
    return _Piece(
        example_id, document_id, num_tokens, 0, memoryview(ids or b""), mask_array
    )


def _split_to_fit(piece: _Piece, limits: SequenceLimits) -> Iterator[_Piece]:
    while len(piece.mask):
        head, piece = piece.cut(piece.fitting_length(limits.tokens, limits.loss_tokens))
        yield head


def _batch_pieces(pieces: Iterator[_Piece], batch_size: int) -> Iterator[list[_Piece]]:
    while batch := [piece for _, piece in zip(range(batch_size), pieces)]:
        yield batch


def _fill_sequences(
    pending: list[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[_Piece]]:
    """Greedily fill sequences until all pieces are packed. Ties go to the earlier piece."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand() for piece in pending], float).T.copy()
    is_pending = np.ones(len(pending), bool)
    while is_pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            scores = (remaining / capacity**2) @ demands * is_pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            best = feasible_scores.argmax()
            if feasible_scores[best]:
                piece, is_pending[best] = pending[best], False
            else:
                best = scores.argmax()
                length = pending[best].fitting_length(
                    int(remaining[0]), int(remaining[2])
                )
                if max_gap is None or length <= max_gap or not is_pending[best]:
                    break
                piece, pending[best] = pending[best].cut(length)
                demands[:, best] = pending[best].demand()
            sequence.append(piece)
            remaining -= piece.demand()
        yield sequence


def _to_record_batch(sequences: list[list[_Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand()
            int_values = (
                piece.doc_id,
                piece.start,
                length,
                piece.doc_tokens,
                loss_tokens,
                sequence_id,
                offset,
            )
            rows.append(
                (
                    *int_values,
                    piece.example_id,
                    piece.ids.tobytes(),
                    piece.mask.tobytes(),
                )
            )
            offset += length
    return pa.record_batch(list(zip(*rows)), _PACKED_PIECES_SCHEMA)
