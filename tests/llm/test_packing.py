"""Tests that sequence packing includes every token exactly once, respects all limits, and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.making import (
    documents,
    edge_case_rows,
    read_corpus_rows,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    encode_conversations,
    encode_instructions,
    pack,
)

WORD_BPE = "word_bpe_49k.json"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_examples(spark, shapes: list[tuple[int, int]]):
    """Build one example per ``(num_tokens, num_loss_tokens)`` pair, with the loss tokens at the end."""
    rows = [
        (
            doc_id,
            np.arange(num_tokens, dtype="<u4").tobytes(),
            bytes(num_tokens - num_loss_tokens) + b"\1" * num_loss_tokens,
        )
        for doc_id, (num_tokens, num_loss_tokens) in enumerate(shapes)
    ]
    return spark.createDataFrame(rows, "doc_id long, ids binary, flags binary")


def collect_sequences(segments) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.length > 0 and segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


def assert_valid_packing(segments, rows: list[tuple], library_ids) -> None:
    encoded = [(doc_id, [*library_ids(WORD_BPE, text), 2]) for doc_id, text, _ in rows]
    ids_by_doc = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded}
    coverage = Counter()
    for segment in segments:
        stop = segment.start + segment.length
        assert (
            zlib.crc32(
                ids_by_doc[segment.doc_id, segment.doc_tokens][segment.start : stop]
            )
            == segment.ids_crc32
        )
        coverage.update(
            (segment.doc_id, segment.doc_tokens, position)
            for position in range(segment.start, stop)
        )
    assert coverage == Counter(
        (doc_id, len(ids), position)
        for doc_id, ids in encoded
        for position in range(len(ids))
    )
    assert len({(segment.example_id, segment.start) for segment in segments}) == len(
        segments
    )
    assert len({segment.example_id for segment in segments}) == len(rows)
    sequence_lengths = sorted(
        sum(segment.length for segment in sequence)
        for sequence in collect_sequences(segments)
    )
    assert sequence_lengths[1] >= 4088 and sequence_lengths[-1] <= 4096


def test_packs_sample_with_little_padding(spark, sample, library_ids):
    assert_valid_packing(
        jobs.packed_sequences(spark, sample).collect(),
        read_corpus_rows(sample),
        library_ids,
    )


def test_packs_all_edge_case_rows(spark, library_ids):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    assert_valid_packing(
        jobs.pack_documents(docs).collect(), edge_case_rows(), library_ids
    )


def test_empty_input_returns_no_segments(spark):
    assert jobs.pack_documents(documents(spark, [])).collect() == []
    assert (
        pack(
            spark.createDataFrame([(1, None), (2, b"")], "doc_id long, ids binary")
        ).collect()
        == []
    )


@pytest.mark.parametrize("max_gap", [None, 0])
def test_respects_sequence_limits_regardless_of_partitioning(spark, max_gap):
    rng = random.Random(3)
    shapes = [
        (num_tokens, rng.randint(0, num_tokens))
        for num_tokens in rng.choices([1, 2, 5, 20, 40, 70, 250], k=400)
    ]
    limits = SequenceLimits(tokens=100, segments=5, loss_tokens=50)
    single_partition_df, multi_partition_df = (
        pack(
            make_examples(spark, shapes).repartition(num_partitions),
            limits,
            loss_mask="flags",
            max_gap=max_gap,
            pool_size=100,
        )
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    segments = single_partition_df.collect()
    for sequence in collect_sequences(segments):
        assert sum(segment.length for segment in sequence) <= 100 and len(sequence) <= 5
        assert (
            sum(sum(segment.loss_mask) for segment in sequence)
            == sum(segment.loss_tokens for segment in sequence)
            <= 50
        )
    for doc_id, (num_tokens, num_loss_tokens) in enumerate(shapes):
        doc_segments = sorted(
            (segment.start, segment.ids)
            for segment in segments
            if segment.doc_id == doc_id
        )
        assert (
            b"".join(ids for _, ids in doc_segments)
            == np.arange(num_tokens, dtype="<u4").tobytes()
        )
        assert (
            len(doc_segments) == 1
            or num_tokens > 100
            or num_loss_tokens > 50
            or max_gap is not None
        )


def test_pairs_long_responses_with_long_prompts(spark):
    # Packing by token count alone would pair the long prompts with each other and require 15 sequences.
    packed_df = pack(
        make_examples(spark, [(50, 5)] * 10 + [(49, 45)] * 10),
        SequenceLimits(100, 8, 50),
        loss_mask="flags",
    )
    assert [
        sorted(segment.loss_tokens for segment in sequence)
        for sequence in collect_sequences(packed_df.collect())
    ] == [[5, 45]] * 10


def test_distributes_duplicate_rows_across_pools(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        F.lit(7).alias("doc_id"), F.lit(bytes(40)).alias("ids")
    )
    pool_sizes = Counter(
        row.sequence_id >> 32 for row in pack(duplicates_df, pool_size=100).collect()
    )
    assert pool_sizes.total() == 4000 and max(pool_sizes.values()) <= 1000


def test_assembled_instructions_apply_loss_only_to_responses(spark, library_ids):
    # Synthetic prompts and responses.
    rows = [
        (1, "Name a colour.", "Green."),
        (2, None, "Hello there"),
        (3, "Say nothing", None),
    ]
    instructions_df = spark.createDataFrame(
        rows, "doc_id long, prompt string, response string"
    )
    encoded_df = encode_instructions(
        instructions_df, BroadcastTokenizer(spark, WORD_BPE), end_id=2
    )
    [sequence] = assemble_sequences(pack(encoded_df, loss_mask="loss_mask")).collect()
    ids = np.frombuffer(sequence.ids, "<u4")
    mask = np.frombuffer(sequence.loss_mask, bool)
    for doc_id, token_ids, loss_mask in zip(
        sequence.doc_ids,
        *(np.split(array, sequence.offsets[1:]) for array in (ids, mask)),
    ):
        _, prompt, response = rows[doc_id - 1]
        assert token_ids[~loss_mask].tolist() == library_ids(WORD_BPE, prompt)
        assert token_ids[loss_mask].tolist() == [*library_ids(WORD_BPE, response), 2]


def encode_turns(turns: list[tuple], tokenize) -> tuple[bytes, bytes]:
    """Return the token IDs and loss mask for a list of ``(role, text)`` turns."""
    ids = np.array([token for _, text in turns for token in tokenize(text)], "<u4")
    return ids.tobytes(), bytes(
        role == "assistant" for role, text in turns for _ in tokenize(text)
    )


def test_encoded_conversations_include_all_edge_case_turns(
    spark, library_ids, many_partitions
):
    # Synthetic chat turns.
    conversations = {
        1: [
            (None, "system", "Be brief."),
            (0, "user", "Hi"),
            (1, "assistant", "Hello!"),
            (1, "assistant", "Hello!"),
        ],
        2: [(0, "user", None), (0, "assistant", ""), (5, None, "日本語 " * 3000)],
        None: [(0, "assistant", "Nobody asked.")],
    }
    turns_df = spark.createDataFrame(
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
        TURNS_SCHEMA,
    )
    expected = [
        (
            conv_id,
            0,
            *encode_turns(
                [turn[1:] for turn in turns],
                lambda text: [*library_ids(WORD_BPE, text), 2],
            ),
        )
        for conv_id, turns in conversations.items()
    ]
    tokenizer = BroadcastTokenizer(spark, WORD_BPE)
    assert_same_rows(
        encode_conversations(with_conflicting_columns(turns_df), tokenizer, end_id=2),
        expected,
    )
    assert encode_conversations(turns_df.limit(0), tokenizer, end_id=2).collect() == []


def test_splits_long_conversation_into_bounded_parts(
    spark, library_ids, many_partitions
):
    # Synthetic chat turns.
    messages = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(2000)
    ]
    turns_df = spark.createDataFrame(
        [(7, turn, *message) for turn, message in enumerate(messages)], TURNS_SCHEMA
    )
    parts = sorted(
        encode_conversations(
            turns_df, BroadcastTokenizer(spark, WORD_BPE), end_id=2, part_tokens=100
        ).collect()
    )
    concatenated = b"".join(part.ids for part in parts), b"".join(
        part.loss_mask for part in parts
    )
    assert concatenated == encode_turns(
        messages, lambda text: [*library_ids(WORD_BPE, text), 2]
    )
    assert max(len(part.loss_mask) for part in parts) < 110


def test_packs_conversations_within_limits_without_truncation(
    spark, large, library_ids
):
    turns_by_conv = defaultdict(list)
    segments_by_conv = defaultdict(list)
    for row in (
        pq.read_table(f"{large}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        turns_by_conv[row["conv_id"]].append((row["role"], row["text"]))
    segments = jobs.packed_conversations(spark, large).collect()
    for segment in sorted(segments, key=lambda segment: segment.start):
        segments_by_conv[segment.doc_id].append((segment.ids, segment.loss_mask))
    for conv_id, turns in turns_by_conv.items():
        expected = encode_turns(
            turns, lambda text: [*library_ids("byte_bpe_50k.json", text), 50256]
        )
        assert tuple(map(b"".join, zip(*segments_by_conv[conv_id]))) == expected

    segment_costs = [
        [(segment.length, 1, segment.loss_tokens) for segment in sequence]
        for sequence in collect_sequences(segments)
    ]
    utilization = np.array([np.sum(costs, axis=0) for costs in segment_costs]) / [
        4096,
        8,
        3328,
    ]
    assert (
        utilization.max(axis=0).tolist() == pytest.approx([1, 1, 1], abs=0.01)
        and utilization.max() <= 1
    )
    assert utilization.mean(axis=0).max() > 0.85
