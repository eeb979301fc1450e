"""Tests that the sparse suffix array finds the same duplicate byte spans as a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.making import (
    assert_columns_untouched,
    documents,
    edge_case_rows,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.prefix_doubling import find_tied_suffixes
from tillhouse.llm.repeats import find_repeats, remove_repeats
from tillhouse.llm.stretches import WindowGeometry, sample_spans


def brute_force_spans(rows: list[tuple], length: int) -> list[list[tuple[int, int]]]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def assert_spans_match_reference(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual_rows = find_repeats(documents(spark, rows), length, **options).collect()
    expected = Counter(
        (row[0], row[1], tuple(spans))
        for row, spans in zip(rows, brute_force_spans(rows, length))
    )
    assert (
        Counter(
            (row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in actual_rows
        )
        == expected
    )


def make_rows_with_repeats(seed: int, length: int) -> list[tuple]:
    """Generate documents from shared, periodic and random substrings, each roughly the minimum repeat length."""
    rng = random.Random(seed)
    alphabet = rng.choice(["ab", "ab\0", "abcdefé"])
    shared_text = "".join(rng.choices(alphabet, k=30 * length))

    def make_substring() -> str:
        size = length + rng.randint(-3, rng.choice([3, length]))
        start = rng.randrange(len(shared_text))
        pattern = "".join(rng.choices(alphabet, k=rng.randint(1, length)))
        return rng.choice(
            [
                shared_text[start:],
                pattern * 2 * length,
                "".join(rng.choices(alphabet, k=size)),
            ]
        )[:size]

    return [
        (doc_id, "".join(make_substring() for _ in range(rng.randint(1, 4))))
        for doc_id in range(80)
    ]


def test_suffix_ranks_match_bytewise_order_and_equality(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (n, bytes(rng.choices(b"\0\xff", [9, 1], k=16)), rng.choice([1, 1, 1, 2]))
        for n in range(300)
    ]
    tied_rows = find_tied_suffixes(
        spark.createDataFrame(rows, "suffix long, prefix binary, copies long"), 2, 16
    ).collect()
    prefix_counts = Counter(prefix for _, prefix, copies in rows for _ in range(copies))
    assert sorted(row.suffix for row in tied_rows) == [
        n for n, prefix, _ in rows if prefix_counts[prefix] > 1
    ]
    ranked_prefixes = [
        prefix
        for _, prefix in sorted({(row.rank, rows[row.suffix][1]) for row in tied_rows})
    ]
    assert ranked_prefixes == sorted(set(ranked_prefixes)) and len(
        ranked_prefixes
    ) == len({row.rank for row in tied_rows})


@pytest.mark.parametrize(("length", "tie_size"), [(200, 4096), (200, 2), (21, 5)])
def test_spans_match_reference_for_generated_repeats(spark, settings, length, tie_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = [
        row
        for seed in range(4)
        for row in make_rows_with_repeats(seed + tie_size, length)
    ]
    assert_spans_match_reference(spark, rows, length, tie_size=tie_size)


def test_handles_edge_case_rows_and_boundary_conditions(spark, many_partitions):
    shared, near_miss, split_text = (
        random_text(seed, 100).encode("ascii", "ignore").decode()
        for seed in (20, 21, 22)
    )
    texts = [
        *(f"{delimiter}{shared[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{near_miss[:199]}{delimiter}" for delimiter in "12"),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        *("x" * 200, "y" * 201, "pq" * 100 + "p", "rs" * 101, "z" * 70_000),
        random_text(11, 20_000)[58_000:62_000],
    ]
    assert_spans_match_reference(
        spark, edge_case_rows(long_words=20_000) + list(enumerate(texts, 100)), 200
    )


def test_periodic_text_yields_few_sampled_spans():
    assert (
        sum(
            spans.shape[1]
            for spans in sample_spans(b"word " * 10_000, WindowGeometry(200))
        )
        <= 3
    )


def test_sample_digests_match_reference(spark, sample):
    rows, expected = read_corpus_rows(sample), []
    for (doc_id, text, _), spans in zip(rows, brute_force_spans(rows, 200)):
        deduplicated = bytearray(text.encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        num_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_passages(spark, sample), expected)


def test_removal_leaves_no_partial_utf8_characters(spark):
    passage = random_text(1)
    rows = [
        (1, f"one é{passage}é two"),
        (2, f"three ũ{passage}è four"),
        (3, None),
        (4, "clean"),
        (5, passage),
    ]
    result_df = remove_repeats(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, "one  two"), (2, "three  four"), *rows[2:4], (5, "")],
    )
    assert_columns_untouched(result_df)


@pytest.mark.parametrize("rows", [[], [(1, random_text(1)), (2, random_text(2))]])
def test_finds_no_spans_in_empty_or_unique_input(spark, rows):
    assert_spans_match_reference(spark, rows, 200)
