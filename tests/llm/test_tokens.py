"""Tests that chunking, batching and caching do not change the token IDs a tokenizer produces."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.making import (
    assert_columns_untouched,
    documents,
    executed_plan,
    edge_case_rows,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tillhouse.llm import encoding, jobs
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.tokens import count_tokens

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZ9 \n\t\r.,;:!?'\"-éßΣİ語🙂\x00\x1c\x7f\x85\xa0́ ᠎   ▁　﻿",
    *[
        " ",
        " ",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "The",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "</s>",
    ],
]


def edge_case_texts() -> list[str]:
    rng = random.Random(1)
    return [
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)),
        "x" * 5000,
        "",
    ]


def assert_encoding_matches(
    encoder, texts: list[str], expected: list[list[int]]
) -> None:
    column = pa.array([text.encode() for text in texts])
    ids, offsets = encoder.ids(column, end_id=7)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        [*token_ids, 7] for token_ids in expected
    ]
    assert encoder.lengths(column).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "name",
    [
        BYTE_BPE,
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, library_ids, monkeypatch, name
):
    monkeypatch.setattr(encoding, "_BATCH_BYTES", 3000)
    monkeypatch.setattr(encoding, "_REMEMBERED_CHUNKS", 1000)
    encoder = BroadcastTokenizer(spark, name).encoder()
    texts = [*edge_case_texts(), random_text(1, 5000)]
    assert encoder.splits
    assert_encoding_matches(encoder, texts, [library_ids(name, text) for text in texts])
    assert len(encoder._known) <= 1000


def test_token_counts_match_for_json_and_tiktoken_formats(spark):
    docs_df = documents(spark, edge_case_rows())
    tokenizer_names = (BYTE_BPE, "byte_bpe_50k.tiktoken")
    assert_same_rows(
        *(
            count_tokens(docs_df, BroadcastTokenizer(spark, name))
            for name in tokenizer_names
        )
    )


def test_chunking_is_disabled_for_incompatible_tokenizer(spark, library_ids, tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    encoder = BroadcastTokenizer(spark, path.name, str(tmp_path)).encoder()
    texts = edge_case_texts()[:300]
    assert not encoder.splits
    assert_encoding_matches(
        encoder, texts, [library_ids(str(path), text) for text in texts]
    )


def test_count_tokens_handles_edge_case_rows(spark, library_ids):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        BroadcastTokenizer(spark, BYTE_BPE),
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(BYTE_BPE, text)))
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_columns_untouched(counts_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_or_empty_text_has_zero_tokens(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows), BroadcastTokenizer(spark, BYTE_BPE)
    )
    assert_same_rows(counts_df.select("n_tokens"), [(0,)] * len(rows))


def test_token_counts_job_matches_reference_without_shuffle(spark, sample, library_ids):
    expected = [
        (doc_id, len(text.encode()), len(library_ids(BYTE_BPE, text)))
        for doc_id, text, _ in read_corpus_rows(sample)
    ]
    counts_df = jobs.token_counts(spark, sample)
    assert_same_rows(counts_df, [(*row, row[2] > 1024) for row in expected])
    assert (
        "Exchange" not in executed_plan(counts_df)
        and executed_plan(counts_df).count("token_count(") == 1
    )
