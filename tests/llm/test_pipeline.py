"""Tests that each pipeline stage handles its injected data quality issues and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.making import (
    documents_table,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import read_table
from tillhouse.storage.scratch import materialize

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
SHARED_PASSAGE = random_text(999, 60)
CLEAN_DOCS = {doc_id: random_text(doc_id, 120) for doc_id in range(100, 160)}
# Deliberately corrupted synthetic text.
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id).replace(" ", "### ") for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: CLEAN_DOCS[101].replace(" ", "  ")}
SHARED_PASSAGE_DOCS = {
    400: f"{random_text(400)} A{SHARED_PASSAGE}",
    401: f"{random_text(401)} B{SHARED_PASSAGE}",
}


@pytest.fixture
def corpus_of(tmp_path):
    def write_corpus(rows: list[tuple], labels: dict[int, int]) -> str:
        pq.write_table(documents_table(rows), tmp_path / "documents.parquet")
        pq.write_table(
            pa.table([list(labels), list(labels.values())], LABELS_SCHEMA),
            tmp_path / "labels.parquet",
        )
        return str(tmp_path)

    return write_corpus


def test_stages_handle_injected_issues_and_edge_case_rows(
    spark, corpus_of, library_ids
):
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (
            CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
        ).items()
    ]
    corpus_dir = corpus_of(
        rows + edge_case_rows(long_words=5000),
        dict.fromkeys(CLEAN_DOCS, 1) | dict.fromkeys(LOW_QUALITY_DOCS, 0),
    )
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = [with_conflicting_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])

    filtered, deduplicated, repeats_removed = (
        {row.doc_id: row.text for row in df.collect()} for df in results[1:4]
    )
    assert set(CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS) <= set(
        filtered
    ) and not set(LOW_QUALITY_DOCS) & set(filtered)
    assert set(CLEAN_DOCS | SHARED_PASSAGE_DOCS) <= set(deduplicated) and not set(
        DUPLICATE_DOCS
    ) & set(deduplicated)
    assert CLEAN_DOCS.items() <= repeats_removed.items() and (
        repeats_removed[400],
        repeats_removed[401],
    ) == (f"{random_text(400)} A", f"{random_text(401)} B")

    mixed_rows = results[4].collect()
    segments = results[5].collect()
    words_before, words_after = (
        sum(len(row.text.encode().split()) for row in df.collect())
        for df in results[3:5]
    )
    assert abs(words_after - words_before) <= 3 and all(
        row.n_chars == len(row.text) for row in mixed_rows
    )
    expected_token_count = sum(
        len(library_ids("word_bpe_49k.json", row.text)) + 1 for row in mixed_rows
    )
    assert sum(segment.length for segment in segments) == expected_token_count


def test_empty_corpus_returns_no_sequences(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([], {})).collect() == []
