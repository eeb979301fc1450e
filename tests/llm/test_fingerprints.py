"""Tests that phrase fingerprints estimate the Jaccard similarity of two texts' LZ78 dictionaries."""

import pytest
from xxhash import xxh32_intdigest

from tests.comparing import assert_same_rows
from tests.llm.making import (
    assert_columns_untouched,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.fingerprints import (
    estimate_jaccard,
    phrase_fingerprint,
    extract_lz78_phrases,
    with_fingerprints,
)


def reference_lz78_phrases(text: str) -> set[str]:
    dictionary, start = {""}, 0
    while True:
        stop = next(
            (
                stop
                for stop in range(start + 1, len(text) + 1)
                if text[start:stop] not in dictionary
            ),
            None,
        )
        if stop is None:
            return dictionary - {""}
        dictionary.add(text[start:stop])
        start = stop


def estimate_similarities(spark, pairs: list[tuple], size: int) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left, right = (phrase_fingerprint(name, size) for name in pairs_df.columns)
    return [
        row[0] for row in pairs_df.select(estimate_jaccard(left, right, size)).collect()
    ]


def test_lz78_phrases_match_hand_computed_example():
    assert extract_lz78_phrases("abababaéé") == {"a", "b", "ab", "aba", "é"}


def test_fingerprints_keep_smallest_phrase_hashes_for_edge_case_rows(spark):
    def reference_fingerprint(text: str | None) -> str:
        hashes = {
            xxh32_intdigest(phrase.encode())
            for phrase in reference_lz78_phrases(text or "")
        }
        return "".join(f"{value:08x}" for value in sorted(hashes)[:128])

    result_df = with_fingerprints(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    assert_same_rows(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in edge_case_rows()],
    )
    assert_columns_untouched(result_df)
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_estimated_similarity_approximates_exact_jaccard(spark):
    text = random_text(1, 600)
    pairs = [
        (text, text[:prefix_len] + random_text(2, 600)[prefix_len:].upper())
        for prefix_len in (0, 1000, 2000, 3000)
    ]
    exact_jaccard = [
        len(extract_lz78_phrases(a) & extract_lz78_phrases(b))
        / len(extract_lz78_phrases(a) | extract_lz78_phrases(b))
        for a, b in pairs
    ]
    assert estimate_similarities(spark, pairs, size=10_000) == pytest.approx(
        exact_jaccard
    )
    assert estimate_similarities(spark, pairs, size=128) == pytest.approx(
        exact_jaccard, abs=0.12
    )
    assert estimate_similarities(
        spark, [(text, text), (None, ""), (text, "")], size=128
    ) == [1.0, 1.0, 0.0]
