"""Tests that source mixing meets each source's budget to the nearest word."""

import random
from collections import Counter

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
from tillhouse.llm import jobs
from tillhouse.llm.mixing import Mixture


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_source_targets(
    rows: list[tuple], weights: dict | None = None, share: float = 1.0
) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += count_words(text)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = weights or {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }
    capped = {source: 0 for source in word_counts if not weights.get(source)}
    while True:
        uncapped = [source for source in word_counts if source not in capped]
        remaining_budget = share * word_counts.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * word_counts[source]
            for source in uncapped
            if targets[source] > 3 * word_counts[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan, rows: list[tuple], targets: dict) -> Counter:
    plan, planned_counts = plan.collect(), Counter()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for row in plan:
        assert row.target == pytest.approx(targets[row.source])
        epochs = int(row.target + 0.5) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(3, epochs + 1) * row.size
        planned_counts[row.source] += row.taken
    assert all(
        abs(planned_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 1
    )
    return planned_counts


def test_mixes_sample_without_python_udfs(spark, sample):
    plan = jobs.source_mixture(spark, sample)
    rows = read_corpus_rows(sample)
    assert_meets_targets(plan, rows, reference_source_targets(rows))
    assert not any(
        keyword in executed_plan(plan)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_handles_edge_case_rows_source_skew_and_heavy_duplication(
    spark, many_partitions
):
    rng = random.Random(2)
    rows = [
        (100 + n, random_text(n, rng.randint(1, 300)), rng.choice("aaaabcdef"))
        for n in range(300)
    ]
    rows += [
        *edge_case_rows(),
        *[(9, random_text(9, 70), "flood")] * 300,
        (10, None, "silent"),
        (11, "tiny", "😀"),
    ]
    mixture = Mixture(with_conflicting_columns(documents(spark, rows)), (1, 2, 3))
    planned_counts = assert_meets_targets(
        mixture.plan(), rows, reference_source_targets(rows)
    )
    assert_same_rows(
        mixture.plan(),
        Mixture(documents(spark, rows[::-1], partitions=7), (1, 2, 3)).plan(),
    )

    mixed_df = mixture.documents()
    actual_counts = Counter()
    for row in mixed_df.collect():
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
        actual_counts[row.source] += count_words(row.text)
    assert actual_counts == +planned_counts
    assert_columns_untouched(mixed_df)


@pytest.mark.parametrize("share", [0.25, 10.0])
def test_excludes_sources_missing_from_weights(spark, share):
    rows = [(n, random_text(n, 30), [None, "a", "b"][n % 3]) for n in range(30)]
    weights = {None: 1, "a": 4, "absent": 2}
    plan = Mixture(documents(spark, rows), weights, share=share).plan()
    assert_meets_targets(plan, rows, reference_source_targets(rows, weights, share))


def test_truncates_long_text_at_correct_word_boundary(spark):
    [row] = (
        Mixture(documents(spark, [(1, " ab" * 300_000, "a")]), [1], share=0.5)
        .documents()
        .collect()
    )
    assert row.text == " ab" * 150_000


def test_budgets_use_custom_size_column(spark):
    rows = [(1, "a b c d", "x", 40), (2, "e f", "y", 120), (3, "unsized", "y", None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_tokens int"
    )
    mixture = Mixture(docs, {"x": 5, "y": 3}, size="n_tokens")
    assert_same_rows(
        mixture.plan().select("doc_id", "taken"), [(1, 100), (2, 60), (3, 0)]
    )
    assert_same_rows(
        mixture.documents().select("text"),
        [("a b c d",), ("a b c d",), ("a b",), ("e",)],
    )


def test_empty_input_returns_empty_mixture(spark):
    mixture = Mixture(documents(spark, []), (1, 2, 3))
    assert mixture.plan().collect() == mixture.documents().collect() == []
