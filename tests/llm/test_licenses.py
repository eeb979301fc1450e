"""Tests that the pruned license scan matches a brute-force comparison of every passage with every template."""

import random
import re
from itertools import pairwise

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
from tillhouse.llm.license_templates import COMMON_TEMPLATES
from tillhouse.llm.licenses import scan_licenses


def bigrams(text: str) -> set[tuple]:
    normalized = re.sub(r"https?://\S+", " ", text.lower()).replace(
        "licence", "license"
    )
    return set(pairwise(re.findall(r"[^\W_]+", normalized)))


TEMPLATE_BIGRAMS = [(name, bigrams(template)) for name, template in COMMON_TEMPLATES]


def brute_force_matches(text: str, threshold: float = 0.8) -> list[tuple[str, float]]:
    delimiters = (r"\n[^\w\n]*\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n")
    best_scores = {}
    for passage in map(
        bigrams,
        {
            text,
            *(part for delimiter in delimiters for part in re.split(delimiter, text)),
        },
    ):
        neg_dice, name = min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(-neg_dice, best_scores.get(name, 0))
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def test_detects_license_notices_regardless_of_formatting(spark):
    mit_text = next(
        template
        for name, template in COMMON_TEMPLATES
        if name == "MIT" and len(template) > 200
    )
    comment = "\n".join(
        " * " + line for line in re.findall(r".{1,60}(?: |$)", mit_text)
    )
    cases = [
        (f"/* A made-up source file\n *\n{comment}\n *\n */\n{random_text(1)}", "MIT"),
        (
            f"{random_text(2)}\nRELEASED  under the “MIT” Licence (https://licenses.example/mit)\n{random_text(3)}",
            "MIT",
        ),
        (
            "Copyright Nobody. All rights reserved. " + random_text(4),
            "LicenseRef-All-Rights-Reserved",
        ),
        (f"{random_text(5, 50_000)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        ("Released under the Imaginary License.", None),
        ("The pub is licensed, and all tables are reserved.", None),
    ]
    result_df = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert_same_rows(
        result_df.select("doc_id", "license"),
        [(doc_id, name) for doc_id, (_, name) in enumerate(cases)],
    )


def test_detects_multi_paragraph_license_in_longer_text(spark):
    # Synthetic license text.
    clauses = [random_text(seed, 60) for seed in (20, 21, 22, 23)]
    template = "\n\n".join(clauses)
    filler = "\n\n".join(random_text(seed) for seed in range(30, 60))
    commented = "\n#\n#\n#\n".join(
        "# " + clause.replace("\n", "\n# ") for clause in clauses
    )
    cases = [
        (f"{filler}\n\n{template}\n\n{filler}", 1.0),
        (f"{commented}\n\n{filler}", 1.0),
        (f"{filler}\n\n{template}".replace("\n", "\r\n"), 1.0),
        (f"\n\n{filler}\n\n".join(clauses), None),
        ("\n\n\n\n", None),
        (None, None),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result_df = scan_licenses(docs, iter([("Made-Up-1.0", template)]))
    assert_same_rows(
        result_df.select("doc_id", "dice"),
        [(doc_id, dice) for doc_id, (_, dice) in enumerate(cases)],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(4)

    def make_noisy_template() -> str:
        words = rng.choice(COMMON_TEMPLATES)[1].split()
        drop_rate = rng.choice([0, 0.1, 0.3])
        sampled_words = [
            word
            for word in words[rng.randrange(len(words) // 3 + 1) :]
            if rng.random() >= drop_rate
        ]
        return " ".join([*sampled_words, *["and", "so", "on"][: rng.randrange(4)]])

    texts = [
        "\n".join(make_noisy_template() for _ in range(rng.randint(1, 3)))
        for _ in range(200)
    ]
    for row in scan_licenses(
        documents(spark, list(enumerate(texts))), threshold=threshold
    ).collect():
        assert list(map(tuple, row.matches)) == brute_force_matches(row.text, threshold)


def test_scans_sample_without_python_udfs_or_shuffle(spark, sample):
    doc_matches = [
        (doc_id, brute_force_matches(text))
        for doc_id, text, _ in read_corpus_rows(sample)
    ]
    expected = [
        (doc_id, *(matches or [(None, None)])[0], ",".join(name for name, _ in matches))
        for doc_id, matches in doc_matches
    ]
    result_df = jobs.license_scan(spark, sample)
    assert_same_rows(result_df, expected)
    assert any(matches for _, matches in doc_matches) and not re.search(
        "Python|Arrow|Exchange", executed_plan(result_df)
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = scan_licenses(docs, [("B", "two words"), ("A", "Two words")])
    expected = [
        (doc_id, *(("A", 1.0) if doc_id == 5 else (None, None)))
        for doc_id, _, _ in edge_case_rows()
    ]
    assert_same_rows(result_df.select("doc_id", "license", "dice"), expected)
    assert_columns_untouched(result_df)
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("A", "one")])
