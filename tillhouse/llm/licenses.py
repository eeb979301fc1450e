"""License detection using the Dice coefficient over word bigrams, implemented with DataFrame functions only.

For bigram sets ``A`` and ``B`` the coefficient is ``2 |A ∩ B| / (|A| + |B|)``. Two filters prune nearly all
comparisons without false negatives. The size filter uses the fact that the intersection is no larger than the smaller
set. The keyword prefilter uses the fact that a match shares most of a template's bigrams, so it must contain one of a
few selected words.
"""

import json
import math
import re
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.license_templates import COMMON_TEMPLATES

# Paragraph, line and sentence delimiters. A sentence may wrap across lines or end at a line break.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_PASSAGE_ENDS = (_PARAGRAPH_END, r"\n", r"[.!?]\s", r"[.!?]\s|\n")
_MATCHES_TYPE = "array<struct<license: string, dice: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = COMMON_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``matches`` (all detected licenses, best first) and the top match's ``license`` and ``dice``.

    ``templates`` holds (license name, template text) pairs. Each template needs at least two words, and a license may
    have several templates. They are compared with the full text and each paragraph, line and sentence, ignoring case,
    punctuation, comment markers and URLs, and normalizing "licence" to "license". A multi-paragraph template, such as a
    full license, adds sliding windows of that many paragraphs, so it is also detected inside a longer text.

    Each passage matches its most similar license if the score reaches ``threshold``; ties are broken alphabetically.
    Texts with no match, including null or empty ones, get an empty array and nulls. No shuffle is required.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    templates = list(templates)
    entries = [
        {"license": name, "bigrams": _template_bigrams(template_text)}
        for name, template_text in templates
    ]
    keywords = sorted(
        {
            word
            for template in entries
            for word in _select_prefilter_words(template["bigrams"], threshold)
        }
    )
    catalog = F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<license: string, bigrams: array<string>>>",
    )

    def has_keyword(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(keywords))

    text = text_or_empty()
    window_sizes = sorted(
        {_count_template_paragraphs(template_text) for _, template_text in templates}
        - {1}
    )
    windows = (_paragraph_windows(text, window_size) for window_size in window_sizes)
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *(F.split(text, pattern) for pattern in _PASSAGE_ENDS),
            *windows,
        )
    )
    candidates = F.transform(
        F.filter(F.transform(passages, _tokenize), has_keyword), _bigrams
    )
    passage_matches = F.flatten(
        F.transform(
            candidates, lambda bigrams: _best_match(bigrams, catalog, threshold)
        )
    )
    matches = F.aggregate(
        F.sort_array(passage_matches), F.array().cast(_MATCHES_TYPE), _add_if_new
    )

    scanned = docs.withColumn(
        "matches",
        F.when(has_keyword(_tokenize(text)), matches).otherwise(
            F.array().cast(_MATCHES_TYPE)
        ),
    )
    return scanned.withColumns(
        {name: F.get("matches", 0)[name] for name in ("license", "dice")}
    )


def _paragraph_windows(text: Column, window_size: int) -> Column:
    """Return sliding windows of ``window_size`` paragraphs (fewer at the end), skipping paragraphs with no words."""

    def build_windows(paragraphs: Column) -> Column:
        return F.transform(
            paragraphs,
            lambda _, i: F.array_join(F.slice(paragraphs, i + 1, window_size), "\n"),
        )

    text_paragraphs = F.filter(
        F.split(text, _PARAGRAPH_END),
        lambda paragraph: paragraph.rlike(r"[\p{L}\p{N}]"),
    )
    # Bind the paragraphs to a lambda argument so the text is split once rather than once per window.
    return F.flatten(F.transform(F.array(text_paragraphs), build_windows))


def _count_template_paragraphs(template_text: str) -> int:
    return sum(
        any(map(str.isalnum, paragraph))
        for paragraph in re.split(r"\n(?:[^\w\n]|_)*\n", template_text)
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(
        F.regexp_replace(F.lower(text), r"https?://\S+", " "),
        F.lit("licence"),
        F.lit("license"),
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _template_bigrams(template_text: str) -> list[str]:
    """Compute a template's bigrams on the driver, mirroring :func:`_tokenize` and :func:`_bigrams`."""
    normalized = re.sub(r"https?://\S+", " ", template_text.lower()).replace(
        "licence", "license"
    )
    bigrams = sorted(set(map(" ".join, pairwise(re.findall(r"[^\W_]+", normalized)))))
    if not bigrams:
        raise ValueError(f"A template needs at least two words: {template_text!r}")
    return bigrams


def _bigrams(words: Column) -> Column:
    return F.array_distinct(
        F.array_compact(
            F.transform(words, lambda word, i: _make_bigram(word, F.get(words, i + 1)))
        )
    )


def _make_bigram(word: Column, next_word: Column) -> Column:
    return F.concat(word, F.lit(" "), next_word)


def _select_prefilter_words(bigrams: list[str], threshold: float) -> list[str]:
    """Select words from enough bigrams that any match contains one. Prefer long words, which tend to be rare."""
    min_overlap = max(1, math.ceil(len(bigrams) * threshold / (2 - threshold) - 1e-9))
    words = sorted(
        (max(bigram.split(), key=len) for bigram in bigrams), key=len, reverse=True
    )
    return words[: len(bigrams) - min_overlap + 1]


def _best_match(bigrams: Column, catalog: Column, threshold: float) -> Column:
    """Return an array with the best match, if any. The score is negated so an ascending sort puts the best first."""

    def dice(template: Column, overlap: Column) -> Column:
        return 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            dice(template, F.least(F.size(bigrams), F.size(template["bigrams"])))
            >= threshold
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        return F.struct(
            (-dice(template, overlap)).alias("negated"),
            template["license"].alias("license"),
        )

    scores = F.transform(F.filter(catalog, passes_size_filter), score_template)
    return F.slice(
        F.sort_array(F.filter(scores, lambda score: -score["negated"] >= threshold)),
        1,
        1,
    )


def _add_if_new(matches: Column, found: Column) -> Column:
    match = F.struct(
        found["license"].alias("license"), (-found["negated"]).alias("dice")
    )
    is_duplicate = F.array_contains(matches["license"], found["license"])
    return F.when(is_duplicate, matches).otherwise(F.concat(matches, F.array(match)))
