"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

_SYLLABLES = "ka lo mi nu pe ra si tu ve wo än ör ñe çi".split()
_INTERNAL_COLUMN_NAMES = """
    _key _copy _cut _spans __spans budget bucket component copies cut document draw ids key label loss_mask mask offset
    pool rank row size slice start text_hash
""".split()


def random_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls in every column; empty, blank and very long text; and duplicate text, IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r ", None),
        (4, "One", "b"),
        (5, "Two  WORDS", "b"),
        (6, random_text(6), "a"),
        (6, random_text(6), "a"),
        (6, random_text(60), "b"),
        (7, random_text(7), None),
        (8, random_text(7), "Ü"),
        (None, random_text(9), "a"),
        (None, random_text(10), "b"),
        (None, None, None),
        (-(2**62), "日本語のテキスト。　Émoji 🙂 and\x00nul " * 3, "Ü"),
        (2**62, random_text(11, long_words), "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(documents_table(rows)).repartition(partitions)


def documents_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    return docs.withColumns(
        {name: F.lit("mine") for name in [*_INTERNAL_COLUMN_NAMES, "a.b"]}
    )


def assert_columns_untouched(df: DataFrame) -> None:
    table = df.toArrow()
    assert {
        value
        for name in [*_INTERNAL_COLUMN_NAMES, "a.b"]
        for value in table[name].to_pylist()
    } == {"mine"}


def read_corpus_rows(corpus_dir: str) -> list[tuple]:
    table = pq.read_table(
        Path(corpus_dir, "documents.parquet"), columns=DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
