"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except the last
preserve the input schema. Handling of null or empty text, null or duplicate IDs, duplicate rows and extra columns is
defined by each stage's operator. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.jobs import SOURCE_WEIGHTS, pack_documents, train_quality_model
from tillhouse.llm.mixing import Mixture
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.storage.scratch import materialize_and_cleanup, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents that score below 0.7."""
    return train_quality_model(docs, sf_dir).keep(docs, threshold=0.7)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 2) and keep the document with the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of at least 200 bytes, then drop documents with no text left."""
    return _recompute_char_counts(
        remove_repeats(docs, min_bytes=200).filter(F.col("text") != "")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weighted share of the total word count."""
    return _recompute_char_counts(Mixture(docs, SOURCE_WEIGHTS).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 4096 tokens, returning one row per segment."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output as Parquet in shared storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize_and_cleanup(partial(stage, spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
