"""Job entry points, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import classifier
from tillhouse.llm.corpus import doc_id, read_table, text_or_empty
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import Mixture, Weights
from tillhouse.llm.packing import SequenceLimits, encode_conversations, pack
from tillhouse.llm.repeats import find_repeats, remove_spans
from tillhouse.llm.search import quantize, top_k
from tillhouse.llm.shards import write_training_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tokens import count_tokens, encode_token_ids
from tillhouse.storage.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)


def training_shards(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 50256,
    shuffle_key: str = "epoch-0",
) -> DataFrame:
    """Write the corpus as binary shards in training order and return the shard index."""
    docs = read_table(spark, corpus_dir, "documents")
    shard_dir = output_dir or new_scratch_path(spark, "shards")
    return write_training_shards(
        docs,
        shard_dir,
        BroadcastTokenizer(spark, tokenizer),
        end_id=end_id,
        key=shuffle_key,
    )


def source_mixture(
    spark: SparkSession, corpus_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the word count to sample per document for a corpus-sized mixture, capped at three epochs per source."""
    return Mixture(read_table(spark, corpus_dir, "documents"), weights).plan()


def is_held_out() -> Column:
    """Flag the 25% of document ids held out from training to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_quality_model(docs: DataFrame, corpus_dir: str) -> classifier.QualityModel:
    """Train the quality classifier on ``docs`` using the corpus's ``labels`` table, excluding the holdout set."""
    return classifier.train(
        docs, read_table(docs.sparkSession, corpus_dir, "labels").filter(~is_held_out())
    )


def quality_scores(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``threshold``."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = train_quality_model(docs, corpus_dir).score(docs, threshold)
    return scored.select(
        doc_id(), is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(
    spark: SparkSession, corpus_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words, max_distance
    )


def repeated_passages(
    spark: SparkSession, corpus_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Return each document's duplicate substring statistics and the SHA-256 of its deduplicated text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeats(read_table(spark, corpus_dir, "documents"), min_bytes).select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans(), 256).alias("kept_sha256"),
    )


def license_scan(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's best-matching license, if any, and all detected licenses."""
    scanned = scan_licenses(
        read_table(spark, corpus_dir, "documents"), threshold=threshold
    )
    return scanned.select(
        doc_id(),
        "license",
        "dice",
        F.array_join("matches.license", ",").alias("all_licenses"),
    )


def pack_documents(
    docs: DataFrame, tokenizer: str = "word_bpe_49k.json", end_id: int = 2
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each segment's position and token id checksum.

    For plain text, every token contributes to the loss, and a document may be split wherever that saves more than a
    few padding tokens.
    """
    examples = docs.select(
        doc_id(),
        encode_token_ids(
            BroadcastTokenizer(docs.sparkSession, tokenizer), end_id=end_id
        ).alias("ids"),
    )
    segments = pack(
        examples, SequenceLimits(tokens=4096, segments=512, loss_tokens=4096), max_gap=8
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "example_id",
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return the position of each document segment."""
    return pack_documents(read_table(spark, corpus_dir, "documents"))


def packed_conversations(
    spark: SparkSession,
    corpus_dir: str,
    limits: SequenceLimits = SequenceLimits(tokens=4096, segments=8, loss_tokens=3328),
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 50256,
) -> DataFrame:
    """Pack ``conversations`` for instruction tuning and return the segments, with loss on assistant turns only."""
    examples = encode_conversations(
        read_table(spark, corpus_dir, "conversations"),
        BroadcastTokenizer(spark, tokenizer),
        end_id,
    )
    return pack(examples, limits, loss_mask="loss_mask")


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Return the exact top ``k`` matches for each embedding whose id is a multiple of ``query_step``."""
    return top_k(
        quantize(read_table(spark, corpus_dir, "embeddings")),
        F.col("vec_id") % query_step == 0,
        k,
    )


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    max_tokens: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``max_tokens``."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"), BroadcastTokenizer(spark, tokenizer)
    )
    return counts.select(
        doc_id(),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )
