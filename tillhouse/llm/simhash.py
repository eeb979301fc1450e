"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated before comparison. By the pigeonhole principle, fingerprints within a small Hamming
distance must match on some blocks of bits, so Spark buckets them by those blocks and tasks run a bit-sliced comparison
within each bucket. Oversized buckets are split on additional blocks in the same way. Connectivity is preserved, and no
task emits more edges than the number of fingerprints it reads.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import (
    group_starts,
    align_batches_to_groups,
    iter_text_blocks,
)
from tillhouse.llm.bit_planes import (
    unpack_bits,
    find_hamming_pairs,
    find_component_roots,
)
from tillhouse.llm.corpus import doc_id, unique_column_name, text_bytes, text_hash
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.storage.scratch import materialize

_HASH_SEED = 42
_BUCKET_KEYS = ["mask", "bucket"]


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprint(text: bytes) -> int:
        bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
        for block in iter_text_blocks(text):
            words += block.lower().split()
            shingles = map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
            )
            bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
            num_shingles += len(hashes)
            words = words[len(hashes) :]
        if not num_shingles:
            return xxh64_intdigest(b" ".join(words), _HASH_SEED) if words else 0
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
        )

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(compute_fingerprint, texts.to_pylist()), np.uint64).view(
                np.int64
            )
        )

    return simhash_udf(text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with its ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts with no words
    share a component. ``component_id`` is the component's smallest ``doc_id``, and is null only if all its ids are null.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return members.join(prepare_for_skew_join(component_ids), "component").select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing the smallest ``doc_id``, nulls last."""
    min_key = F.min(
        F.struct(F.isnull("doc_id"), F.struct("doc_id", "text_hash").alias("key"))
    )["key"]
    key_col = unique_column_name(docs, "_key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key.alias(key_col))
        .select(key_col)
    )

    # Rows with the same id and text are partially deduplicated before the shuffle, whose partitioning the join reuses.
    # A semi join or an implicit cast on the join key would shuffle the texts a second time.
    dedup_key = F.struct(doc_id(), text_hash()).cast(
        canonical_keys.schema[key_col].dataType
    )
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    rank_col = unique_column_name(docs, "_copy")
    return (
        docs.withColumns({key_col: dedup_key, rank_col: tiebreaker})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        doc_id(),
        text_hash().alias("text_hash"),
        simhash(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    joined_df = fingerprints.join(components, "fingerprint", "left")
    return joined_df.withColumn("component", F.coalesce("component", "fingerprint"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 2048
) -> DataFrame:
    """Return fingerprint edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    At most ``bucket_size`` fingerprints are compared with each other; larger buckets are split until they fit.
    """
    if not 0 <= max_distance <= 62 or bucket_size < 1 << max_distance:
        raise ValueError(
            "max_distance must lie between 0 and 62, and bucket_size must be at least 2 to that power"
        )

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded_df.selectExpr("*", "fingerprint & mask AS bucket")

    def find_bucket_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *_BUCKET_KEYS):
            values = batch["fingerprint"].to_numpy()
            bucket_bounds = np.append(
                group_starts(*(batch[key].to_numpy() for key in _BUCKET_KEYS)),
                len(values),
            )
            stops = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
            roots = values[
                find_component_roots(
                    len(values),
                    *find_hamming_pairs(values.view(np.uint64), stops, max_distance)
                )
            ]
            yield pa.record_batch({"a": roots, "b": values}).filter(roots != values)

    initial_masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _expand_masks(0, max_distance, agreeing=2)
        )
    )
    bucketed_df = assign_buckets(
        fingerprints.select("fingerprint").distinct(), initial_masks
    )
    finalized_dfs = []
    while True:
        oversized_buckets = materialize(
            bucketed_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > bucket_size)
            .select(*_BUCKET_KEYS)
        )
        masks = (
            []
            if oversized_buckets.isEmpty()
            else [
                row.mask
                for row in oversized_buckets.select("mask").distinct().collect()
            ]
        )
        if not masks:
            break
        finalized_dfs.append(
            bucketed_df.join(oversized_buckets, _BUCKET_KEYS, "left_anti")
        )
        expanded_masks = [
            (mask, _expand_masks(mask, max_distance, agreeing=1)) for mask in masks
        ]
        expanded_masks = create_literal_df(
            fingerprints.sparkSession, expanded_masks, "mask long, wider array<long>"
        )
        rows_to_split = bucketed_df.join(
            oversized_buckets, _BUCKET_KEYS, "left_semi"
        ).join(F.broadcast(expanded_masks), "mask")
        bucketed_df = materialize(
            assign_buckets(rows_to_split, F.col("wider")).distinct()
        )

    buckets = (
        union_all([*finalized_dfs, bucketed_df])
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "fingerprint")
    )
    return buckets.mapInArrow(find_bucket_edges, "a long, b long")


def _expand_masks(mask: int, max_distance: int, agreeing: int) -> list[int]:
    """Return wider signed masks such that near-duplicate fingerprints matching on ``mask`` also match on at least one.

    The unmasked bits are split round-robin into ``max_distance + agreeing`` blocks, so at least ``agreeing`` must match.
    """
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = max_distance + agreeing
    blocks = [sum(unmasked_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        ((mask | sum(subset)) + (1 << 63)) % (1 << 64) - (1 << 63)
        for subset in combinations(blocks, agreeing)
    ]
