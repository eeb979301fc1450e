"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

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
from tillhouse.llm.bit_planes import find_hamming_pairs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_edges(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_rows(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    min_doc_ids = {}
    for component in reference_components(
        fingerprints, brute_force_edges(fingerprints, 2)
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component and doc_id is not None
        ]
        min_doc_ids.update(dict.fromkeys(component, min(doc_ids, default=None)))
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_clustered_fingerprints(seed: int, num_clusters: int, count: int) -> np.ndarray:
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_bit_sliced_hamming_pairs_match_popcount(radius):
    fingerprints = make_clustered_fingerprints(radius, 4, 203)
    pairs = set(
        zip(
            *find_hamming_pairs(
                fingerprints, np.full(len(fingerprints), len(fingerprints)), radius
            )
        )
    )
    assert pairs == {
        (i, j)
        for i, j in combinations(range(203), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    }


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 2048), (2, 24), (3, 100)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, settings, radius, bucket_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    fingerprints = make_clustered_fingerprints(1, 3, 900).view(np.int64).tolist()
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        radius,
        bucket_size,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, radius)
    )


def test_simhash_groups_job_matches_reference(spark, sample):
    assert_same_rows(
        jobs.simhash_groups(spark, sample), expected_rows(read_corpus_rows(sample))
    )


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark, many_partitions):
    rows = (
        edge_case_rows()
        + [(50 + n, random_text(50, 3000) + " edit" * n, "a") for n in range(6)]
        + [(40, "same", "b")] * 200
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = expected_rows(rows)
    assert_same_rows(near_duplicate_groups(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    fingerprints = {int(hex_digest, 16) for _, hex_digest, _ in expected}
    component_ids = {
        int(hex_digest, 16): component_id for _, hex_digest, component_id in expected
    }
    min_doc_ids = [
        (component_ids[min(component)],)
        for component in reference_components(
            fingerprints, brute_force_edges(fingerprints, 2)
        )
    ]
    assert_same_rows(deduplicated_df.select("doc_id"), min_doc_ids)
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_untouched(deduplicated_df)


def test_deduplication_shuffles_document_text_once(spark, sample, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(drop_near_duplicates(read_table(spark, sample, "documents")))
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
