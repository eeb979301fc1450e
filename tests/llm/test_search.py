"""Tests that branch-and-bound top-k search matches brute-force search."""

import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.llm.making import with_conflicting_columns
from tillhouse.definitions import build_query
from tillhouse.llm import branch_and_bound, jobs
from tillhouse.llm.search import quantize, top_k

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_quantized_vectors(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    return quantize(with_conflicting_columns(spark.createDataFrame(table)))


def search(spark, rows: list[tuple], k: int, **tile_options):
    return top_k(
        make_quantized_vectors(spark, rows), F.expr("vec_id % 5 = 0"), k, **tile_options
    )


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vector is not query
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return expected


def test_separate_query_table_does_not_exclude_matching_ids(spark):
    matches_df = top_k(
        make_quantized_vectors(spark, [(1, [1.0]), (2, [2.0])]),
        make_quantized_vectors(spark, [(1, [1.0])]),
        5,
    )
    assert_same_rows(matches_df, [(1, 1, 2, 8192), (1, 2, 1, 4096)])


@pytest.mark.parametrize("spread", [0.02, 1, 3e6])
def test_tiled_search_handles_ties_and_scores_beyond_double_precision(spark, spread):
    rng = random.Random(5)
    rows = [
        (vec_id, [rng.gauss(0, spread) for _ in range(19)])
        for vec_id in range(-100, 600)
    ]
    assert_same_rows(
        search(spark, rows, 7, tile_queries=70, tile_candidates=400),
        brute_force_top_k(rows, 7),
    )


def test_search_handles_edge_cases_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1, -0.01]),
        (0, [1, -0.01]),
        (1, []),
        (2, [1, 2, 3]),
        (5, [0, 0]),
        (5, [2, 1]),
        (6, [-1]),
        (7, [-1]),
    ]
    invalid_rows = [
        (10, None),
        (15, [1, None]),
        (20, [math.nan]),
        (21, [-math.inf]),
        (22, [1e30]),
        (None, [1, 1]),
    ]
    assert_same_rows(
        search(spark, valid_rows + invalid_rows, 20), brute_force_top_k(valid_rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0]), (2, [1.0])], [(5, [1.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3).collect() == []


def test_bounds_prune_most_candidate_pairs(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 8, (10_000, 64)).astype(np.int64)
    original_survivors = branch_and_bound.survivors
    pair_counts = []

    def survivors_spy(*args):
        pairs = original_survivors(*args)
        pair_counts.append(pairs.shape[1])
        return pairs

    monkeypatch.setattr(branch_and_bound, "survivors", survivors_spy)
    _, _, scores = branch_and_bound.find_top_k_matches(
        vectors[:10], np.full(10, -1), vectors, 5
    )
    assert (
        scores.tolist() == (-np.sort(-vectors[:10] @ vectors.T)[:, :5]).ravel().tolist()
    )
    assert sum(pair_counts) < 0.02 * 10 * 10_000


def test_nearest_embeddings_job_matches_reference_sql(spark, large):
    assert_same_rows(
        jobs.nearest_embeddings(spark, large),
        run_sql(large, build_query("best_inner_products")),
    )
