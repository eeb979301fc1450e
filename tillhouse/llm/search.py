"""Exact top-k search by integer inner product.

Queries and candidates are hash-partitioned into blocks, and each block pair is one tile for :mod:`branch_and_bound`.
Neither side is broadcast or collected, so both can scale; each tile emits at most ``k`` rows per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.branch_and_bound import find_top_k_matches
from tillhouse.storage.scratch import materialize

_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "vec_id", "score"], pa.int64())
)


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Rows are dropped if the id, the vector or any component is null, if a component is not finite, or if the scaled
    norm is at least three billion, since inner products could then overflow 64 bits.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")
    )
    # Nulls propagate through the sum and NaN compares greater than any number, so the norm check rejects both.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & (squared_norm < 9e18))
    return valid_vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x))
    )


def top_k(
    vectors: DataFrame,
    queries: Column | DataFrame,
    k: int,
    *,
    tile_queries: int = 2048,
    tile_candidates: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``vectors`` is the output of :func:`quantize`. ``queries`` is either another such DataFrame or a predicate selecting
    rows of ``vectors``, in which case self-matches are excluded. Ties go to the smaller id, and shorter vectors are
    zero-padded. Duplicate rows count as separate queries and candidates. The result is empty if there are no queries or
    no candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_self_join = isinstance(queries, Column)
    if is_self_join:
        vectors = _materialize_with_row_ids(vectors, queries.alias("is_query"))
        queries = vectors.filter("is_query")
    else:
        vectors = _materialize_with_row_ids(vectors)
        queries = _materialize_with_row_ids(queries)
    queries, num_query_blocks = _assign_blocks(queries, "query_block", tile_queries)
    candidates, num_blocks = _assign_blocks(vectors, "block", tile_candidates)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return _MATCHES_SCHEMA.empty_table()
        candidate_table = candidate_table.sort_by("vec_id")
        self_idx = np.full(len(query_table), -1)
        if is_self_join:
            self_idx = (
                pc.index_in(query_table["row"], candidate_table["row"])
                .fill_null(-1)
                .to_numpy()
            )
        query_idx, candidate_idx, scores = find_top_k_matches(
            _to_matrix(query_table), self_idx, _to_matrix(candidate_table), k
        )
        query_keys = query_table.select(["row", "vec_id"]).take(query_idx)
        return pa.table(
            [
                *query_keys.columns,
                candidate_table["vec_id"].take(candidate_idx),
                scores,
            ],
            _MATCHES_SCHEMA,
        )

    def group_by_tile(df: DataFrame, other_block_col: str, num_other_blocks: int):
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        return df.withColumn(other_block_col, block_ids).groupBy("query_block", "block")

    tiles = group_by_tile(queries, "block", num_blocks).cogroup(
        group_by_tile(candidates, "query_block", num_query_blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    matches = tiles.applyInArrow(
        search_tile, "query long, query_id long, vec_id long, score long"
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _materialize_with_row_ids(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    return materialize(
        vectors.select(
            "vec_id",
            "vector",
            F.monotonically_increasing_id().alias("row"),
            *extra_cols,
        )
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by hashing the materialized row id, which avoids skew even with many duplicate rows."""
    num_blocks = max(1, math.ceil(vectors.count() / block_size))
    columns = ["vec_id", "vector", "row"]
    return (
        vectors.select(*columns, F.pmod(F.hash("row"), F.lit(num_blocks))).toDF(
            *columns, block_col
        ),
        num_blocks,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
