"""Distributed sorting of sampled suffixes using prefix doubling with discarding.

Based on Manber and Myers (SODA 1990), and Dementiev, Kärkkäinen, Mehnert and Sanders (JEA 2008). The ``2h`` bytes at
position ``i`` are ranked by sorting on the ranks of the ``h`` bytes at ``i`` and at ``i + h``. Only the first iteration
reads text; later iterations sort integer pairs. A position with a unique prefix cannot start a repeat, so it is
discarded along with every suffix that spans it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize, release


def find_tied_suffixes(suffixes: DataFrame, seed_length: int, depth: int) -> DataFrame:
    """Return the suffixes that share their first ``depth`` bytes with another suffix.

    ``depth`` must be ``seed_length`` times a power of two. ``suffixes`` has a unique id ``suffix``, the leading bytes
    ``prefix``, and an occurrence count ``copies``; multiple copies count as a tie. The result has ``suffix``, a ``rank``
    that preserves the ordering and equality of those bytes, and the number of ``members`` with that rank.
    """
    offsets = F.explode(
        F.sequence(F.lit(0), F.lit(depth - seed_length), F.lit(seed_length))
    ).alias("offset")
    positions = suffixes.select("suffix", "copies", "prefix", offsets)
    positions = positions.withColumn(
        "prefix", F.substring("prefix", F.col("offset") + 1, seed_length)
    )
    sort_keys = ["prefix"]
    prefix_length = seed_length
    materialized = []
    while True:
        ranks = _rank_ties(positions, sort_keys)
        ranked = positions.join(ranks, sort_keys)
        if prefix_length >= depth or ranks.isEmpty():
            return ranked.select("suffix", "rank", "members")
        positions = materialize(_pair_ranks(ranked, prefix_length))
        release(ranks, *materialized)
        sort_keys = ["head", "tail"]
        prefix_length = 2 * prefix_length
        materialized = [positions]


def _rank_ties(positions: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Sort and rank the keys that occur more than once. Hot keys are partially aggregated before the shuffle."""
    key_counts = positions.groupBy(*sort_keys).agg(
        F.sum("copies").alias("weight"), F.count("*").alias("members")
    )
    sorted_ties = key_counts.filter("weight > 1").orderBy(*sort_keys)
    return materialize(
        sorted_ties.select(
            *sort_keys, "members", F.monotonically_increasing_id().alias("rank")
        )
    )


def _pair_ranks(ranked: DataFrame, prefix_length: int) -> DataFrame:
    """Pair every second position's rank with the rank ``prefix_length`` bytes later; drop the pair if either is missing."""
    offset_in_pair = F.col("offset") % (2 * prefix_length)
    return (
        ranked.groupBy(
            "suffix", "copies", (F.col("offset") - offset_in_pair).alias("offset")
        )
        .agg(
            F.max(F.when(offset_in_pair == 0, F.col("rank"))).alias("head"),
            F.max(F.when(offset_in_pair == prefix_length, F.col("rank"))).alias("tail"),
        )
        .dropna()
    )
