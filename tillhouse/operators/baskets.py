"""Exact item co-occurrence counts for baskets of any size.

No single task collects a large basket or generates all of its pairs. Baskets are split into blocks, and the block
pairs are distributed across the cluster. Item pairs are aggregated immediately, and most pairs that cannot reach the
minimum support are pruned before they are generated.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.storage.scratch import materialize

BLOCK_SIZE = 320

# Each basket excluded from an item's pair generation costs one lookup per candidate pair.
_MAX_LARGE_BASKETS = 8


class BasketStats:
    """Statistics over a two-column DataFrame of baskets and their items. Duplicate rows are ignored.

    ``block_size`` controls how the work is partitioned and does not affect the results.
    """

    def __init__(self, basket_items: DataFrame, block_size: int = BLOCK_SIZE):
        self.contents = materialize(basket_items.toDF("basket", "item").distinct())
        self._sizes = materialize(
            self.contents.groupBy("basket").agg(F.count("*").alias("size"))
        )
        self._block_size = block_size
        self.count = self._sizes.count()

    @cached_property
    def item_counts(self) -> DataFrame:
        """The number of ``baskets`` that contain each ``item``."""
        return materialize(
            self.contents.groupBy("item").agg(F.count("*").alias("baskets"))
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the item pairs ``a < b`` that co-occur in at least ``min_baskets`` ``baskets``.

        Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). After dropping infrequent items, each item's
        ``k < min_baskets`` largest baskets are excluded from pair generation. A pair loses at most ``k`` of its shared
        baskets this way, so every frequent pair still co-occurs in the rest. The excluded baskets are then checked
        only for these candidate pairs.
        """
        num_excluded = max(0, min(min_baskets - 1, _MAX_LARGE_BASKETS))
        excluded, remaining = self.set_aside(min_baskets, num_excluded)
        candidates = materialize(
            count_pairs(remaining, self._block_size).filter(
                F.col("baskets") >= min_baskets - num_excluded
            )
        )
        candidate_baskets = candidates.selectExpr(
            "a", "b", "stack(2, a, b, b, a) AS (item, other)"
        ).join(excluded, "item")
        matched_baskets = candidate_baskets.join(
            self.contents.toDF("basket", "other"), ["basket", "other"], "left_semi"
        )
        extra_counts = (
            matched_baskets.select("a", "b", "basket")
            .distinct()
            .selectExpr("a", "b", "1L AS baskets")
        )
        pairs = (
            candidates.union(extra_counts)
            .groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
        )
        return pairs.filter(F.col("baskets") >= min_baskets)

    def set_aside(self, min_baskets: int, count: int) -> tuple[DataFrame, DataFrame]:
        """Split the rows of items in at least ``min_baskets`` baskets into their ``count`` largest baskets and the rest."""
        frequent_items = self.contents.join(
            self.item_counts.filter(F.col("baskets") >= min_baskets),
            "item",
            "left_semi",
        )
        # Spark also applies the window group limit before the shuffle, so an item in every basket causes no skew.
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        ranked = frequent_items.join(self._sizes, "basket").withColumn(
            "place", size_rank
        )
        excluded = materialize(
            ranked.filter(F.col("place") <= count).select("basket", "item")
        )
        return excluded, frequent_items.join(
            excluded, ["basket", "item"], "left_anti"
        ).select("basket", "item")

    @cached_property
    def cliques(self) -> DataFrame | None:
        """The ``basket``, ``item`` and ``size`` of baskets larger than one block, or ``None`` if there are none."""
        large_baskets = self._sizes.filter(F.col("size") > self._block_size)
        return (
            None
            if large_baskets.isEmpty()
            else materialize(self.contents.join(large_baskets, "basket"))
        )

    @cached_property
    def links(self) -> DataFrame:
        """Pair counts of baskets that fit in one block. With :attr:`cliques`, they form the full co-occurrence graph."""
        small_baskets = self.contents.join(
            self._sizes.filter(F.col("size") > self._block_size), "basket", "left_anti"
        )
        return materialize(count_pairs(small_baskets, self._block_size))

    def partner_counts(self) -> DataFrame:
        """Return each ``item`` with ``partners``, the number of distinct items it co-occurs with."""
        directed_edges = self.links.selectExpr("stack(2, a, b, b, a) AS (item, other)")
        partial_counts = directed_edges.selectExpr("item", "1L AS partners")
        if self.cliques is not None:
            partial_counts = _count_partners_with_cliques(
                directed_edges, self.cliques, self._block_size
            )
        return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the ``baskets`` that contain each item pair ``a < b``, given distinct ``(basket, item)`` rows."""
    return (
        generate_pairs(basket_items, block_size)
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def generate_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate the item pairs within and across each basket's blocks, with partial counts for :func:`count_pairs`."""
    blocks = _split_into_blocks(basket_items, block_size)
    # Group identical blocks so that the pairs of a frequently ordered bundle are generated only once.
    distinct_blocks = (
        blocks.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
    )
    within_block_pairs = distinct_blocks.selectExpr(
        "posexplode(items) AS (position, a)", "items", "baskets"
    ).selectExpr(
        "a", "explode(slice(items, position + 2, size(items))) AS b", "baskets"
    )
    left_blocks = blocks.filter("block < blocks - 1").selectExpr(
        "*", "explode(sequence(block + 1, blocks - 1)) AS partner"
    )
    cross_block_pairs = _generate_cross_block_pairs(
        left_blocks, blocks.filter("block > 0")
    )
    return within_block_pairs.union(
        cross_block_pairs.selectExpr(
            "least(item, other)", "greatest(item, other)", "1L"
        )
    )


def _split_into_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Return the sorted ``items`` per ``basket`` and hash-assigned ``block``, with the basket's number of ``blocks``."""
    block_counts = (
        basket_items.groupBy("basket")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = basket_items.join(
        prepare_for_skew_join(block_counts), "basket", "left"
    ).fillna({"blocks": 1})
    grouped = with_block_counts.groupBy(
        "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
    )
    return materialize(grouped.agg(F.sort_array(F.collect_list("item")).alias("items")))


def _generate_cross_block_pairs(
    left_blocks: DataFrame, right_blocks: DataFrame
) -> DataFrame:
    """Pair each ``item`` in a left block with each ``other`` item in its ``partner`` block of the same basket."""
    block_pairs = left_blocks.join(
        right_blocks.selectExpr("basket", "block AS partner", "items AS others"),
        ["basket", "partner"],
    )
    # A block pair is small but explodes into many rows, so the partition count must not depend on its size in bytes.
    num_partitions = int(
        right_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = block_pairs.repartition(
        num_partitions, "basket", "block", "partner"
    )
    return repartitioned.selectExpr("explode(items) AS item", "others").selectExpr(
        "item", "explode(others) AS other"
    )


def _count_partners_with_cliques(
    directed_edges: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Return partial ``partners`` counts per item: neighbours in its largest basket, and those found only outside it.

    Items in exactly the same large baskets form an equivalence class and are processed together. A class's largest
    basket, its anchor, is used only for membership checks, so the largest basket overall costs no more than a scan.
    """
    # Identify each class by a 128-bit fingerprint of its baskets, to avoid collecting an item's baskets into a list.
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    ).alias("class")
    anchor = F.max_by("basket", F.struct("size", "basket")).alias("anchor")
    item_classes = materialize(
        cliques.groupBy("item").agg(
            fingerprint, anchor, F.max("size").alias("anchor_size")
        )
    )
    basket_classes = materialize(
        cliques.join(item_classes, "item")
        .select("basket", "class", "anchor")
        .distinct()
    )

    def exclude_anchor_members(df: DataFrame) -> DataFrame:
        anchor_members = basket_classes.selectExpr(
            "basket AS anchor", "class AS other_class"
        )
        return df.join(anchor_members, ["anchor", "other_class"], "left_anti")

    class_blocks = _split_into_blocks(
        basket_classes.selectExpr("basket", "class AS item"), block_size
    )
    non_anchor_blocks = _split_into_blocks(
        basket_classes.filter("basket != anchor").selectExpr(
            "basket", "struct(class, anchor) AS item"
        ),
        block_size,
    )
    left_blocks = non_anchor_blocks.join(
        class_blocks.selectExpr("basket", "block AS partner"), "basket"
    )
    class_pairs = (
        _generate_cross_block_pairs(left_blocks, class_blocks)
        .selectExpr("item.*", "other AS other_class")
        .distinct()
    )

    class_sizes = prepare_for_skew_join(
        item_classes.groupBy(F.col("class").alias("other_class")).count()
    )
    non_anchor_counts = (
        exclude_anchor_members(class_pairs)
        .join(class_sizes, "other_class")
        .groupBy("class")
        .agg(F.sum("count").alias("gain"))
    )
    clique_partner_counts = item_classes.join(
        prepare_for_skew_join(non_anchor_counts), "class", "left"
    ).selectExpr("item", "anchor_size - 1 + zeroifnull(gain) AS partners")
    other_classes = item_classes.selectExpr("item AS other", "class AS other_class")
    non_anchor_edges = exclude_anchor_members(
        directed_edges.join(item_classes, "item", "left").join(
            other_classes, "other", "left"
        )
    )
    non_clique_edges = non_anchor_edges.join(
        class_pairs, ["class", "anchor", "other_class"], "left_anti"
    )
    return union_all(
        [clique_partner_counts, non_clique_edges.selectExpr("item", "1L AS partners")]
    )
