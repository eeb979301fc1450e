"""Frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, VLDB 1994).

Spark's FP-growth collects entire baskets and has no maximum itemset size, so a few copies of one large basket
would make it enumerate all subsets of that basket. Here candidates are counted by joining on individual items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import BasketStats
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.storage.scratch import materialize_and_cleanup, materialize, release


def find_frequent_itemsets(
    basket_stats: BasketStats, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the sorted itemsets of 2 to ``max_size`` ``items`` that occur in at least ``min_baskets`` ``baskets``."""
    item_counts = basket_stats.item_counts
    pairs = materialize_and_cleanup(
        lambda: orient_pairs_by_degree(
            materialize(basket_stats.frequent_pairs(min_baskets)), item_counts
        )
    )
    levels, materialized = [pairs], []
    supporting_baskets = _find_supporting_baskets(
        pairs,
        basket_stats.contents.select("basket", F.array("item").alias("items")),
        basket_stats,
    )
    for _ in range(3, max_size + 1):
        supporting_baskets = materialize(
            _find_supporting_baskets(
                _generate_candidates(levels[-1], pairs),
                supporting_baskets,
                basket_stats,
            )
        )
        release(*materialized)
        materialized = [supporting_baskets]
        support_counts = supporting_baskets.groupBy("items").agg(
            F.count("*").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_baskets))
        )
    release(*materialized)
    return union_all(levels).withColumn("items", F.sort_array("items"))


def orient_pairs_by_degree(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Return each pair as an ``items`` array, ordered by ascending degree (number of pairs), then basket count.

    Itemsets are extended only in this order, so an item in every basket, such as a free gift, is added last. An item
    with out-degree ``k`` has ``k`` neighbours of degree at least ``k``. Given ``n`` pairs, an itemset therefore has
    at most ``sqrt(2 n)`` extensions (Chiba and Nishizeki, SIAM Journal on Computing, 1985).
    """
    degrees = pairs.selectExpr("explode(array(a, b)) AS item").groupBy("item").count()
    sort_keys = prepare_for_skew_join(
        degrees.join(item_counts, "item").select("item", F.struct("count", "baskets"))
    )
    return (
        pairs.join(sort_keys.toDF("a", "place_a"), "a")
        .join(sort_keys.toDF("b", "place_b"), "b")
        .selectExpr(
            "if(place_a <= place_b, array(a, b), array(b, a)) AS items", "baskets"
        )
    )


def join_overlapping_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    """Self-join itemsets where one's suffix is the other's prefix, returning ``head``, ``middle`` and ``tail``."""
    heads = frequent_itemsets.selectExpr(
        "items[0] AS head", "slice(items, 2, size(items)) AS middle"
    )
    tails = frequent_itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS middle", "element_at(items, -1) AS tail"
    )
    return heads.join(tails, "middle")


def _generate_candidates(frequent_itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate itemsets one item larger whose prefix, suffix and (first, last) pair are all frequent."""
    endpoint_pairs = pairs.selectExpr("items[0] AS head", "items[1] AS tail")
    candidates = join_overlapping_itemsets(frequent_itemsets).join(
        endpoint_pairs, ["head", "tail"], "left_semi"
    )
    return candidates.selectExpr("concat(array(head), middle, array(tail)) AS items")


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, basket_stats: BasketStats
) -> DataFrame:
    """Find the baskets that contain each itemset by checking those that contain its prefix for its last item."""
    split_itemsets = itemsets.selectExpr(
        "items",
        "slice(items, 1, size(items) - 1) AS prefix",
        "element_at(items, -1) AS item",
    )
    candidate_baskets = prefix_baskets.withColumnRenamed("items", "prefix").join(
        split_itemsets, "prefix"
    )
    return candidate_baskets.join(
        basket_stats.contents, ["basket", "item"], "left_semi"
    ).select("basket", "items")
