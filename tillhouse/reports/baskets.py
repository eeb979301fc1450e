"""Market basket analysis: order sizes, free gifts and co-purchased products."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, ratio, rounded_ratio
from tillhouse.functions.times import month_start
from tillhouse.operators.baskets import BasketStats
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pagerank import pagerank
from tillhouse.reports.measures import revenue


def _compute_order_sizes(mart: DataFrame) -> DataFrame:
    return mart.groupBy("order_id").agg(F.count("*").alias("line_items"), revenue())


def summarize_basket_sizes(mart: DataFrame) -> DataFrame:
    """Return the average and maximum number of line items per order, including gifts."""
    totals = _compute_order_sizes(mart).agg(
        F.zeroifnull(F.sum("line_items")).alias("total_line_items"),
        F.count("*").alias("distinct_orders"),
        F.max("line_items").alias("max_items_in_single_order"),
    )
    avg_items = rounded_ratio("total_line_items", "distinct_orders").alias(
        "avg_items_per_order"
    )
    return totals.select(
        "total_line_items", "distinct_orders", avg_items, "max_items_in_single_order"
    )


def compute_size_distribution(mart: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value by number of line items per order."""
    by_size = _compute_order_sizes(mart).groupBy("line_items")
    totals = by_size.agg(
        F.count("*").alias("orders"), F.sum("revenue_usd").alias("revenue_usd")
    )
    return totals.withColumn("aov", rounded_ratio("revenue_usd", "orders")).orderBy(
        "line_items"
    )


def compare_paid_vs_free(mart: DataFrame) -> DataFrame:
    """Aggregate paid and free line items in a single pass, returning one row per item type."""
    is_free = F.col("is_free_item")
    totals = mart.agg(
        F.count_if(~is_free).alias("paid"),
        F.count_if(is_free).alias("free"),
        F.sum(F.when(~is_free, F.col("line_total_usd"))).alias("revenue"),
    )
    stack_args = (
        f"'Paid Items', paid, revenue, 'Free Items', free, cast(0 AS {MONEY_TYPE})"
    )
    return totals.selectExpr(
        f"stack(2, {stack_args}) AS (item_type, line_items, revenue)"
    )


def compare_gift_orders(mart: DataFrame) -> DataFrame:
    """Compare orders with gifts, without gifts and with only gifts, by the month of each order's earliest date."""
    per_order = mart.groupBy("order_id").agg(
        month_start(F.min("order_date")).alias("month"),
        F.expr("sum(if(is_free_item, quantity, 0)) AS free_units"),
        F.expr("sum(if(is_free_item, 0, quantity)) AS paid_units"),
        revenue(),
    )
    order_kind = F.when(F.col("paid_units") == 0, "free_only").when(
        F.col("free_units") > 0, "with_gift"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("free_units", "paid_units", "revenue_usd")
    ]
    return (
        per_order.groupBy(
            "month", order_kind.otherwise("paid_only").alias("order_kind")
        )
        .agg(F.count("*").alias("orders"), *sum_exprs)
        .withColumn("aov", ratio("revenue_usd", "orders"))
    )


def build_paid_baskets(order_lines: DataFrame) -> BasketStats:
    """Build basket statistics from the paid products in each order."""
    return BasketStats(
        order_lines.filter("price_original > 0").select("order_id", "product_id")
    )


def compute_pair_affinity(baskets: BasketStats, min_orders: int) -> DataFrame:
    """Compute support, confidence and lift for product pairs that appear in at least ``min_orders`` orders."""
    total_orders = F.lit(baskets.count)
    pair_orders = F.col("pair_orders").cast("double")
    return (
        baskets.frequent_pairs(min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(baskets.item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(baskets.item_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            (pair_orders / total_orders).alias("support"),
            (pair_orders / F.col("orders_a")).alias("confidence_a_to_b"),
            (pair_orders / F.col("orders_b")).alias("confidence_b_to_a"),
            (
                pair_orders
                * total_orders
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


def find_frequent_bundles(
    baskets: BasketStats, min_orders: int, min_support: float, max_size: int
) -> DataFrame:
    """Find itemsets that appear in at least ``min_orders`` orders and have support of at least ``min_support``."""
    min_count = max(min_orders, math.ceil(baskets.count * Fraction(str(min_support))))
    return find_frequent_itemsets(baskets, min_count, max_size).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
        (F.col("baskets") / baskets.count).alias("support"),
    )


def compute_copurchase_rank(
    baskets: BasketStats, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on the co-purchase graph, weighting each edge by the number of orders containing both products."""
    ranks = pagerank(baskets.links, baskets.cliques, iterations, damping)
    degrees = baskets.partner_counts().toDF("product_id", "neighbours")
    return degrees.join(ranks.withColumnRenamed("node", "product_id"), "product_id")
