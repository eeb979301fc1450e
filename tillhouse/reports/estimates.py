"""Approximate reports built on sketches: mergeable summaries of bounded size, regardless of row count or order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.reports.measures import filter_paid, revenue
from tillhouse.storage.scratch import materialize

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many IPs per possible heavy hitter keeps the error of an estimated share below 10% of the threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 60
_SKETCH_GROUPS = 512


def build_daily_reach_sketches(mart: DataFrame) -> DataFrame:
    """Aggregate revenue and HyperLogLog sketches of paying customers and orders by day and country."""

    def hll_sketch(col_name: str) -> Column:
        # Add a prefix because the sketch ignores empty strings, which are valid IDs here.
        return F.hll_sketch_agg(F.concat(F.lit("#"), col_name), _HLL_LG_CONFIG_K)

    grouped = (
        filter_paid(mart)
        .filter("order_date IS NOT NULL")
        .groupBy("order_date", "customer_country")
    )
    return grouped.agg(
        hll_sketch("user_id").alias("customers"),
        hll_sketch("order_id").alias("orders"),
        revenue(),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly, yearly and all-time customers, orders and revenue per country."""
    periods = F.expr(
        "explode(array(left(string(order_date), 7), left(string(order_date), 4), 'all'))"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("customers", "orders")
    ]
    grouped = sketches.withColumn("period", periods).groupBy(
        "customer_country", "period"
    )
    return grouped.agg(*estimates, F.sum("revenue_usd").alias("revenue_usd"))


def estimate_order_value_percentiles(fact: DataFrame) -> DataFrame:
    """Return each store's exact order count and min/max order value, plus approximate p50, p90 and p99."""
    order_values = (
        filter_paid(fact)
        .groupBy("store_id", "order_id")
        .agg(F.sum("line_total_usd").cast("double").alias("value"))
    )
    store_stats = order_values.groupBy("store_id").agg(
        F.count("*").alias("orders"),
        F.min("value").alias("min_value"),
        F.percentile_approx(
            "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("value").alias("max_value"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return store_stats.select(
        "store_id", "orders", "min_value", *quantiles, "max_value"
    )


def find_heavy_hitter_ips(events: DataFrame, min_share: float) -> DataFrame:
    """Find IPs with at least ``min_share`` of all events. IPs up to 20% below that threshold may also be returned.

    Frequent-items sketches are built in one pass, so only the sketches are shuffled, not the raw IPs. They are merged
    in groups and each group's top-k counts are then summed, so no single task has to merge the sketches of all files.
    """
    max_items_tracked = math.ceil(_TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    top_k_by_group = materialize(
        events.filter("ip IS NOT NULL")
        .groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(
            F.expr(
                f"approx_top_k(ip, {max_items_tracked}, {max_items_tracked}) AS leaders"
            ),
            F.count("*").alias("events"),
        )
    )
    return (
        top_k_by_group.selectExpr("inline(leaders) AS (ip, events)")
        .groupBy("ip")
        .agg(F.sum("events").alias("events"))
        .withColumn("total_events", top_k_by_group.agg(F.sum("events")).scalar())
        .withColumn("share", ratio("events", "total_events"))
        .filter(F.col("share") >= 0.9 * min_share)
    )
