"""Sales reports by customer location, based on IP geolocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, percentage, ratio, rounded_ratio
from tillhouse.operators.frames import union_all
from tillhouse.reports.measures import (
    count_customers,
    count_orders,
    filter_paid,
    revenue,
    get_top_n,
)

_LOCATION_COLUMNS = ("customer_country", "customer_region", "customer_city")


def get_top_countries(mart: DataFrame, count: int) -> DataFrame:
    """Return the top countries by revenue, each with its share of the revenue across all countries."""
    country_sales = (
        filter_paid(mart)
        .groupBy("customer_country")
        .agg(count_orders(), count_customers(), revenue("revenue"))
    )
    # The unpartitioned window is safe because there is only one row per country.
    with_total = country_sales.withColumn(
        "total", F.sum("revenue").over(Window.partitionBy())
    )
    top_countries = get_top_n(with_total, count, "revenue", "customer_country")
    ratios = {
        "aov": rounded_ratio("revenue", "orders"),
        "revenue_share_pct": percentage("revenue", "total"),
    }
    return top_countries.withColumns(ratios).drop("total")


def rollup(mart: DataFrame) -> DataFrame:
    """Roll up sales by city, region, country and total. ``level`` distinguishes subtotals from unknown locations."""
    level = F.lit(["city", "region", "country", "total"])[F.bit_count(F.grouping_id())]
    totals = (
        filter_paid(mart)
        .rollup(*_LOCATION_COLUMNS)
        .agg(level.alias("level"), count_orders(), count_customers(), revenue())
    )
    return totals.select(
        "level", *_LOCATION_COLUMNS, "orders", "customers", "revenue_usd"
    )


def compute_market_penetration(mart: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Compute, per country, the share of known IPs with a purchase and the revenue that went to foreign stores."""
    known_ips = ip_locations.selectExpr(
        "ip_address", "country_name", "true AS is_known", "false AS has_bought"
    )
    sales = filter_paid(mart).selectExpr(
        "ip_address",
        "customer_country AS country_name",
        "false AS is_known",
        "true AS has_bought",
        "line_total_usd AS revenue_usd",
        "if(store_country != customer_country, line_total_usd, NULL) AS foreign_store_revenue_usd",
    )
    revenue_cols = ("revenue_usd", "foreign_store_revenue_usd")
    revenue_aggs = [zero_if_null(F.sum(name)).alias(name) for name in revenue_cols]
    # Aggregate to one row per IP and country first, so each window partition has at most one row per country.
    ip_stats = (
        union_all([known_ips, sales])
        .groupBy("ip_address", "country_name")
        .agg(
            F.max("is_known").alias("is_known"),
            F.max("has_bought").alias("has_bought"),
            *revenue_aggs
        )
        .withColumn(
            "has_bought", F.max("has_bought").over(Window.partitionBy("ip_address"))
        )
    )
    count_aggs = [
        F.count_if("is_known").alias("known_addresses"),
        F.count_if(F.col("is_known") & F.col("has_bought")).alias("buying_addresses"),
    ]
    country_stats = (
        ip_stats.filter("country_name IS NOT NULL")
        .groupBy("country_name")
        .agg(*count_aggs, *revenue_aggs)
    )
    penetration = ratio("buying_addresses", "known_addresses").alias("penetration")
    return country_stats.select(
        "country_name",
        "known_addresses",
        "buying_addresses",
        penetration,
        *revenue_cols
    )
