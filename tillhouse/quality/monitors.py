"""Routine monitors for mart metrics that should not drift."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT
from tillhouse.functions.money import zero_if_null, percentage
from tillhouse.operators.frames import create_literal_df, union_all


def summarize_unknown_products(mart: DataFrame) -> DataFrame:
    """Return the count and share of orders with products missing from the catalog, and those products' revenue."""
    per_order = mart.groupBy("order_id").agg(
        F.max("is_unknown_product").alias("is_affected"),
        F.expr("sum(line_total_usd) FILTER (WHERE is_unknown_product) AS revenue"),
    )
    totals = per_order.agg(
        F.count_if("is_affected").alias("orders_with_unknown_products"),
        F.sum("revenue").alias("revenue_from_unknown_products"),
        F.count("*").alias("orders"),
    )
    return totals.withColumn(
        "pct_of_total_orders", percentage("orders_with_unknown_products", "orders")
    ).drop("orders")


def summarize_unknown_products_by_week(
    fact: DataFrame, unknown_lines: DataFrame, expected_pct: float, alert_pct: float
) -> DataFrame:
    """Count orders with unknown products, and unknown products first sold, per week. Weeks start on Monday."""
    is_unknown = F.col("product_key") == UNKNOWN_PRODUCT
    per_order = fact.groupBy(
        F.trunc("order_date", "week").alias("week_start"), "order_id"
    ).agg(
        F.max(is_unknown).alias("is_affected"),
        F.sum(F.when(is_unknown, F.col("line_total_usd"))).alias("revenue"),
    )
    first_seen = unknown_lines.groupBy("product_id").agg(
        F.trunc(F.min("order_date"), "week").alias("week_start")
    )
    by_week = union_all([per_order, first_seen.dropna()]).groupBy("week_start")
    unknown_pct = F.col("unknown_pct")
    return (
        by_week.agg(
            F.count("order_id").alias("orders"),
            F.count_if("is_affected").alias("unknown_orders"),
            zero_if_null(F.sum("revenue")).alias("unknown_revenue_usd"),
            F.count("product_id").alias("new_unknown_products"),
        )
        .withColumn("unknown_pct", percentage("unknown_orders", "orders"))
        .withColumn(
            "drift_points",
            (unknown_pct - Decimal(str(expected_pct))).cast("decimal(38,2)"),
        )
        .withColumn("alert", unknown_pct > Decimal(str(alert_pct)))
    )


def measure_freshness(mart: DataFrame) -> DataFrame:
    """Return the latest sale timestamp, overall and per store, and each store's lag behind the overall latest."""
    latest_per_store = mart.groupBy("store_id").agg(
        F.max("event_ts").alias("last_transaction")
    )
    # The unpartitioned window processes only one row per store. The overall row is present even with no sales.
    overall_row = create_literal_df(mart.sparkSession, [("all",)], "scope string")
    scopes = union_all(
        [latest_per_store.withColumn("scope", F.lit("store")), overall_row]
    )
    global_max_ts = F.max("last_transaction").over(Window.partitionBy())
    last_ts = F.when(F.col("scope") == "all", global_max_ts).otherwise(
        F.col("last_transaction")
    )
    lag_seconds = F.unix_seconds(global_max_ts) - F.unix_seconds(last_ts)
    return scopes.select(
        "scope",
        "store_id",
        last_ts.alias("last_transaction"),
        lag_seconds.alias("seconds_behind"),
    )


def find_price_outliers(mart: DataFrame, rates: DataFrame, factor: float) -> DataFrame:
    """Return paid lines priced more than ``factor`` times above or below the catalog range, compared in USD."""
    catalog_rates = rates.selectExpr(
        "currency_code AS product_currency", "exchange_rate_to_usd AS catalog_rate"
    )
    rate = F.coalesce(F.col("catalog_rate").cast("double"), F.lit(1.0))
    price = F.col("price_usd")
    min_usd = F.col("product_min_price") * rate
    max_usd = F.col("product_max_price") * rate
    return (
        mart.filter(
            "price_usd > 0 AND product_min_price > 0 AND product_max_price >= product_min_price"
        )
        .join(catalog_rates, "product_currency", "left")
        .select(
            "sales_order_item_key",
            "order_id",
            "product_id",
            "currency_code",
            "price_original",
            "price_usd",
            min_usd.alias("catalog_min_usd"),
            max_usd.alias("catalog_max_usd"),
            F.when(price > max_usd * factor, "high")
            .when(price < min_usd / factor, "low")
            .alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
