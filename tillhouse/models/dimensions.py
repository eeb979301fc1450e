"""The six dimensions of the star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT, hash_key
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import date_key
from tillhouse.models.options import ModelOptions
from tillhouse.models.staging import LOCATION_COLUMNS
from tillhouse.operators.frames import union_all
from tillhouse.operators.picks import last_per_key

CONTACT_COLUMNS = ("email", "device_id", "user_agent")
LAST_EVENT_COLUMNS = ("last_event_ts", "last_mongo_id")
CRAWL_COLUMNS = ("crawled_at", "crawl_id")
METADATA_COLUMNS = (*LAST_EVENT_COLUMNS, *CRAWL_COLUMNS)
"""Columns used only by incremental loads."""


def build_dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day from ``start`` (inclusive) to ``end`` (exclusive). ``day_of_week`` is 1 for Sunday."""
    days = spark.range((end - start).days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
    return days.select(
        date_key(F.col("date_day")).alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.dayofweek("date_day").alias("day_of_week"),
        (F.weekday("date_day") >= 5).alias("is_weekend"),
    )


def build_dim_product(
    staged_products: DataFrame, options: ModelOptions = ModelOptions()
) -> DataFrame:
    """Return the staged products with a surrogate key derived only from ``product_id``."""
    product_key = hash_key("product_id")
    if options.link_unknown_product:
        product_key = F.when(
            F.col("product_id") == UNKNOWN_PRODUCT, UNKNOWN_PRODUCT
        ).otherwise(product_key)
    renames = {"min_price_original": "min_price", "max_price_original": "max_price"}
    return staged_products.select(
        product_key.alias("product_key"), "*"
    ).withColumnsRenamed(renames)


def get_latest_products(*versions: DataFrame) -> DataFrame:
    """Return the most recently crawled dimension row per product. Crawled rows take precedence over catalog rows."""
    return last_per_key(union_all(versions), ["product_id"], CRAWL_COLUMNS)


def build_dim_customer(order_lines: DataFrame) -> DataFrame:
    """Return one row per customer, with the contact details from their latest order line."""
    # Count orders separately: a distinct count in the main aggregation would reshuffle contact details once per order.
    order_counts = order_lines.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return summarize_customers(
        union_all([order_lines, order_counts]), F.zeroifnull(F.sum("orders"))
    )


def summarize_customers(customer_records: DataFrame, total_orders: Column) -> DataFrame:
    """Aggregate records that have an order line's customer columns into one row per customer.

    ``total_orders`` is the aggregate expression for the order count. The result also identifies the source event of
    the contact details, so incremental loads can determine whether incoming details are newer.
    """
    latest = F.struct(
        F.col("event_ts").alias("last_event_ts"),
        F.col("mongo_id").alias("last_mongo_id"),
        *CONTACT_COLUMNS
    )
    return (
        customer_records.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max(latest).alias("latest"),
            F.min("order_date").alias("first_order_date"),
            total_orders.alias("total_orders"),
        )
        .select("*", "latest.*")
        .select(
            "user_id",
            *CONTACT_COLUMNS,
            "first_order_date",
            "total_orders",
            *LAST_EVENT_COLUMNS
        )
    )


def store_name() -> Column:
    return F.concat(F.lit("Store "), "store_id")


def build_dim_store(order_lines: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Return the stores with at least one sale, enriched from the store directory."""
    stores_with_sales = (
        order_lines.select("store_id").filter("store_id IS NOT NULL").distinct()
    )
    return stores_with_sales.withColumn("store_name", store_name()).join(
        store_directory, "store_id", "left"
    )


def build_dim_location(ip_locations: DataFrame) -> DataFrame:
    """Return the distinct locations. On a hash collision, both rows are kept and share a key."""
    return (
        ip_locations.select(*LOCATION_COLUMNS)
        .distinct()
        .select(hash_key(*LOCATION_COLUMNS).alias("location_key"), *LOCATION_COLUMNS)
    )


def currency_rates(rates: DataFrame) -> DataFrame:
    """Return the current exchange rate per currency. ``effective_date`` is informational; the rate applies to all dates."""
    rate = F.col("exchange_rate_to_usd").cast(MONEY_TYPE)
    return rates.select("currency_code", "currency_name", rate, "effective_date")
