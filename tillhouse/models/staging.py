"""Staging models: raw events, catalog and IP locations, cleaned and typed but not yet joined to each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT, hash_key, whole_number
from tillhouse.functions.prices import (
    PriceParsingOptions,
    displayed_currency,
    parse_price,
)
from tillhouse.functions.text import web_url
from tillhouse.functions.times import event_time, utc_date
from tillhouse.models.options import ModelOptions
from tillhouse.operators.picks import first_per_key, nulls_last

CHECKOUT_EVENT = "checkout_success"
LOCATION_COLUMNS = ("country_name", "region_name", "city_name")
URL_COLUMNS = ("current_url", "referrer_url")

# Defaults for values missing from the sources.
DEFAULT_CURRENCY = "USD"
DEFAULT_PRODUCT_NAME = "Unknown Product"
DEFAULT_SKU = "UNKNOWN"
UNKNOWN_MEMBER_NAME = "Unknown / Discontinued Product"


def is_order() -> Column:
    """Return a predicate that matches completed checkout events with an order ID."""
    return F.expr(f"collection = '{CHECKOUT_EVENT}' AND order_id IS NOT NULL")


def with_user_and_event_time(events: DataFrame) -> DataFrame:
    """Add ``user_id``, ``event_ts`` and ``order_date``. Guests have no account, so their device ID is used."""
    return events.withColumns(
        {
            "user_id": F.coalesce("user_id_db", "device_id"),
            "event_ts": event_time(F.col("time_stamp")),
        }
    ).withColumn("order_date", utc_date("event_ts"))


def explode_cart_items(events: DataFrame) -> DataFrame:
    """Explode orders into one row per cart ``item``, with its ``index`` in the cart and the event's columns."""
    orders = with_user_and_event_time(events.filter(is_order()))
    return orders.selectExpr("*", "posexplode(cart_products) AS (index, item)").drop(
        "cart_products"
    )


def cart_items(
    events: DataFrame, price_options: PriceParsingOptions = PriceParsingOptions()
) -> DataFrame:
    """Return all raw cart items with their parsed ``product_id`` and ``price_original``.

    ``rejection`` names the first validation check that the item fails, and is null for valid items.
    """
    parsed_fields = F.struct(
        whole_number(F.col("item.product_id")).alias("product_id"),
        parse_price(F.col("item.price"), price_options).alias("price_original"),
    )
    rejection_reason = (
        F.when(F.isnull("product_id"), "product_id")
        .when(F.isnull("price_original"), "price")
        .when(F.expr("item.amount IS NULL OR item.amount <= 0"), "quantity")
    )
    # Generator output is evaluated once; a plain projection would repeat the parsing in every filter that uses it.
    return (
        explode_cart_items(events)
        .select("*", F.inline(F.array(parsed_fields)))
        .withColumn("rejection", rejection_reason)
    )


def with_currency_code(
    df: DataFrame,
    label: Column,
    currency_labels: DataFrame,
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Look up the ``currency_code`` for a displayed label, and add ``is_listed`` to flag whether it matched.

    Unmatched labels default to USD. Matched labels keep their code even if it is null, as it is for "free".
    """
    if options.accept_iso_codes:
        iso_codes = (
            currency_labels.selectExpr(
                "currency_code AS currency_label", "currency_code"
            )
            .dropna()
            .distinct()
        )
        currency_labels = currency_labels.unionByName(
            iso_codes.join(currency_labels, "currency_label", "left_anti")
        )
    label_lookup = currency_labels.selectExpr(
        "currency_label AS listed_label", "currency_code AS listed_code"
    )
    is_listed = F.isnotnull("listed_label")
    currency_code = F.when(is_listed, F.col("listed_code")).otherwise(DEFAULT_CURRENCY)
    return (
        df.join(label_lookup, label == F.col("listed_label"), "left")
        .withColumns({"is_listed": is_listed, "currency_code": currency_code})
        .drop("listed_label", "listed_code")
    )


def order_lines(
    events: DataFrame,
    currency_labels: DataFrame,
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Return one cleaned order line per valid cart item. Redelivered events are not deduplicated."""
    valid_items = cart_items(events, options.prices).filter("rejection IS NULL")
    order_lines = with_currency_code(
        valid_items, F.col("item.currency"), currency_labels, options
    )
    return order_lines.withColumns(
        {name: web_url(F.col(name)) for name in URL_COLUMNS}
    ).selectExpr(
        "mongo_id",
        "order_id",
        "device_id",
        "user_id",
        "email_address AS email",
        "ip AS ip_address",
        "product_id",
        "store_id",
        "price_original",
        "item.amount AS quantity",
        "currency_code",
        "false AS is_paypal",
        "event_ts",
        "order_date",
        "user_agent",
        "collection AS event_collection",
        "current_url",
        "referrer_url",
    )


def get_rejected_items(
    events: DataFrame,
    price_options: PriceParsingOptions = PriceParsingOptions(),
    *extra_columns: str,
) -> DataFrame:
    """Return the items rejected by :func:`order_lines`, with raw values, the reason and ``extra_columns``."""
    rejected_items = cart_items(events, price_options).filter("rejection IS NOT NULL")
    return rejected_items.selectExpr(
        "mongo_id",
        "order_id",
        "index + 1 AS item_position",
        "item.product_id",
        "item.price",
        "item.amount",
        "rejection AS reason",
        *extra_columns,
    )


def parse_product_pages(scraped_pages: DataFrame) -> DataFrame:
    """Parse ``product_id`` as a number and keep only the scraped pages with a valid product ID."""
    pages = scraped_pages.withColumn("product_id", whole_number(F.col("product_id")))
    return pages.filter(f"product_id != {UNKNOWN_PRODUCT}")


def clean_products(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Fill missing values in scraped pages and detect the price currency, passing ``extra_columns`` through."""
    return pages.select(
        "product_id",
        F.coalesce("product_name", F.lit(DEFAULT_PRODUCT_NAME)).alias("product_name"),
        F.coalesce("sku", F.lit(DEFAULT_SKU)).alias("sku"),
        "collection",
        "product_type",
        "category",
        "gender",
        F.zeroifnull("min_price").alias("min_price_original"),
        F.zeroifnull("max_price").alias("max_price_original"),
        displayed_currency(F.col("min_price_format")).alias("price_currency"),
        *extra_columns,
    )


def stage_products(catalog: DataFrame) -> DataFrame:
    """Return one row per product, plus an unknown member for products that were sold but never scraped.

    Deduplication prefers scrapes with a price range, then the highest price. The remaining columns break ties,
    so the result does not depend on row order.
    """
    # Add the unknown member as an extra page, priced in USD, before deduplicating. Spark then still knows that
    # product_id is unique in the result, and can eliminate joins to it when a report uses none of its columns.
    unknown_member = catalog.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{UNKNOWN_PRODUCT}L AS product_id",
        f"'{UNKNOWN_MEMBER_NAME}' AS product_name",
        "'$0' AS min_price_format",
    )
    pages = parse_product_pages(catalog).unionByName(
        unknown_member, allowMissingColumns=True
    )
    price_desc = [~F.isnan("price"), -F.zeroifnull("price")]
    tie_breakers = nulls_last(
        *(name for name in catalog.columns if name != "product_id")
    )
    return clean_products(
        first_per_key(
            pages, ["product_id"], [F.isnull("min_price"), *price_desc, *tie_breakers]
        )
    )


def stage_ip_locations(
    ip_lookups: DataFrame, options: ModelOptions = ModelOptions()
) -> DataFrame:
    """Return the location and ``location_key`` of each IP address. An address may appear more than once."""
    ip_locations = (
        ip_lookups.filter("ip IS NOT NULL")
        .selectExpr(
            "ip AS ip_address",
            "country_long AS country_name",
            "region AS region_name",
            "city AS city_name",
        )
        .withColumn("location_key", hash_key(*LOCATION_COLUMNS))
    )
    return (
        deduplicate_locations(ip_locations).select(*ip_locations.columns)
        if options.one_place_per_address
        else ip_locations
    )


def deduplicate_locations(ip_locations: DataFrame) -> DataFrame:
    """Return one location per staged IP address, with its source row count and distinct location count.

    Prefer the most complete location, then the most frequent, then the first by name.
    """
    location_counts = ip_locations.groupBy(
        "ip_address", *LOCATION_COLUMNS, "location_key"
    ).agg(F.count("*").alias("listings"))
    missing_field_count = F.expr(
        " + ".join(
            f"int(coalesce({name}, '') IN ('', '-'))" for name in LOCATION_COLUMNS
        )
    )
    sort_key = F.struct(
        missing_field_count, -F.col("listings"), *nulls_last(*LOCATION_COLUMNS)
    )
    return (
        location_counts.groupBy("ip_address")
        .agg(
            F.min_by(F.struct(*LOCATION_COLUMNS, "location_key"), sort_key).alias(
                "place"
            ),
            F.sum("listings").alias("source_rows"),
            F.count("*").alias("distinct_places"),
        )
        .select("ip_address", "place.*", "source_rows", "distinct_places")
    )
