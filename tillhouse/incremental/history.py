"""Slowly changing dimensions (SCD Type 2). Versions are ordered by event time, so arrival order does not matter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT
from tillhouse.incremental.recrawls import crawled_products
from tillhouse.models.dimensions import CONTACT_COLUMNS
from tillhouse.operators.frames import union_all
from tillhouse.operators.picks import last_per_key
from tillhouse.operators.versions import build_scd2_history

_TRACKED_PRODUCT_COLUMNS = (
    "product_name",
    "category",
    "collection",
    "min_price",
    "max_price",
)


def product_versions(catalog: DataFrame, crawls: DataFrame) -> DataFrame:
    """Build the SCD2 history of each product's name, grouping and price range. Catalog versions have no start time."""
    deduplicated_crawls = last_per_key(
        crawled_products(crawls), ["product_id", "crawled_at"], ["crawl_id"]
    )
    snapshots = union_all(
        [catalog.filter(F.col("product_id") != UNKNOWN_PRODUCT), deduplicated_crawls]
    )
    return build_scd2_history(
        snapshots, "product_id", "crawled_at", _TRACKED_PRODUCT_COLUMNS
    )


def customer_versions(lines: DataFrame) -> DataFrame:
    """Build the SCD2 history of each customer's email address, device and browser from their order lines."""
    contacts = lines.select("user_id", "event_ts", "mongo_id", *CONTACT_COLUMNS).dropna(
        subset=["user_id", "event_ts"]
    )
    return build_scd2_history(
        last_per_key(contacts, ["user_id", "event_ts"], ["mongo_id"]),
        "user_id",
        "event_ts",
        CONTACT_COLUMNS,
    )
