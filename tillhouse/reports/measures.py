"""Measures and filters shared by all reports, for use on the sales fact table or mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_paid(sales: DataFrame) -> DataFrame:
    """Exclude gifts and samples. Orders that contain only free items are dropped entirely."""
    return sales.filter("price_usd > 0")


def filter_paid_known_products(mart: DataFrame) -> DataFrame:
    """Return the paid rows whose product is in the catalog."""
    return filter_paid(mart).filter("NOT is_unknown_product")


def revenue(alias: str = "revenue_usd") -> Column:
    return F.sum("line_total_usd").alias(alias)


def count_orders(alias: str = "orders") -> Column:
    return F.count_distinct("order_id").alias(alias)


def count_customers(alias: str = "customers") -> Column:
    return F.count_distinct("user_id").alias(alias)


def sum_units(alias: str = "units") -> Column:
    return F.sum("quantity").alias(alias)


def get_top_n(df: DataFrame, count: int, order_by: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``. Ties are sorted by ``tiebreakers`` ascending, nulls last."""
    return df.orderBy(F.desc(order_by), *map(F.asc_nulls_last, tiebreakers)).limit(
        count
    )
