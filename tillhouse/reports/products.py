"""Product and category sales reports. Gifts and products missing from the catalog are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    difference,
    is_below_percent,
    zero_if_null,
    ratio,
    rounded_ratio,
)
from tillhouse.operators.ordered import with_window_columns
from tillhouse.reports.measures import (
    count_orders,
    filter_paid_known_products,
    revenue,
    get_top_n,
    sum_units,
)

_PRODUCT_COLUMNS = ("product_name", "category", "collection")


def get_top_by_revenue(mart: DataFrame, count: int) -> DataFrame:
    """Return the top products by revenue. Products with the same name, category and collection are combined."""
    product_sales = (
        filter_paid_known_products(mart)
        .groupBy(*_PRODUCT_COLUMNS)
        .agg(count_orders(), sum_units("units_sold"), revenue("revenue"))
    )
    return get_top_n(product_sales, count, "revenue", *_PRODUCT_COLUMNS).withColumn(
        "avg_unit_price", rounded_ratio("revenue", "units_sold")
    )


def summarize_by_category(mart: DataFrame) -> DataFrame:
    """Aggregate sales by category. ``avg_transaction_value`` is the average per line item, not per order."""
    return (
        filter_paid_known_products(mart)
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("products_in_category"),
            count_orders(),
            sum_units("units_sold"),
            revenue("revenue"),
            F.count("line_total_usd").alias("lines"),
        )
        .withColumn("avg_transaction_value", rounded_ratio("revenue", "lines"))
        .drop("lines")
        .orderBy(F.desc("revenue"), "category")
    )


def assign_abc_classes(mart: DataFrame, a_percent: int, b_percent: int) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    product_sales = (
        filter_paid_known_products(mart).groupBy("product_id").agg(revenue())
    )
    product_sales = product_sales.withColumn("amount", zero_if_null("revenue_usd"))
    ranked = with_window_columns(
        product_sales,
        [],
        [-F.col("amount"), "product_id"],
        totals={"revenue_rank": F.lit(1), "so_far": F.col("amount")},
    )
    share_inputs = {
        "ahead": difference("so_far", "amount"),
        "total": ranked.agg(F.sum("amount")).scalar(),
    }
    abc_class = (
        F.when(is_below_percent("ahead", "total", a_percent), "A")
        .when(is_below_percent("ahead", "total", b_percent), "B")
        .otherwise("C")
    )
    return ranked.withColumns(share_inputs).select(
        "product_id",
        "revenue_usd",
        "revenue_rank",
        ratio("so_far", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
