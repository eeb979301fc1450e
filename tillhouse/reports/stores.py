"""Store performance reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, rounded_ratio
from tillhouse.reports.measures import (
    count_customers,
    count_orders,
    filter_paid,
    revenue,
)

_SHORT_WINDOW_DAYS = 7
_LONG_WINDOW_DAYS = 28


def summarize_by_store(mart: DataFrame) -> DataFrame:
    """Aggregate paid sales by store, sorted by revenue descending. Sales without a store form a single group."""
    totals = (
        filter_paid(mart)
        .groupBy("store_country", "store_name")
        .agg(count_orders(), revenue("revenue"), count_customers())
    )
    return totals.select(
        "store_country",
        "store_name",
        "orders",
        "revenue",
        rounded_ratio("revenue", "orders").alias("aov"),
        F.col("customers").alias("unique_customers"),
    ).orderBy(F.desc("revenue"), "store_name")


def compute_rolling_revenue(
    mart: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute revenue, rolling 7- and 28-day revenue, and 28-day distinct customers for every store and day.

    All window functions run on rows pre-aggregated to daily grain.
    """
    num_days = (last_day - first_day).days + 1
    store_window = Window.partitionBy("store_id").orderBy("n")
    gap_filled = (
        _compute_daily_deltas(mart, first_day, num_days)
        .withColumn("next_n", F.lead("n", default=num_days).over(store_window))
        .selectExpr("*", "explode(sequence(n, next_n - 1)) AS day_n")
        .selectExpr(
            "store_id",
            "day_n AS n",
            "if(day_n = n, revenue_usd, NULL) AS revenue_usd",
            "if(day_n = n, customer_change, 0) AS customer_change",
        )
    )

    def trailing_revenue(days: int) -> Column:
        return zero_if_null(
            F.sum("revenue_usd").over(store_window.rowsBetween(1 - days, 0))
        )

    return gap_filled.select(
        "store_id",
        F.date_add(F.lit(first_day), "n").alias("day"),
        zero_if_null("revenue_usd").alias("revenue_usd"),
        trailing_revenue(_SHORT_WINDOW_DAYS).alias("revenue_7d_usd"),
        trailing_revenue(_LONG_WINDOW_DAYS).alias("revenue_28d_usd"),
        F.sum("customer_change").over(store_window).alias("customers_28d"),
    ).filter(F.col("day") >= first_day)


def _compute_daily_deltas(mart: DataFrame, first_day: date, num_days: int) -> DataFrame:
    """Compute revenue and the net change in active customers per store and day offset ``n`` from ``first_day``.

    A purchase keeps a customer active for 28 days or until their next purchase, whichever comes first. The running sum
    of these +1/-1 deltas gives the exact distinct count without collecting a set of customers for each day.
    """
    day_offset = F.datediff("order_date", F.lit(first_day))
    # Offset -28 is just outside the first day's window. Out-of-range sales map to it, and each store's series starts there.
    bounded_offset = (
        F.when(day_offset.between(-_LONG_WINDOW_DAYS, num_days - 1), day_offset)
        .otherwise(-_LONG_WINDOW_DAYS)
        .alias("n")
    )
    purchases = (
        filter_paid(mart)
        .dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", "user_id", bounded_offset)
        .agg(revenue())
    )
    next_purchase = F.lead("n").over(
        Window.partitionBy("store_id", "user_id").orderBy("n")
    )
    active_intervals = purchases.withColumns(
        {
            "exit": F.least(next_purchase, F.col("n") + _LONG_WINDOW_DAYS),
            "heads": F.isnotnull("user_id").cast("int"),
        }
    )
    deltas_expr = f"stack(3, n, revenue_usd, heads, exit, NULL, -heads, {-_LONG_WINDOW_DAYS}, NULL, 0)"
    return (
        active_intervals.selectExpr(
            "store_id", f"{deltas_expr} AS (n, revenue_usd, customer_change)"
        )
        .filter(F.col("n") < num_days)
        .groupBy("store_id", "n")
        .agg(
            F.sum("revenue_usd").alias("revenue_usd"),
            F.sum("customer_change").alias("customer_change"),
        )
    )
