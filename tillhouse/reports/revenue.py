"""Revenue totals and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    difference,
    to_usd,
    percentage,
    ratio,
    rounded_ratio,
)
from tillhouse.functions.times import month_start
from tillhouse.models.rates import with_dated_rate
from tillhouse.reports.measures import count_orders, filter_paid, revenue, sum_units


def compute_totals(mart: DataFrame) -> DataFrame:
    """Aggregate all paid sales into a single row, regardless of order date."""
    totals = filter_paid(mart).agg(
        count_orders("total_orders"),
        revenue("total_revenue_usd"),
        sum_units("total_units_sold"),
    )
    avg_order_value = ratio("total_revenue_usd", "total_orders").alias(
        "avg_order_value"
    )
    return totals.select(
        "total_orders", "total_revenue_usd", avg_order_value, "total_units_sold"
    )


def summarize_by_month(mart: DataFrame) -> DataFrame:
    """Aggregate paid sales by month. Null dates and dates outside the calendar form one null group, sorted first."""
    return (
        filter_paid(mart)
        .groupBy("order_year", "order_month", "order_month_name")
        .agg(count_orders(), revenue("revenue"))
        .withColumn("aov", ratio("revenue", "orders"))
        .orderBy("order_year", "order_month")
    )


def summarize_by_weekday(mart: DataFrame) -> DataFrame:
    """Aggregate paid sales within the calendar range by day of week, averaging revenue over days with sales."""
    grouped = (
        filter_paid(mart)
        .filter("day_of_week IS NOT NULL")
        .groupBy("day_of_week", "day_name", "is_weekend")
    )
    totals = grouped.agg(
        F.count_distinct("order_date").alias("trading_days"), count_orders(), revenue()
    )
    return totals.withColumn(
        "revenue_per_day", rounded_ratio("revenue_usd", "trading_days")
    ).orderBy("day_of_week")


def compute_quarterly_growth(mart: DataFrame) -> DataFrame:
    """Compare each quarter's revenue with the same quarter of the latest prior year with sales in that quarter."""
    quarterly_revenue = (
        filter_paid(mart).groupBy("order_year", "order_quarter").agg(revenue("revenue"))
    )
    quarter_window = Window.partitionBy("order_quarter").orderBy("order_year")
    return (
        quarterly_revenue.withColumn(
            "prev_year_revenue", F.lag("revenue").over(quarter_window)
        )
        .withColumn("growth", difference("revenue", "prev_year_revenue"))
        .withColumn("yoy_growth_pct", percentage("growth", "prev_year_revenue"))
        .drop("growth")
        .orderBy("order_year", "order_quarter")
    )


def restate_at_dated_rates(fact: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Compare booked revenue with revenue restated at historical daily exchange rates, by month and currency.

    Rows with no rate in ``rate_history`` fall back to their booked amount.
    """
    restated_usd = F.when(F.isnull("dated_rate"), F.col("line_total_usd")).otherwise(
        to_usd("price_original", "dated_rate", "quantity")
    )
    return (
        with_dated_rate(fact, rate_history)
        .groupBy(month_start("order_date").alias("month"), "currency_code")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull("dated_rate")).alias("fallback_rows"),
            revenue("booked_usd"),
            F.sum(restated_usd).alias("restated_usd"),
        )
        .withColumn("difference_usd", difference("restated_usd", "booked_usd"))
    )
