"""Datasets for the revenue dashboard."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.functions.times import month_start
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.reports.measures import (
    count_orders,
    filter_paid,
    revenue,
    get_top_n,
    sum_units,
)
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filters: an inclusive date range and an optional category and country."""

    first_day: date
    last_day: date
    category: str | None = None
    country: str | None = None

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def of(self, mart: DataFrame) -> DataFrame:
        """Return matching paid sales. On the stored mart, dates prune partitions; other filters allow data skipping."""
        sales = filter_paid(mart).filter(
            F.col("order_date").between(self.first_day, self.last_day)
        )
        for column, value in (
            ("category", self.category),
            ("customer_country", self.country),
        ):
            if value is not None:
                sales = sales.filter(F.col(column) == value)
        return sales


def get_trailing_year_start(last_day: date) -> date:
    """Return the day after the same date one year earlier, treating 29 February as the 28th."""
    day = min(last_day.day, 28) if last_day.month == 2 else last_day.day
    return last_day.replace(year=last_day.year - 1, day=day) + timedelta(days=1)


def build_overview(
    mart: DataFrame, filters: DashboardFilters, top_n: int = 10
) -> DataFrame:
    """Build the ``total``, ``month``, ``country`` and ``product`` panels in a single scan of the date range."""
    stack_args = """
        'total', 'all', 'month', left(cast(order_date AS string), 7),
        'country', customer_country, 'product', product_name
    """
    sales = filters.of(mart).selectExpr(
        f"stack(4, {stack_args}) AS (panel, label)",
        "order_id",
        "quantity",
        "line_total_usd",
        "is_unknown_product",
    )
    empty_total = create_literal_df(
        mart.sparkSession, [("total", "all")], "panel string, label string"
    )
    panels = materialize(
        union_all(
            [sales.filter("panel != 'product' OR NOT is_unknown_product"), empty_total]
        )
        .groupBy("panel", "label")
        .agg(count_orders(), sum_units(), revenue())
    )
    best_sellers = get_top_n(
        panels.filter("panel = 'product'"), top_n, "revenue_usd", "label"
    )
    return (
        panels.filter("panel != 'product'")
        .union(best_sellers)
        .withColumn("aov", ratio("revenue_usd", "orders"))
    )


def cube(mart: DataFrame, filters: DashboardFilters) -> DataFrame:
    """Build a sales cube over month, category and country. Grouping flags distinguish subtotals from null values."""
    flag_to_column = {
        "all_months": "month",
        "all_categories": "category",
        "all_countries": "customer_country",
    }
    grouping_flags = (
        (F.grouping(column) == 1).alias(flag) for flag, column in flag_to_column.items()
    )
    sales_cube = (
        filters.of(mart)
        .withColumn("month", month_start("order_date"))
        .cube(*flag_to_column.values())
    )
    return sales_cube.agg(
        *grouping_flags, count_orders(), sum_units(), revenue()
    ).select(
        *flag_to_column,
        *flag_to_column.values(),
        F.lit(filters.first_day).alias("period_start"),
        F.lit(filters.last_day).alias("period_end"),
        "orders",
        "units",
        "revenue_usd",
        ratio("revenue_usd", "orders").alias("aov"),
    )


def build_daily_trend(
    mart: DataFrame, filters: DashboardFilters, *group_cols: str
) -> DataFrame:
    """Aggregate sales by day and any additional ``group_cols``. Days with no sales are omitted."""
    return (
        filters.of(mart)
        .groupBy("order_date", *group_cols)
        .agg(count_orders(), sum_units(), revenue())
    )


def build_scorecards(mart: DataFrame, filters: DashboardFilters) -> DataFrame:
    """Compare revenue, orders, units and average order value to the preceding period of the same length."""
    period_length = filters.last_day - filters.first_day + timedelta(days=1)
    both_periods = replace(filters, first_day=filters.first_day - period_length).of(
        mart
    )
    period_totals = (
        both_periods.groupBy(
            (F.col("order_date") >= filters.first_day).alias("is_current")
        )
        .agg(revenue("revenue"), count_orders(), sum_units())
        .withColumn("aov", ratio("revenue", "orders"))
    )
    metric_defaults = {"revenue": "0", "orders": "0", "units": "0", "aov": "NULL"}
    cards_sql = ", ".join(f"""struct(
            '{metric}' AS metric,
            coalesce(double(max({metric}) FILTER (WHERE is_current)), {default}) AS current_value,
            coalesce(double(max({metric}) FILTER (WHERE NOT is_current)), {default}) AS previous_value
        )""" for metric, default in metric_defaults.items())
    change_pct = ratio("100 * (current_value - previous_value)", "previous_value")
    return (
        period_totals.selectExpr(f"array({cards_sql}) AS cards")
        .selectExpr("inline(cards)")
        .withColumn("change_pct", change_pct)
    )
