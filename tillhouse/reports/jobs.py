"""Entry points for the report jobs.

Each job reads the warehouse published in ``target``. Without a target, it builds its inputs directly from the raw
tables in ``source_dir``, joining only the dimensions that the report needs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date
from tillhouse.models import fact
from tillhouse.models.registry import MODELS, Models
from tillhouse.operators.baskets import BasketStats
from tillhouse.plans.warehouse import open_models, open_warehouse
from tillhouse.reports import (
    baskets,
    customers,
    dashboard,
    estimates,
    geography,
    products,
    revenue,
    stores,
    traffic,
)
from tillhouse.reports.dashboard import DashboardFilters
from tillhouse.storage.scratch import materialize_and_cleanup


def revenue_totals(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report orders, revenue, average order value and units across all paid sales."""
    return revenue.compute_totals(open_models(spark, source_dir, target).mart())


def revenue_by_month(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report orders, revenue and average order value per calendar month."""
    return revenue.summarize_by_month(
        open_models(spark, source_dir, target).mart("dim_date")
    )


def revenue_by_weekday(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report orders and revenue by day of week, to compare weekends with weekdays."""
    return revenue.summarize_by_weekday(
        open_models(spark, source_dir, target).mart("dim_date")
    )


def quarterly_revenue_growth(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report quarterly revenue with year-over-year growth."""
    return revenue.compute_quarterly_growth(
        open_models(spark, source_dir, target).mart("dim_date")
    )


def dated_rate_restatement(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compare revenue at the current exchange rate with revenue at the historical rate for each order date."""
    models = open_models(spark, source_dir, target)
    return revenue.restate_at_dated_rates(
        models["fact_sales_order"], models["currency_rate_history"]
    )


def top_products_by_revenue(
    spark: SparkSession, source_dir: str, target: str | None = None, count: int = 20
) -> DataFrame:
    """Report the top products by revenue, with their orders, units and average unit price."""
    return products.get_top_by_revenue(
        open_models(spark, source_dir, target).mart("dim_product"), count
    )


def category_performance(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report products sold, orders, units and revenue per category."""
    return products.summarize_by_category(
        open_models(spark, source_dir, target).mart("dim_product")
    )


def product_abc_classes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank all sold products by revenue and classify them as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(
        open_models(spark, source_dir, target).mart("dim_product"), a_percent, b_percent
    )


def new_vs_returning_customers(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compare sales on each customer's first day with sales on later days."""
    return customers.compare_new_vs_returning(
        open_models(spark, source_dir, target).mart("dim_customer")
    )


def top_customers_by_lifetime_value(
    spark: SparkSession, source_dir: str, target: str | None = None, count: int = 50
) -> DataFrame:
    """Report the top customers by lifetime revenue, with their orders and lifespan."""
    return customers.get_top_by_lifetime_value(
        open_models(spark, source_dir, target).mart("dim_customer"), count
    )


def customer_order_sequence(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Number each customer's orders chronologically and compute the days between them."""
    return customers.compute_order_sequence(
        open_models(spark, source_dir, target)["stg_sales_orders"]
    )


def customer_cohort_retention(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report how many customers in each monthly acquisition cohort return in later months."""
    return customers.compute_cohort_retention(
        open_models(spark, source_dir, target).mart()
    )


def customer_rfm_scores(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = date(2024, 1, 1),
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        open_models(spark, source_dir, target).mart(), as_of
    )


def resolve_customer_identities(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Map each account or guest ID to a household based on shared devices and email addresses."""
    return materialize_and_cleanup(
        lambda: customers.resolve_households(
            open_models(spark, source_dir, target)["stg_sales_orders"]
        )
    )


def revenue_by_country(
    spark: SparkSession, source_dir: str, target: str | None = None, count: int = 20
) -> DataFrame:
    """Report the top countries by revenue, with their share of total revenue."""
    return geography.get_top_countries(
        open_models(spark, source_dir, target).mart(), count
    )


def geographic_sales_rollup(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report orders, customers and revenue by city, region and country, with subtotals."""
    return geography.rollup(open_models(spark, source_dir, target).mart())


def market_penetration(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report, per country, how many known IPs made a purchase and how much revenue went to foreign stores."""
    models = open_models(spark, source_dir, target)
    return geography.compute_market_penetration(
        models.mart("dim_store"), models["stg_ip_locations"]
    )


def store_performance(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report orders, revenue, average order value and customers per store."""
    return stores.summarize_by_store(
        open_models(spark, source_dir, target).mart("dim_store")
    )


def rolling_store_revenue(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Report gap-filled daily revenue per store, with rolling revenue and customer counts."""
    return stores.compute_rolling_revenue(
        open_models(spark, source_dir, target).mart(), first_day, last_day
    )


def paid_vs_free_items(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count paid versus free gift line items."""
    return baskets.compare_paid_vs_free(open_models(spark, source_dir, target).mart())


def basket_size_summary(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report the average and maximum number of line items per order."""
    return baskets.summarize_basket_sizes(open_models(spark, source_dir, target).mart())


def basket_size_distribution(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report orders and revenue by basket size, to expose bulk orders that an average would hide."""
    return baskets.compute_size_distribution(
        open_models(spark, source_dir, target).mart()
    )


def free_gift_order_comparison(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compare orders with and without a free gift, by month."""
    return baskets.compare_gift_orders(open_models(spark, source_dir, target).mart())


def product_pair_affinity(
    spark: SparkSession, source_dir: str, target: str | None = None, min_orders: int = 3
) -> DataFrame:
    """Report co-purchased product pairs with support, confidence and lift."""
    order_lines = open_models(spark, source_dir, target)["stg_sales_orders"]
    return materialize_and_cleanup(
        lambda: baskets.compute_pair_affinity(
            baskets.build_paid_baskets(order_lines), min_orders
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    min_orders: int = 5,
    min_support: float = 0.0002,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of products ordered together, including gifts."""
    order_items = open_models(spark, source_dir, target)["stg_sales_orders"].select(
        "order_id", "product_id"
    )
    return materialize_and_cleanup(
        lambda: baskets.find_frequent_bundles(
            BasketStats(order_items), min_orders, min_support, max_size
        )
    )


def product_copurchase_rank(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    order_lines = open_models(spark, source_dir, target)["stg_sales_orders"]
    return materialize_and_cleanup(
        lambda: baskets.compute_copurchase_rank(
            baskets.build_paid_baskets(order_lines), iterations, damping
        )
    )


def checkout_funnel(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count the visits that reach each funnel step: product view, cart, checkout and purchase."""
    return traffic.compute_checkout_funnel(
        open_models(spark, source_dir, target)["raw_events"]
    )


def referrer_revenue_attribution(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    own_hosts: str = ".gems.example",
    window_days: int = 30,
) -> DataFrame:
    """Attribute revenue to the buyer's last external referrer."""
    models = open_models(spark, source_dir, target)
    sales = fact.build_sales_fact(
        *(models[name] for name in MODELS["fact_sales_order"].inputs), "device_id"
    )
    return traffic.attribute_revenue_to_referrers(
        models["raw_events"], sales, own_hosts, window_days
    )


def approx_customer_reach(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Save daily customer and order sketches per country, then estimate reach for every period from them."""
    sketches = estimates.build_daily_reach_sketches(
        open_models(spark, source_dir, target).mart()
    )
    saved_sketches = open_warehouse(spark, source_dir, target).save(
        "marts", "daily_reach_sketches", sketches
    )
    return estimates.estimate_reach_by_period(saved_sketches)


def approx_order_value_percentiles(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store, which are robust to outliers."""
    return estimates.estimate_order_value_percentiles(
        open_models(spark, source_dir, target)["fact_sales_order"]
    )


def approx_heavy_addresses(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    min_share: float = 0.005,
) -> DataFrame:
    """Find heavy-hitter IPs, such as gateways and bulk buyers, that could skew the geographic reports."""
    return estimates.find_heavy_hitter_ips(
        open_models(spark, source_dir, target)["raw_events"], min_share
    )


def _resolve_dashboard_filters(
    models: Models, first_day: date | None, last_day: date | None, *filters: str | None
) -> DashboardFilters:
    """Build the filters. By default, the period ends on the day the latest event was received and spans 12 months."""
    if last_day is None:
        last_day = (
            models["raw_events"].agg(utc_date(F.max("received_at"))).first()[0]
            or models.options.calendar_end
        )
    return DashboardFilters(
        first_day or dashboard.get_trailing_year_start(last_day), last_day, *filters
    )


def period_scorecards(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date | None = date(2023, 1, 1),
    last_day: date | None = date(2023, 12, 31),
    category: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Build the dashboard scorecards for a period, each compared with the previous period."""
    models = open_models(spark, source_dir, target)
    mart = models.mart() if category is None else models.mart("dim_product")
    return dashboard.build_scorecards(
        mart, _resolve_dashboard_filters(models, first_day, last_day, category, country)
    )


def dashboard_revenue_trend(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date | None = date(2023, 1, 1),
    last_day: date | None = date(2023, 12, 31),
    category: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Build the dashboard time series of daily orders, units and revenue for a period."""
    models = open_models(spark, source_dir, target)
    mart = models.mart() if category is None else models.mart("dim_product")
    return dashboard.build_daily_trend(
        mart, _resolve_dashboard_filters(models, first_day, last_day, category, country)
    ).orderBy("order_date")


def dashboard_product_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date | None = date(2023, 1, 1),
    last_day: date | None = date(2023, 12, 31),
    category: str | None = None,
    country: str | None = None,
    count: int = 20,
) -> DataFrame:
    """Build the dashboard table of top products by revenue for a period."""
    models = open_models(spark, source_dir, target)
    filters = _resolve_dashboard_filters(models, first_day, last_day, category, country)
    return products.get_top_by_revenue(filters.of(models.mart("dim_product")), count)


def revenue_dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date | None = date(2023, 1, 1),
    last_day: date | None = date(2023, 12, 31),
    category: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Rebuild the dashboard table of totals, monthly trend, top products and countries from the stored mart."""
    warehouse = open_warehouse(spark, source_dir, target)
    warehouse.ensure("mart_sales")
    panels = dashboard.build_overview(
        warehouse.mart(),
        _resolve_dashboard_filters(warehouse, first_day, last_day, category, country),
    )
    return warehouse.save("marts", "revenue_dashboard", panels)


def rolling_dashboard_cube(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild the stored cube of trailing 12-month metrics by month, category and country.

    Unless ``last_day`` is given, the period ends on the day the latest event was received.
    """
    warehouse = open_warehouse(spark, source_dir, target)
    warehouse.ensure("mart_sales")
    metrics = dashboard.cube(
        warehouse.mart(), _resolve_dashboard_filters(warehouse, None, last_day)
    )
    return warehouse.save("marts", "dashboard_cube", metrics)


def clustered_mart_trend(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2023, 12, 31),
    category: str | None = "Rings",
    country: str | None = None,
) -> DataFrame:
    """Report daily sales per country from the stored mart, which is clustered on these filter columns."""
    warehouse = open_warehouse(spark, source_dir, target)
    warehouse.ensure("mart_sales")
    filters = DashboardFilters(first_day, last_day, category, country)
    return dashboard.build_daily_trend(warehouse.mart(), filters, "customer_country")
