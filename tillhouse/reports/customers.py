"""Customer reports: lifetime value, order frequency, cohort retention, RFM scores and households."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, zero_if_null, ratio, rounded_ratio
from tillhouse.functions.text import normal_email
from tillhouse.functions.times import month_start
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.ordered import with_window_columns
from tillhouse.reports.measures import (
    count_customers,
    count_orders,
    filter_paid,
    revenue,
    get_top_n,
)
from tillhouse.storage.scratch import materialize

_MAX_RFM_SCORE = 5


def compare_new_vs_returning(mart: DataFrame) -> DataFrame:
    """Compare paid sales on a customer's first order date to the rest. A null customer or date counts as returning."""
    customer_type = F.when(F.col("is_first_order"), "New Customer").otherwise(
        "Returning Customer"
    )
    totals = (
        filter_paid(mart)
        .groupBy(customer_type.alias("customer_type"))
        .agg(count_orders(), count_customers(), revenue("revenue"))
    )
    return totals.withColumn("aov", rounded_ratio("revenue", "orders"))


def get_top_by_lifetime_value(mart: DataFrame, limit: int) -> DataFrame:
    """Return the top customers by total revenue. Sales without a customer are grouped as a single customer."""
    customer_cols = ("user_id", "customer_first_order_date", "customer_lifetime_orders")
    date_bounds = [
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ]
    per_customer = (
        filter_paid(mart)
        .groupBy(*customer_cols)
        .agg(count_orders("orders_in_dataset"), revenue("total_revenue"), *date_bounds)
    )
    return get_top_n(per_customer, limit, "total_revenue", "user_id").select(
        *customer_cols,
        "orders_in_dataset",
        "total_revenue",
        rounded_ratio("total_revenue", "orders_in_dataset").alias("avg_order_value"),
        "first_order",
        "last_order",
        F.datediff("last_order", "first_order").alias("customer_lifespan_days"),
    )


def compute_order_sequence(order_lines: DataFrame) -> DataFrame:
    """Number each customer's orders by earliest date (nulls last) and add the days since the previous order."""
    by_order = order_lines.filter("user_id IS NOT NULL").groupBy("user_id", "order_id")
    sequenced_orders = with_window_columns(
        by_order.agg(F.min("order_date").alias("order_date")),
        ["user_id"],
        [F.isnull("order_date"), "order_date", "order_id"],
        totals={"order_sequence": F.lit(1)},
        previous={"previous_date": F.col("order_date")},
    )
    return sequenced_orders.withColumn(
        "days_since_previous", F.datediff("order_date", "previous_date")
    ).drop("previous_date")


def compute_cohort_retention(mart: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first order month."""
    valid_sales = mart.dropna(subset=["user_id", "order_date"])
    # Aggregate to one row per customer and month, so both windows below have at most one row per month in a partition.
    monthly_activity = valid_sales.groupBy(
        "user_id", month_start("order_date").alias("month")
    ).agg(revenue())
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = ratio("active_customers", "cohort_size").alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue_usd",
    )


def compute_rfm_measures(mart: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue from paid sales before ``as_of``."""
    prior_sales = filter_paid(mart).filter(
        F.isnotnull("user_id") & (F.col("order_date") < as_of)
    )
    recency = F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days")
    return prior_sales.groupBy("user_id").agg(recency, count_orders(), revenue())


def compute_rfm_scores(mart: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers ranked strictly lower. Ties get the same score."""
    measures = materialize(compute_rfm_measures(mart, as_of))
    sort_keys = {
        "recency_score": (-F.col("recency_days")).cast(MONEY_TYPE),
        "frequency_score": F.col("orders").cast(MONEY_TYPE),
        "monetary_score": zero_if_null("revenue_usd"),
    }
    scores = dict.fromkeys(sort_keys, F.lit(1))
    # Safe to collect: there are at most five thresholds per measure.
    for threshold in _compute_score_thresholds(measures, sort_keys).collect():
        candidate_score = F.when(
            sort_keys[threshold.measure] >= threshold.lowest_merit, threshold.score
        )
        scores[threshold.measure] = F.greatest(
            scores[threshold.measure], candidate_score
        )
    return measures.withColumns(scores)


def _compute_score_thresholds(
    measures: DataFrame, sort_keys: dict[str, Column]
) -> DataFrame:
    """Return the minimum sort key value for each score, using exact counts of customers below each distinct value."""
    unpivoted = measures.withColumns(sort_keys).unpivot(
        [], list(sort_keys), "measure", "merit"
    )
    value_counts = unpivoted.groupBy("measure", "merit").agg(F.count("*").alias("tied"))
    ranked = with_window_columns(
        value_counts, ["measure"], ["merit"], totals={"at_or_below": F.col("tied")}
    )
    score = F.expr(
        f"1 + {_MAX_RFM_SCORE} * (at_or_below - tied) div {max(measures.count(), 1)}"
    )
    return ranked.groupBy("measure", score.alias("score")).agg(
        F.min("merit").alias("lowest_merit")
    )


def resolve_households(order_lines: DataFrame) -> DataFrame:
    """Group customer IDs into households: connected components linked by a shared device or email address.

    Each ID is linked only to the minimum ID with the same device or email. This keeps the edge count linear rather
    than quadratic for widely shared identifiers, such as a showroom tablet or a placeholder email address.
    """
    identifiers = materialize(
        order_lines.filter("user_id != ''")
        .select("user_id", "device_id", normal_email(F.col("email")).alias("email"))
        .unpivot("user_id", ["device_id", "email"], "kind", "trace")
        .distinct()
    )
    by_identifier = identifiers.filter("trace != ''").groupBy("kind", "trace")
    shared_identifiers = by_identifier.agg(
        F.min("user_id").alias("hub"), F.count("*").alias("ids")
    ).filter("ids > 1")
    edges = identifiers.join(
        prepare_for_skew_join(shared_identifiers), ["kind", "trace"]
    ).select("user_id", "hub")

    components = connected_components(edges).toDF("user_id", "component")
    households = components.groupBy("component").agg(
        F.min("user_id").alias("smallest"), F.count("*").alias("size")
    )
    members = components.join(prepare_for_skew_join(households), "component")
    return (
        identifiers.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(smallest, user_id) AS household_id",
            "coalesce(size, 1) AS household_size",
        )
    )
