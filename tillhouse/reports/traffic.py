"""Checkout funnel and referrer attribution reports, built from all tracker event types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.functions.text import url_host
from tillhouse.functions.times import DAY_SECONDS, month_start
from tillhouse.models.staging import CHECKOUT_EVENT, with_user_and_event_time
from tillhouse.operators.asof import asof_join
from tillhouse.reports.measures import count_orders, filter_paid, revenue

FUNNEL_STEPS = {
    "viewed": "view_product",
    "carted": "add_to_cart",
    "started": "checkout_start",
    "bought": CHECKOUT_EVENT,
}
DIRECT_REFERRER = "(direct)"


def compute_checkout_funnel(events: DataFrame) -> DataFrame:
    """Count visits reaching each funnel step in order, by store and month. Visits are keyed by device, store and day."""
    funnel_events = (
        with_user_and_event_time(events)
        .filter(F.col("collection").isin(*FUNNEL_STEPS.values()))
        .dropna(subset=["device_id", "event_ts"])
    )
    # A day has 86,400 seconds, so these sets stay small even if one bot visit accounts for most of the events.
    second_of_day = F.pmod("time_stamp", F.lit(DAY_SECONDS)).cast("int")
    visits = funnel_events.groupBy("device_id", "store_id", "order_date").agg(
        *(
            F.collect_set(
                F.when(F.col("collection") == event_type, second_of_day)
            ).alias(step)
            for step, event_type in FUNNEL_STEPS.items()
        )
    )
    prev_step_time = F.lit(0)
    for step in FUNNEL_STEPS:
        visits = visits.withColumn(step, _first_at_or_after(step, prev_step_time))
        prev_step_time = F.col(step)
    return (
        visits.groupBy("store_id", month_start("order_date").alias("month"))
        .agg(*(F.count(step).alias(step) for step in FUNNEL_STEPS))
        .filter("viewed > 0")
        .withColumn("conversion", ratio("bought", "viewed"))
    )


def _first_at_or_after(seconds_col: str, start: Column) -> Column:
    return F.array_min(F.filter(seconds_col, lambda second: second >= start))


def attribute_revenue_to_referrers(
    events: DataFrame, sales: DataFrame, internal_host_suffix: str, window_days: int
) -> DataFrame:
    """Attribute monthly revenue to the last external referrer of the buyer's device (last-touch attribution).

    ``sales`` contains fact rows with their ``device_id``. Hosts ending in ``internal_host_suffix`` are self-referrals.
    """
    touchpoints = (
        with_user_and_event_time(events)
        .withColumn("host", url_host(F.col("referrer_url")))
        .filter(~F.col("host").endswith(internal_host_suffix))
        .groupBy("device_id", "event_ts")
        .agg(F.min("host").alias("host"))
    )
    checkouts = (
        filter_paid(sales)
        .groupBy("device_id", "event_ts", "order_date", "order_id")
        .agg(revenue("line_total_usd"))
    )
    attributed = asof_join(
        checkouts,
        touchpoints,
        ["device_id"],
        "event_ts",
        within_seconds=window_days * DAY_SECONDS,
    )
    source = F.coalesce("match.host", F.lit(DIRECT_REFERRER)).alias("source")
    return attributed.groupBy(month_start("order_date").alias("month"), source).agg(
        count_orders(), revenue()
    )
