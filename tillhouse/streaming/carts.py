"""Track cart conversion and abandonment.

A stream-stream join would match each of a reseller's carts to all its checkouts in the next 24 hours. Instead, each
micro-batch uses an as-of join to recompute only the carts whose outcome it can change.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY_SECONDS
from tillhouse.models.staging import with_user_and_event_time, is_order
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import collect_distinct_dates
from tillhouse.operators.joins import semi_join
from tillhouse.operators.picks import first_per_key
from tillhouse.streaming.arrivals import is_within_allowed_lateness
from tillhouse.streaming.base import EventStream

ABANDONMENT_TIMEOUT_SECONDS = DAY_SECONDS


class CartStream(EventStream):
    """Tracks the outcome of each add-to-cart event. A cart counts as abandoned until its checkout arrives."""

    name = "cart_outcomes"
    columns = ()

    def wanted(self) -> Column:
        return _is_add_to_cart() | is_order()

    def transform(self, events_df: DataFrame) -> DataFrame:
        valid_df = with_user_and_event_time(events_df).filter(
            F.isnotnull("device_id") & is_within_allowed_lateness()
        )
        return valid_df.select(
            "mongo_id",
            "device_id",
            "event_ts",
            "order_id",
            _is_add_to_cart().alias("is_cart"),
            "order_date",
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.append("cart_events", batch_df.distinct(), "order_date", label)
        # An event can affect carts from the same or previous day, and their checkouts may fall on the next day.
        events_table = self.table("cart_events")
        dates = collect_distinct_dates(batch_df, "order_date")
        carts_df = events_table.read(_expand_dates(dates, -1, 0)).filter("is_cart")
        checkouts_df = events_table.read(_expand_dates(dates, -1, 1)).filter(
            "NOT is_cart"
        )
        candidates_df = semi_join(carts_df.union(checkouts_df), batch_df, "device_id")
        self.keyed_table("mongo_id").upsert(
            _match_carts_to_checkouts(candidates_df), label=label
        )

    def result(self) -> DataFrame:
        return self.keyed_table("mongo_id").read()


def _is_add_to_cart() -> Column:
    return F.col("collection") == "add_to_cart"


def _expand_dates(dates: list[date], start_offset: int, end_offset: int) -> list[date]:
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(start_offset, end_offset + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]


def _match_carts_to_checkouts(events_df: DataFrame) -> DataFrame:
    """Match each cart to its device's first checkout at or after it, within the timeout. Break ties by lowest ID."""
    carts_df = (
        events_df.filter("is_cart")
        .select("mongo_id", "device_id", "event_ts")
        .distinct()
    )
    checkouts_df = first_per_key(
        events_df.filter("NOT is_cart"), ["device_id", "event_ts"], ["mongo_id"]
    )
    joined_df = asof_join(
        carts_df,
        checkouts_df.select("device_id", "event_ts", "order_id"),
        ["device_id"],
        "event_ts",
        within_seconds=ABANDONMENT_TIMEOUT_SECONDS,
        direction="forward",
    )
    return joined_df.selectExpr(
        "mongo_id",
        "device_id",
        "event_ts AS cart_ts",
        "match.order_id",
        "unix_seconds(match.event_ts) - unix_seconds(event_ts) AS seconds_to_checkout",
        "match IS NULL AS abandoned",
    )
