"""Sessionization of events by device.

Spark's session windows would send all events from a reseller's device to a single task and hold the orders of its
unbounded session in one state row. To avoid this skew, events are pre-aggregated into 30-minute slots. A device's
events in one slot always share a session, so it has at most 48 partial sessions to merge per day, regardless of volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import period_number, utc_date
from tillhouse.models.staging import with_user_and_event_time, is_order
from tillhouse.operators.frames import (
    collect_distinct_dates,
    get_time_lower_bound,
    union_all,
)
from tillhouse.operators.joins import semi_join
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.streaming.arrivals import is_within_allowed_lateness
from tillhouse.streaming.base import EventStream

SESSION_GAP_SECONDS = 1_800


class SessionStream(EventStream):
    """Maintains all sessions, including open ones. A late-arriving event may merge two existing sessions."""

    name = "visit_sessions"
    columns = ()

    def wanted(self) -> Column:
        return F.isnotnull("device_id")

    def transform(self, events: DataFrame) -> DataFrame:
        order_id = F.when(is_order(), F.col("order_id")).alias("order_id")
        slot = period_number("event_ts", SESSION_GAP_SECONDS).alias("slot")
        on_time_events = with_user_and_event_time(events).filter(
            is_within_allowed_lateness()
        )
        return on_time_events.select(
            "mongo_id", "received_at", "device_id", "event_ts", order_id, slot
        )

    def store(self, batch: DataFrame, label: str) -> None:
        batch = self.first_deliveries(batch, label)
        sessions_table = self._sessions()
        slot_orders = (
            batch.select("device_id", "slot", "order_id", _slot_to_date())
            .dropna()
            .distinct()
        )
        self.append("session_checkouts", slot_orders, "day", label)

        partial_sessions = batch.groupBy("device_id", "slot").agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("events"),
        )
        reopened = None
        if sessions_table.exists():
            recent = sessions_table.read().filter(
                F.col("session_end")
                >= get_time_lower_bound(batch, "event_ts", SESSION_GAP_SECONDS)
            )
            reopened = materialize(semi_join(recent, batch, "device_id"))
            partial_sessions = union_all([partial_sessions, reopened])
        sessions = _add_order_counts(
            materialize(_merge_sessions(partial_sessions)),
            self.table("session_checkouts"),
        )
        sessions_table.upsert(sessions, delete=reopened, label=label)

    def result(self) -> DataFrame:
        return self._sessions().read()

    def _sessions(self) -> KeyedTable:
        # Including session_end in the key lets queries for recent sessions skip the files of all older batches.
        return self.keyed_table("session_end", "device_id")


def _slot_to_date() -> Column:
    return utc_date(F.timestamp_seconds(F.col("slot") * SESSION_GAP_SECONDS)).alias(
        "day"
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each device's partial sessions that overlap or are at most SESSION_GAP_SECONDS apart."""
    device_window = Window.partitionBy("device_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_gap",
            F.unix_seconds("session_start") - F.unix_seconds(max_previous_end)
            > SESSION_GAP_SECONDS,
        )
        .withColumn("session", F.count_if("after_gap").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def _add_order_counts(sessions: DataFrame, checkouts: Table) -> DataFrame:
    """Count distinct orders per session. Each (device_id, slot) join key matches at most one session."""
    first_slot, last_slot = (
        period_number(name, SESSION_GAP_SECONDS)
        for name in ("session_start", "session_end")
    )
    session_slots = sessions.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    )
    return (
        session_slots.join(
            checkouts.read(collect_distinct_dates(session_slots, _slot_to_date())),
            ["device_id", "slot"],
        )
        .unionByName(sessions, allowMissingColumns=True)
        .groupBy(*sessions.columns)
        .agg(F.count_distinct("order_id").alias("orders"))
    )
