"""Entry points that backfill a stream from archived events and return its output table.

To process a live directory of event files, start the stream directly: ``OrderStream(warehouse).start(input_dir)``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import open_warehouse
from tillhouse.streaming.carts import CartStream
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sales import (
    HourlyRevenueStream,
    QualityAlertStream,
    SalesFactStream,
)
from tillhouse.streaming.sessions import SessionStream
from tillhouse.streaming.upserts import CustomerStream, OrderStream

STREAMS = {
    stream.name: stream
    for stream in (
        SalesFactStream,
        HourlyRevenueStream,
        QualityAlertStream,
        OrderStream,
        CustomerStream,
        SessionStream,
        CartStream,
    )
}


def stream_sales_fact(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build sales fact rows from incoming checkout events."""
    return replay(SalesFactStream(open_warehouse(spark, source_dir, target)))


def stream_hourly_store_revenue(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate revenue by store and event-time hour, quarantining checkouts that arrive more than a day late."""
    return replay(HourlyRevenueStream(open_warehouse(spark, source_dir, target)))


def stream_quality_alerts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor daily checkouts for dropped items, unknown products and missing exchange rates."""
    return replay(QualityAlertStream(open_warehouse(spark, source_dir, target)))


def stream_order_dedupe(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate redelivered events and checkout page reloads to one record per order."""
    return replay(OrderStream(open_warehouse(spark, source_dir, target)))


def stream_customer_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert into the customer dimension, handling out-of-order events."""
    return replay(CustomerStream(open_warehouse(spark, source_dir, target)))


def stream_visit_sessions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize events by device and count the orders in each session."""
    return replay(SessionStream(open_warehouse(spark, source_dir, target)))


def stream_abandoned_carts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Classify carts as converted within a day or abandoned."""
    return replay(CartStream(open_warehouse(spark, source_dir, target)))
