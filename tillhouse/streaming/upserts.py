"""Streams that maintain one row per order and one per customer.

Duplicates must be detected no matter how late they arrive, so state never expires. It is held in the state store,
where each batch accesses only its own keys, and only changed rows are upserted. All aggregates are minima,
maxima and sums, so the result is independent of batch order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.dimensions import summarize_customers
from tillhouse.models.staging import cart_items, with_user_and_event_time
from tillhouse.operators.frames import union_all
from tillhouse.streaming.arrivals import deduplicate_stream
from tillhouse.streaming.base import EventStream


class OrderStream(EventStream):
    """Keeps each order's first event and counts its distinct submissions and total event deliveries."""

    name = "orders"
    columns = ("user_id_db", "store_id", "cart_products")
    output_mode = "update"

    def transform(self, events: DataFrame) -> DataFrame:
        cart_size = F.zeroifnull(F.array_size("cart_products")).alias("cart_items")
        event = F.struct(
            "received_at", "mongo_id", "event_ts", "user_id", "store_id", cart_size
        )
        deliveries = with_user_and_event_time(events).select(
            "order_id", event.alias("event")
        )
        submissions = deduplicate_stream(
            events.select("order_id", "mongo_id"), ["mongo_id"]
        )
        return (
            union_all([deliveries, submissions])
            .groupBy("order_id")
            .agg(
                F.min("event").alias("first"),
                F.count("mongo_id").alias("submissions"),
                F.count("event").alias("deliveries"),
            )
            .select("*", "first.*")
            .select(
                "order_id",
                "mongo_id",
                "received_at",
                "event_ts",
                "user_id",
                "store_id",
                "cart_items",
                "submissions",
                "deliveries",
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.keyed_table("order_id").upsert(batch, label=label)

    def result(self) -> DataFrame:
        return self.keyed_table("order_id").read()


class CustomerStream(EventStream):
    """Maintains the customer dimension. A late event never overwrites newer contact details."""

    name = "customers"
    columns = ("user_id_db", "email_address", "user_agent", "cart_products")
    output_mode = "update"

    def transform(self, events: DataFrame) -> DataFrame:
        order_lines = cart_items(events, self.warehouse.options.prices).filter(
            "rejection IS NULL AND user_id IS NOT NULL"
        )
        order_keys = ["user_id", "order_id"]
        new_orders = deduplicate_stream(
            order_lines.select(order_keys), order_keys
        ).selectExpr("user_id", "order_id AS new_order")
        customer_records = union_all(
            [order_lines.withColumnRenamed("email_address", "email"), new_orders]
        )
        return summarize_customers(customer_records, F.count("new_order")).drop(
            "last_mongo_id"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.keyed_table("user_id").upsert(batch, label=label)

    def result(self) -> DataFrame:
        return self.keyed_table("user_id").read()
