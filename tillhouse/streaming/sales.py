"""Sales streams: the sales fact table, hourly revenue per store, and daily data quality counts for cart items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date, utc_hour
from tillhouse.incremental.fact_loads import LOOKUP_TABLES, fact_rows, stage
from tillhouse.models.staging import (
    cart_items,
    with_user_and_event_time,
    get_rejected_items,
    with_currency_code,
)
from tillhouse.operators.frames import collect_distinct_dates
from tillhouse.reports.measures import filter_paid, revenue, sum_units
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.arrivals import is_within_allowed_lateness
from tillhouse.streaming.base import EventStream

_SALE_COLUMNS = ("user_id_db", "ip", "store_id", "cart_products")


class SalesFactStream(EventStream):
    """Appends fact rows for incoming checkouts, regardless of lateness, and quarantines invalid cart items."""

    name = "sales_fact"
    columns = _SALE_COLUMNS

    def transform(self, events: DataFrame) -> DataFrame:
        return events.withColumn("received_day", utc_date("received_at"))

    def store(self, batch: DataFrame, label: str) -> None:
        self.warehouse.ensure(*LOOKUP_TABLES)
        rejected = get_rejected_items(
            batch, self.warehouse.options.prices, "received_day"
        )
        self.append("rejected_order_lines", rejected, "received_day", label)
        self.append(
            self.name,
            fact_rows(self.warehouse, stage(self.warehouse, batch)),
            "order_date",
            label,
        )

    def result(self) -> DataFrame:
        return self.table(self.name).read()


class HourlyRevenueStream(EventStream):
    """Aggregates checkouts, units and revenue per store and hour, and writes late checkouts to a separate table."""

    name = "hourly_store_revenue"
    columns = _SALE_COLUMNS

    def transform(self, events: DataFrame) -> DataFrame:
        return with_user_and_event_time(events)

    def store(self, batch: DataFrame, label: str) -> None:
        self.warehouse.ensure(*LOOKUP_TABLES)
        checkouts = self.first_deliveries(batch, label)
        self.append(
            "late_checkouts",
            checkouts.filter(~is_within_allowed_lateness()),
            "received_day",
            label,
        )

        sales = filter_paid(
            fact_rows(
                self.warehouse,
                stage(self.warehouse, checkouts.filter(is_within_allowed_lateness())),
                "mongo_id",
            )
        )
        by_store_hour = sales.groupBy(
            "store_id", utc_hour("event_ts").alias("hour_start"), "order_date"
        )
        increments = materialize(
            by_store_hour.agg(
                F.count_distinct("mongo_id").alias("checkouts"), sum_units(), revenue()
            )
        )
        table = self.table(self.name)
        if table.exists():
            existing_totals = table.read(
                collect_distinct_dates(increments, "order_date")
            )
            table.replace_days(
                _merge_totals(
                    increments,
                    existing_totals,
                    ["store_id", "hour_start", "order_date"],
                ),
                label=label,
            )
        else:
            table.replace(increments, day_column="order_date", label=label)

    def result(self) -> DataFrame:
        return self.table(self.name).read().drop("order_date")


class QualityAlertStream(EventStream):
    """Counts rejected items, unknown products and missing exchange rates per arrival day, with a threshold alert."""

    name = "quality_alerts"
    columns = ("cart_products",)
    tolerated_percent = 5

    def transform(self, events: DataFrame) -> DataFrame:
        return cart_items(events, self.warehouse.options.prices).select(
            utc_date("received_at").alias("received_day"),
            "product_id",
            "item.currency",
            F.isnull("rejection").alias("is_kept"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        warehouse = self.warehouse
        warehouse.ensure(*LOOKUP_TABLES)
        item_counts = batch.groupBy(*batch.columns).agg(F.count("*").alias("items"))
        failure_conditions = {
            "rejected_items": "NOT is_kept",
            "unknown_product_lines": "is_kept AND product_key IS NULL",
            "unrated_lines": "is_kept AND exchange_rate_to_usd IS NULL",
        }
        increments = (
            with_currency_code(
                item_counts,
                F.col("currency"),
                warehouse["currency_labels"],
                warehouse.options,
            )
            .join(warehouse["dim_currency_rate"], "currency_code", "left")
            .join(warehouse["dim_product"], "product_id", "left")
            .groupBy("received_day")
            .agg(
                F.sum("items").alias("cart_items"),
                *(
                    F.expr(f"sum(if({condition}, items, 0)) AS {name}")
                    for name, condition in failure_conditions.items()
                ),
            )
        )
        # Skip date partitioning: at one row per day, the file manifest would be larger than the table itself.
        table = self.table(self.name)
        totals = (
            _merge_totals(increments, table.read(), ["received_day"])
            if table.exists()
            else increments
        )
        exceeds_threshold = (
            F.greatest(*failure_conditions) * 100
            > F.col("cart_items") * self.tolerated_percent
        )
        table.replace(totals.withColumn("alert", exceeds_threshold), label=label)

    def result(self) -> DataFrame:
        return self.table(self.name).read()


def _merge_totals(
    increments: DataFrame, existing_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's increments to the existing totals for each key."""
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in keys
    ]
    return (
        increments.unionByName(existing_totals.select(*increments.columns))
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
