"""Entry point for ingesting tracker export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.event_export import ingest, read_export_files


def ingest_event_export(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load the valid lines of an event export, quarantine the rest, and return the status of every line.

    Lines are read from the files in ``export_dir`` if given, otherwise from the ``event_export_lines`` source.
    """
    warehouse = open_warehouse(spark, source_dir, target)
    events = warehouse.table("exported_events", "landing")
    quarantine = warehouse.table("export_lines", "quarantine")
    ingest(
        (
            read_export_files(spark, export_dir)
            if export_dir
            else warehouse["event_export_lines"]
        ),
        events,
        quarantine,
    )

    quantities = F.array_compact("cart_products.amount")
    total_units = F.aggregate(
        quantities, F.lit(0).cast("decimal(38,0)"), lambda acc, quantity: acc + quantity
    )
    loaded = events.read().select(
        "line_id",
        F.lit("loaded").alias("status"),
        "mongo_id",
        "order_id",
        "email_address",
        "store_id",
        "collection",
        "time_stamp",
        F.array_size("cart_products").alias("cart_items"),
        F.when(F.array_size(quantities) > 0, total_units.try_cast("bigint")).alias(
            "cart_units"
        ),
    )
    return union_all(
        [
            loaded,
            quarantine.read().select("line_id", F.lit("quarantined").alias("status")),
        ]
    )
