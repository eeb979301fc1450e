"""Incremental refresh of an existing warehouse from a batch of events.

The mart denormalizes each customer's current attributes onto all of their rows. A new order therefore restates that
customer's historical rows, and a late-arriving order may even make their first order date earlier.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.fact_loads import append_facts, fact_rows, stage
from tillhouse.models import dimensions, mart
from tillhouse.models.dimensions import CONTACT_COLUMNS
from tillhouse.models.fact import slice_by_day
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import semi_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import COMPRESSION, Table


def refresh_log(warehouse: Warehouse) -> Table:
    """Return the audit table of the mart's ``new_rows`` and ``restated_rows`` per ``load`` and ``order_date``."""
    return warehouse.table("mart_refreshes", "logs")


def refresh_mart(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Apply new events to the customer and store dimensions, the fact table and the affected mart partitions.

    Writes are idempotent per load, and the mart is written last. If a load is interrupted, rerun it before any
    other load or build.
    """
    mart_table = warehouse.table("mart_sales")
    log = refresh_log(warehouse)
    if mart_table.has(load_id):
        return
    if incomplete_loads := set(log.labels()) - {*mart_table.labels(), load_id}:
        raise RuntimeError(
            f"Run the stopped load {', '.join(incomplete_loads)} again before {load_id}"
        )

    with scratch_scope():
        index_table = warehouse.table("order_days", "logs")
        base_version = str(mart_table.base_version())
        if not index_table.has(base_version):
            index_table.replace(
                _build_order_day_index(mart_table.read()), label=base_version
            )
        lines = stage(warehouse, events)
        existing_index = index_table.read()
        facts = materialize(fact_rows(warehouse, lines))
        old_customers = materialize(
            semi_join(warehouse["dim_customer"], lines, "user_id")
        )
        merged_customers = materialize(
            _merge_customers(old_customers, lines, existing_index)
        )

        index_delta = materialize(
            _build_order_day_index(
                mart.build_sales_mart(
                    facts, {"dim_location": warehouse["dim_location"]}
                )
            )
        )
        log.append(
            _count_daily_changes(
                existing_index, index_delta, old_customers, merged_customers
            ).withColumn("load", F.lit(load_id)),
            label=load_id,
        )
        warehouse.table("dim_customer").upsert(
            merged_customers, "user_id", label=load_id
        )
        index_table.append(index_delta, label=f"{base_version}-{load_id}")
        store_ids = (
            warehouse["dim_store"].select("store_id").union(lines.select("store_id"))
        )
        warehouse.publish(
            "dim_store",
            dimensions.build_dim_store(store_ids, warehouse["store_directory"]),
            load_id,
        )
        append_facts(warehouse, lines, facts, load_id)

        affected_dates = collect_distinct_dates(
            log.read().filter(F.col("load") == load_id), "order_date"
        )
        other_dimensions = {
            name: warehouse[name] for name in mart.DIMENSIONS if name != "dim_customer"
        }
        new_rows = materialize(
            mart.build_sales_mart(facts, other_dimensions), compression=COMPRESSION
        )
        slices = slice_by_day(union_all([mart_table.read(affected_dates), new_rows]))
        restated = mart.with_customer(
            slices.rows, warehouse["dim_customer"], slices.look_up
        )
        mart_table.replace_days(
            restated.select(*mart.COLUMNS), label=load_id, gathered=True
        )


def _build_order_day_index(mart_df: DataFrame) -> DataFrame:
    """Count mart ``rows`` per customer, order and day. Loads use this index to read only the affected partitions.

    The first load after a full build creates the index table, and every load appends its own rows.
    """
    return mart_df.groupBy("user_id", "order_id", "order_date").agg(
        F.count("*").alias("rows")
    )


def _merge_customers(
    customers: DataFrame, lines: DataFrame, existing_index: DataFrame
) -> DataFrame:
    """Merge new order lines into the customer records without double-counting orders already in the mart."""
    join_keys = ["user_id", "order_id"]
    existing_orders = semi_join(
        existing_index.select(*join_keys), lines, *join_keys
    ).distinct()
    new_orders = (
        lines.select(*join_keys)
        .distinct()
        .join(existing_orders, join_keys, "left_anti")
    )
    current_state = customers.selectExpr(
        "user_id",
        *CONTACT_COLUMNS,
        "last_event_ts AS event_ts",
        "last_mongo_id AS mongo_id",
        "first_order_date AS order_date",
        "total_orders AS orders",
    )
    customer_records = union_all(
        [current_state, lines, new_orders.withColumn("orders", F.lit(1))]
    )
    return dimensions.summarize_customers(customer_records, F.sum("orders"))


def _count_daily_changes(
    existing_index: DataFrame,
    index_delta: DataFrame,
    old_customers: DataFrame,
    merged_customers: DataFrame,
) -> DataFrame:
    changed_customers = mart.select_customer_attributes(old_customers).subtract(
        mart.select_customer_attributes(merged_customers)
    )
    restated = semi_join(existing_index, changed_customers, "user_id").selectExpr(
        "order_date", "rows AS restated_rows"
    )
    by_date = union_all(
        [index_delta.selectExpr("order_date", "rows AS new_rows"), restated]
    ).groupBy("order_date")
    return by_date.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("new_rows", "restated_rows")
        )
    )
