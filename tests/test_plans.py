"""Test that physical plans include the optimizations needed at scale."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.making import NOON, make_event, make_source_df
from tillhouse.models.mart import DIMENSIONS
from tillhouse.operators.ordered import with_window_columns
from tillhouse.reports import jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(formatted_plan: str, path: str) -> int:
    """Count the scans of a path in an executed plan, ignoring the initial AQE plan that is also printed."""
    tree, *nodes = formatted_plan.split("\n\n")
    final_plan = tree.partition("== Initial Plan ==")[0]
    return sum(final_plan.count(node.split()[0]) for node in nodes if path in node)


def get_skew_join_keys(sales_df) -> set[str]:
    """Fully evaluate the skewed sales data and return the join keys for which Spark split a skewed partition."""
    checksum_df = sales_df.agg(F.count("*"), F.max(F.xxhash64("*")))
    assert checksum_df.collect()[0][0] == 60_000
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", executed_plan(checksum_df)))


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def skewed(spark, warehouse_of, settings):
    """Return a warehouse where a third of the events share a customer, IP, product and day, with skew thresholds lowered to match."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "2KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key_expr = "if(id % 3 = 0, 0, id)"
    column_exprs = {
        "mongo_id": "md5(string(id))",
        "order_id": "sha1(string(id))",
        "user_id_db": f"string({key_expr})",
        "ip": f"string({key_expr})",
        "time_stamp": f"{NOON} + 86400 * ({key_expr} % 30)",
        "cart_products": f"array(struct(string({key_expr}) AS product_id, '5' AS price, 1L AS amount, '$' AS currency))",
    }
    template_df = make_source_df(spark, "raw_events", [make_event()]).selectExpr(
        "*", "explode(sequence(1L, 60000L)) AS id"
    )
    events_df = (
        template_df.repartition(16)
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop("id")
    )
    ids_df = spark.range(60_000)
    ip_locations_df = ids_df.selectExpr(
        "string(id) AS ip", "'N' AS country_long", "'E' AS region", "string(id) AS city"
    )
    warehouse = warehouse_of()
    catalog_df = ids_df.selectExpr("string(id) AS product_id").unionByName(
        warehouse["raw_products"], True
    )
    return warehouse.reading(
        raw_events=events_df, raw_ip_locations=ip_locations_df, raw_products=catalog_df
    )


def test_report_scans_events_once_with_pushdown_and_column_pruning(spark, sample):
    plan = executed_plan(jobs.revenue_totals(spark, sample))
    (scan,) = [line for line in plan.splitlines() if "raw_events" in line]
    assert "EqualTo(collection,checkout_success)" in scan
    assert "user_agent" not in scan and "current_url" not in scan
    assert "raw_products" not in plan


def test_price_is_parsed_once(spark, sample):
    plan = executed_plan(jobs.top_products_by_revenue(spark, sample))
    assert sum("regexp_replace" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_products_by_revenue,
        jobs.top_customers_by_lifetime_value,
        jobs.revenue_by_country,
    ],
)
def test_top_n_report_avoids_global_sort(spark, sample, job):
    plan = executed_plan(job(spark, sample))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_uses_skew_joins_when_dimensions_are_too_large_to_broadcast(skewed):
    skew_join_keys = get_skew_join_keys(skewed.from_sources().mart(*DIMENSIONS))
    assert {
        "product_id",
        "ip_address",
        "product_key",
        "user_id",
        "location_key",
    } <= skew_join_keys


def test_window_columns_split_hot_key_across_partitions(skewed):
    numbered_df = with_window_columns(
        skewed["raw_events"], ["user_id_db"], ["mongo_id"], totals={"n": F.lit(1)}
    )
    hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).filter(
        "user_id_db = '0'"
    )
    partition_stats = (
        hot_key_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("n").alias("last"))
        .collect()
    )
    assert max(stats.last for stats in partition_stats) == 20_000
    assert max(stats.rows for stats in partition_stats) < 8_000
