"""Audits for unmatched and duplicated rows across the staging, fact and mart layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import hash_key
from tillhouse.functions.prices import PriceParsingOptions
from tillhouse.functions.times import month_start
from tillhouse.models.fact import ITEM_KEY_COLUMNS, with_usd_amounts
from tillhouse.models.registry import Models
from tillhouse.models.staging import cart_items
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.reports.measures import count_orders, revenue
from tillhouse.storage.scratch import materialize


def find_orphaned_lines(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Summarize ordered products missing from the catalog, plus a total row with a null ``product_id``."""
    orphans_df = lines_df.join(products_df, "product_id", "left_anti").selectExpr(
        "explode(array(product_id, NULL)) AS product_id", "order_id", "order_date"
    )
    empty_total_df = create_literal_df(
        lines_df.sparkSession, [(None,)], "product_id bigint"
    )
    return (
        union_all([orphans_df, empty_total_df])
        .groupBy("product_id")
        .agg(
            count_orders("orphaned_orders"),
            F.count("order_id").alias("orphaned_line_items"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def find_broken_references(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values missing from their dimension. ``dimensions`` maps each key column to its dimension.

    The few missing values are first found from distinct keys, so only their rows are shuffled to count orders.
    """
    join_keys = ["column_name", "missing_value"]
    stack_args = ", ".join(f"'{column}', string({column})" for column in dimensions)
    refs_df = fact_df.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS ({', '.join(join_keys)})",
        "order_id",
        "line_total_usd",
    )
    dim_keys_df = union_all(
        dim_df.selectExpr(f"'{column}'", f"string({column})").toDF(*join_keys)
        for column, dim_df in dimensions.items()
    )
    missing_df = materialize(
        refs_df.select(*join_keys)
        .dropna()
        .distinct()
        .join(dim_keys_df, join_keys, "left_anti")
    )
    return (
        refs_df.join(missing_df, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("fact_rows"), count_orders(), revenue())
    )


def find_duplicate_keys(
    events_df: DataFrame, locations_df: DataFrame, price_options: PriceParsingOptions
) -> DataFrame:
    """Find duplicate fact keys, with row counts factored as ``event_copies * cart_entries * address_rows``."""
    line_counts_df = (
        cart_items(events_df, price_options)
        .filter("rejection IS NULL")
        .groupBy(*ITEM_KEY_COLUMNS, F.col("ip").alias("ip_address"))
        .agg(
            F.count("*").alias("lines"), F.count_distinct("index").alias("cart_entries")
        )
    )
    ip_counts_df = locations_df.groupBy("ip_address").agg(
        F.count("*").alias("address_rows")
    )
    return (
        line_counts_df.join(prepare_for_skew_join(ip_counts_df), "ip_address", "left")
        .fillna({"address_rows": 1})
        .select(
            *ITEM_KEY_COLUMNS,
            hash_key(*ITEM_KEY_COLUMNS).alias("sales_order_item_key"),
            F.expr("lines * address_rows AS fact_rows"),
            F.expr("lines div cart_entries AS event_copies"),
            "cart_entries",
            "address_rows",
        )
        .filter("fact_rows > 1")
    )


def reconcile_layers(models: Models) -> DataFrame:
    """Reconcile monthly item counts and revenue, computed independently for the carts, staging, fact and mart."""

    def agg_by_month(df: DataFrame, *measures: Column) -> DataFrame:
        return df.groupBy(month_start("order_date").alias("month")).agg(*measures)

    items_df = cart_items(models["raw_events"], models.options.prices)
    staged_df = with_usd_amounts(
        models["stg_sales_orders"], models["dim_currency_rate"]
    )
    missing_rate_count = F.count_if(~F.col("has_rate")).alias("unrated_lines")
    layer_dfs = [
        agg_by_month(
            items_df,
            F.count("*").alias("cart_items"),
            F.count("rejection").alias("rejected_items"),
        ),
        agg_by_month(
            staged_df,
            F.count("*").alias("staged_lines"),
            missing_rate_count,
            revenue("staged_revenue_usd"),
        ),
        agg_by_month(
            models["fact_sales_order"],
            F.count("*").alias("fact_rows"),
            revenue("fact_revenue_usd"),
        ),
        agg_by_month(
            models.mart(), F.count("*").alias("mart_rows"), revenue("mart_revenue_usd")
        ),
    ]
    count_cols = (
        "cart_items",
        "rejected_items",
        "staged_lines",
        "fact_rows",
        "mart_rows",
        "unrated_lines",
    )
    revenue_cols = ("staged_revenue_usd", "fact_revenue_usd", "mart_revenue_usd")
    return (
        union_all(layer_dfs)
        .groupBy("month")
        .agg(*(F.zeroifnull(F.sum(c)).alias(c) for c in count_cols + revenue_cols))
    )
