"""Measure the impact of known source data issues on reported USD revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    MONEY_TYPE,
    difference,
    to_usd,
    zero_if_null,
    percentage,
)
from tillhouse.functions.prices import parse_price
from tillhouse.functions.times import month_start
from tillhouse.models.fact import with_usd_amounts
from tillhouse.models.options import REPAIRS, ModelOptions
from tillhouse.models.registry import Models
from tillhouse.models.staging import cart_items, with_currency_code
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.picks import first_per_key
from tillhouse.reports.measures import revenue
from tillhouse.sources.raw import Sources
from tillhouse.storage.scratch import materialize


def measure_repair_impact(sources: Sources) -> DataFrame:
    """Compare fact row counts and revenue with no repairs, with each repair that affects them, and with all repairs.

    Carts are flattened once. Each item gets a price and rate per scenario, so one aggregation covers all scenarios.
    """
    repairs = [name for name in REPAIRS if name != "link_unknown_product"]
    repairs_by_scenario = {
        "none": [],
        **{name: [name] for name in repairs},
        "all": repairs,
    }
    scenarios = {
        name: ModelOptions().repairing(*enabled)
        for name, enabled in repairs_by_scenario.items()
    }
    price_cols = {
        options.prices: f"price_{name}" for name, options in scenarios.items()
    }
    parsed_prices = F.struct(
        *(
            parse_price(F.col("price"), rules).alias(name)
            for rules, name in price_cols.items()
        )
    )
    items_df = _join_items_to_locations(Models(sources)).select(
        "*", F.inline(F.array(parsed_prices))
    )

    scenario_aggs = []
    for name, options in scenarios.items():
        price_col = price_cols[options.prices]
        is_included = (
            F.isnotnull(price_col) & (F.col("listing") == 1)
            if options.one_place_per_address
            else F.isnotnull(price_col)
        )
        line_total = to_usd(
            f"try_cast({price_col} AS {MONEY_TYPE})", _rate_column(options), "amount"
        )
        measures = F.count_if(is_included).alias("fact_rows"), F.sum(
            F.when(is_included, line_total)
        ).alias("revenue_usd")
        scenario_aggs.append(F.struct(F.lit(name).alias("repair"), *measures))
    return (
        items_df.agg(F.array(*scenario_aggs).alias("outcomes"))
        .selectExpr("inline(outcomes)", "outcomes[0].revenue_usd AS standard")
        .withColumn("change_usd", difference("revenue_usd", "standard"))
        .withColumn("change_pct", percentage("change_usd", "standard"))
        .drop("standard")
    )


def _rate_column(options: ModelOptions) -> str:
    return "rate_by_code" if options.accept_iso_codes else "rate_by_label"


def _join_items_to_locations(models: Models) -> DataFrame:
    """Return items passing all non-price validation, with both rates and one row per IP location (``listing``)."""
    items_df = cart_items(models["raw_events"]).filter(
        "product_id IS NOT NULL AND item.amount > 0"
    )
    ip_counts_df = (
        models["stg_ip_locations"]
        .groupBy(F.col("ip_address").alias("ip"))
        .agg(F.count("*").alias("listings"))
    )
    df = items_df.select("ip", "item.price", "item.currency", "item.amount").join(
        prepare_for_skew_join(ip_counts_df), "ip", "left"
    )
    for options in (ModelOptions(), ModelOptions(accept_iso_codes=True)):
        with_currency_df = with_currency_code(
            df, F.col("currency"), models["currency_labels"], options
        )
        rate = F.expr("coalesce(exchange_rate_to_usd, 1)").alias(_rate_column(options))
        df = with_currency_df.join(
            models["dim_currency_rate"], "currency_code", "left"
        ).select(*df.columns, rate)
    return df.withColumn(
        "listing", F.expr("explode(sequence(1L, coalesce(listings, 1)))")
    )


def measure_overstatement(models: Models) -> DataFrame:
    """Break down monthly fact revenue into net sales and three sources of double counting.

    ``net_usd`` counts each order once, using its earliest event with a valid item. The remainder comes from
    resubmitted orders, redelivered events, and join fan-out on duplicate IP addresses.
    """
    valid_items_df = cart_items(models["raw_events"], models.options.prices).filter(
        "rejection IS NULL"
    )
    with_currency_df = with_currency_code(
        valid_items_df,
        F.col("item.currency"),
        models["currency_labels"],
        models.options,
    )
    lines_df = with_usd_amounts(
        with_currency_df.withColumn("quantity", F.col("item.amount")),
        models["dim_currency_rate"],
    )

    event_cols = ("mongo_id", "order_id", "received_at", "order_date", "ip")
    events_df = materialize(
        lines_df.groupBy(*event_cols, "index", "line_total_usd")
        .agg(revenue("delivered"))
        .groupBy(*event_cols)
        .agg(revenue("submitted"), F.sum("delivered").alias("delivered"))
    )
    first_events_df = first_per_key(
        events_df, ["order_id"], ["received_at", "mongo_id"]
    )
    with_location_df = events_df.join(
        models["stg_ip_locations"], F.col("ip") == F.col("ip_address"), "left"
    )
    net_df = first_events_df.selectExpr("order_date", "submitted AS net")
    booked_df = with_location_df.selectExpr("order_date", "delivered AS booked")
    monthly_df = (
        union_all([events_df, net_df, booked_df])
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("net", "submitted", "delivered", "booked")
            )
        )
    )
    return monthly_df.select(
        "month",
        F.col("booked").alias("booked_usd"),
        F.col("net").alias("net_usd"),
        difference("submitted", "net").alias("resubmitted_usd"),
        difference("delivered", "submitted").alias("redelivered_usd"),
        difference("booked", "delivered").alias("repeated_address_usd"),
    )
