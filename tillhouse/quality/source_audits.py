"""Profile the raw sources and audit how staging parses them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from tillhouse.functions.money import percentage, ratio
from tillhouse.functions.prices import PriceParsingOptions, parse_price, price_format
from tillhouse.models.options import ModelOptions
from tillhouse.models.staging import cart_items, explode_cart_items, with_currency_code
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import with_global_totals
from tillhouse.reports.measures import count_orders


def profile_raw_prices(
    events: DataFrame, price_options: PriceParsingOptions
) -> DataFrame:
    """Return the format, parsed value and frequency of each price string in order carts, parsing each only once."""
    price_text = F.col("price_text")
    price_counts = (
        explode_cart_items(events)
        .groupBy(F.col("item.price").alias("price_text"))
        .count()
    )
    return price_counts.select(
        price_text,
        price_format(price_text, price_options).alias("price_format"),
        parse_price(price_text, price_options).alias("parsed_price"),
        F.col("count").alias("cart_items"),
    )


def profile_zero_prices(
    events: DataFrame, price_options: PriceParsingOptions
) -> DataFrame:
    """Count zero-priced items by raw price string, with each string's share of those items."""
    free_items = cart_items(events, price_options).filter("price_original = 0")
    price_counts = free_items.groupBy(F.col("item.price").alias("price_text")).agg(
        F.count("*").alias("cart_items"), count_orders()
    )
    return (
        with_global_totals(price_counts, total=F.sum("cart_items"))
        .withColumn("share", ratio("cart_items", "total"))
        .drop("total")
    )


def currency_labels(
    events: DataFrame, labels: DataFrame, rates: DataFrame, options: ModelOptions
) -> DataFrame:
    """Return each currency label in order carts, its mapped code, and whether that code has an exchange rate."""
    by_label = explode_cart_items(events).groupBy(
        F.col("item.currency").alias("currency_label")
    )
    label_counts = by_label.agg(
        F.count("*").alias("cart_items"), F.count_distinct("store_id").alias("stores")
    )
    return (
        with_currency_code(label_counts, F.col("currency_label"), labels, options)
        .join(
            rates.selectExpr("currency_code", "true AS has_rate"),
            "currency_code",
            "left",
        )
        .fillna({"has_rate": False})
        .select(
            "currency_label",
            "is_listed",
            "currency_code",
            "has_rate",
            "cart_items",
            "stores",
        )
    )


def profile_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and empty values in every column, scanning each table once."""

    def build_counts_expr(field: StructField) -> str:
        empty_predicates = {
            StringType: f"{field.name} = ''",
            ArrayType: f"size({field.name}) = 0",
        }
        return f"""struct(
            '{field.name}' AS column_name,
            count(*) AS total_rows,
            count_if({field.name} IS NULL) AS null_rows,
            count_if({empty_predicates.get(type(field.dataType), "false")}) AS empty_rows
        )"""

    profiles = [
        df.selectExpr(
            f"array({', '.join(map(build_counts_expr, df.schema))}) AS counters"
        ).selectExpr(f"'{name}' AS source_table", "inline(counters)")
        for name, df in tables.items()
    ]
    return union_all(profiles).withColumn(
        "filled_pct", percentage("total_rows - null_rows", "total_rows")
    )
