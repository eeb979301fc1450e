"""The sales fact table: one row per order line, with dimension keys and USD amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT, hash_key
from tillhouse.functions.money import MONEY_TYPE, to_usd
from tillhouse.functions.times import date_key
from tillhouse.operators.days import DaySlices, LookupFn, left_join

COLUMNS = (
    "sales_order_item_key",
    "date_key",
    "product_key",
    "user_id",
    "store_id",
    "location_key",
    "order_id",
    "ip_address",
    "order_date",
    "quantity",
    "price_original",
    "currency_code",
    "price_usd",
    "line_total_usd",
    "is_paypal",
    "event_ts",
)

ITEM_KEY_COLUMNS = ("mongo_id", "product_id")

# The item key is a 60-bit hash that can collide across billions of lines; adding order_id disambiguates it.
LINE_KEY_COLUMNS = ["sales_order_item_key", "order_id"]


def slice_by_day(order_lines: DataFrame) -> DaySlices:
    """Partition order lines from any layer by day. A checkout's lines are colocated because they share most keys."""
    return DaySlices(order_lines, "order_date", ["order_id", "event_ts"])


def with_usd_amounts(order_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``price_usd``, ``line_total_usd`` and ``has_rate``. Currencies with no exchange rate are treated as USD."""
    rate = "coalesce(exchange_rate_to_usd, 1)"
    amount_columns = {
        "has_rate": F.isnotnull("exchange_rate_to_usd"),
        "price_usd": to_usd("price_original", rate),
        "line_total_usd": to_usd("price_original", rate, "quantity"),
    }
    return (
        order_lines.withColumn(
            "price_original", F.col("price_original").try_cast(MONEY_TYPE)
        )
        .join(
            rates.select("currency_code", "exchange_rate_to_usd"),
            "currency_code",
            "left",
        )
        .withColumns(amount_columns)
        .drop("exchange_rate_to_usd")
    )


def build_sales_fact(
    order_lines: DataFrame,
    products: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
    *extra_columns: str
) -> DataFrame:
    """Build fact rows from staged order lines, passing through any ``extra_columns``.

    No lines are dropped: products missing from the catalog get product key -1, and unmatched IP addresses get a null
    location key. A line fans out to multiple rows if its IP address appears more than once in ``ip_locations``.
    """
    return _with_location_and_date_keys(
        _with_keys(with_usd_amounts(order_lines, rates), products),
        ip_locations,
        left_join,
        *extra_columns
    )


def build_sales_fact_by_day(
    order_lines: DataFrame,
    products: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Like :func:`build_sales_fact`, but partition persisted lines by day before adding locations and USD amounts."""
    slices = slice_by_day(_with_keys(order_lines, products))
    fact_df = _with_location_and_date_keys(
        with_usd_amounts(slices.rows, F.broadcast(rates)), ip_locations, slices.look_up
    )
    # Keeping an order's lines adjacent improves compression in the table and in downstream shuffles.
    return fact_df.sortWithinPartitions("order_date", "event_ts", "order_id")


def _with_keys(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    key_columns = {
        "sales_order_item_key": hash_key(*ITEM_KEY_COLUMNS),
        "product_key": F.coalesce("product_key", F.lit(UNKNOWN_PRODUCT)),
    }
    return order_lines.join(
        products.select("product_id", "product_key"), "product_id", "left"
    ).withColumns(key_columns)


def _with_location_and_date_keys(
    order_lines: DataFrame,
    ip_locations: DataFrame,
    look_up: LookupFn,
    *extra_columns: str
) -> DataFrame:
    joined_df = look_up(
        order_lines, ip_locations.select("ip_address", "location_key"), "ip_address"
    )
    return joined_df.withColumn("date_key", date_key(F.col("order_date"))).selectExpr(
        *COLUMNS, *extra_columns
    )


def unknown_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct :data:`LINE_KEY_COLUMNS`, ``product_id`` and date of staged lines with no catalog match."""
    unmatched_df = order_lines.join(products, "product_id", "left_anti")
    keyed_df = unmatched_df.withColumn(
        "sales_order_item_key", hash_key(*ITEM_KEY_COLUMNS)
    )
    return keyed_df.select(*LINE_KEY_COLUMNS, "product_id", "order_date").distinct()
