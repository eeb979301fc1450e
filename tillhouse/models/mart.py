"""The sales mart: fact rows denormalized with their dimension attributes, so reports need no joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT
from tillhouse.models.dimensions import CONTACT_COLUMNS, store_name
from tillhouse.models.fact import slice_by_day
from tillhouse.operators.days import LookupFn, left_join

DAY_COLUMN = "order_date"

CLUSTER_COLUMNS = ("customer_country", "category")
"""Dashboard filter columns. Each daily partition is sorted by these to enable data skipping."""

COLUMNS = """
    sales_order_item_key order_id ip_address event_ts
    order_date date_key order_year order_quarter order_month order_month_name order_day
    day_of_week day_name is_weekend
    product_key product_id product_name sku collection product_type category gender
    product_min_price product_max_price product_currency
    user_id email device_id user_agent customer_first_order_date customer_lifetime_orders
    is_first_order days_since_first_order
    store_id store_name store_domain store_country
    location_key customer_country customer_region customer_city
    currency_code exchange_rate_to_usd
    quantity price_original price_usd line_total_usd unit_price_usd
    is_paypal is_unknown_product is_free_item
""".split()

CUSTOMER_ATTRIBUTES = (
    *CONTACT_COLUMNS,
    "customer_first_order_date",
    "customer_lifetime_orders",
)
PRODUCT_ATTRIBUTES = tuple(
    COLUMNS[COLUMNS.index("product_id") : COLUMNS.index("user_id")]
)


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the customer dimension's attributes and rename them to match the mart schema."""
    attributes = customers.select(
        "user_id", *CONTACT_COLUMNS, "first_order_date", "total_orders"
    )
    return attributes.toDF("user_id", *CUSTOMER_ATTRIBUTES)


def with_customer(
    rows: DataFrame, customers: DataFrame, look_up: LookupFn = left_join
) -> DataFrame:
    """Join the current customer attributes onto ``rows``, replacing any existing values.

    ``is_first_order`` is true for every order placed on the customer's first order date.
    """
    tenure_columns = {
        "is_first_order": F.expr(
            "coalesce(order_date = customer_first_order_date, false)"
        ),
        "days_since_first_order": F.datediff("order_date", "customer_first_order_date"),
    }
    return look_up(
        rows.drop(*CUSTOMER_ATTRIBUTES),
        select_customer_attributes(customers),
        "user_id",
    ).withColumns(tenure_columns)


def _with_date(rows: DataFrame, calendar: DataFrame, look_up: LookupFn) -> DataFrame:
    """Join the date dimension. Sales outside its range keep ``order_date`` but get a null ``date_key`` and attributes."""
    renames = {
        part: f"order_{part}"
        for part in ("year", "quarter", "month", "month_name", "day")
    }
    days = calendar.withColumnsRenamed({"date_day": "order_date", **renames})
    return look_up(rows.drop("date_key"), days, "order_date")


def _with_rate(rows: DataFrame, rates: DataFrame, look_up: LookupFn) -> DataFrame:
    return look_up(
        rows, rates.select("currency_code", "exchange_rate_to_usd"), "currency_code"
    )


def _with_store(rows: DataFrame, stores: DataFrame, look_up: LookupFn) -> DataFrame:
    attributes = stores.selectExpr(
        "store_id", "store_domain", "country AS store_country"
    )
    return look_up(rows, attributes, "store_id").withColumn("store_name", store_name())


def _with_location(
    rows: DataFrame, locations: DataFrame, look_up: LookupFn
) -> DataFrame:
    renames = {
        f"{part}_name": f"customer_{part}" for part in ("country", "region", "city")
    }
    return look_up(rows, locations.withColumnsRenamed(renames), "location_key")


def _with_product(rows: DataFrame, products: DataFrame, look_up: LookupFn) -> DataFrame:
    renames = {
        "min_price": "product_min_price",
        "max_price": "product_max_price",
        "price_currency": "product_currency",
    }
    return look_up(rows, products.withColumnsRenamed(renames), "product_key")


# Dimensions that may be too large to broadcast are joined first, while the shuffled rows are still narrow.
_DIMENSION_JOINS = {
    "dim_product": _with_product,
    "dim_customer": with_customer,
    "dim_location": _with_location,
    "dim_store": _with_store,
    "dim_date": _with_date,
    "dim_currency_rate": _with_rate,
}

DIMENSIONS = tuple(_DIMENSION_JOINS)
# These dimensions do not grow with sales volume, so they are safe to broadcast.
_BOUNDED_DIMENSIONS = ("dim_date", "dim_currency_rate")


def build_sales_mart(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join fact rows to the given dimensions. With all six, the result has every column in :data:`COLUMNS`.

    ``unit_price_usd`` divides ``price_usd`` by the quantity even though it is already a unit price. Existing
    dashboards depend on that definition; use ``price_usd`` for the actual unit price.
    """
    return _join_dimensions(fact_df, dimensions, left_join)


def build_sales_mart_by_day(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Like :func:`build_sales_mart`, but partition a persisted fact table by day first to avoid shuffling wide rows."""
    slices = slice_by_day(fact_df)
    tables = {
        name: F.broadcast(table) if name in _BOUNDED_DIMENSIONS else table
        for name, table in dimensions.items()
    }
    return _join_dimensions(slices.rows, tables, slices.look_up)


def _join_dimensions(
    rows: DataFrame, dimensions: Mapping[str, DataFrame], look_up: LookupFn
) -> DataFrame:
    for name, join_fn in _DIMENSION_JOINS.items():
        if name in dimensions:
            rows = join_fn(
                rows,
                dimensions[name],
                left_join if name in _BOUNDED_DIMENSIONS else look_up,
            )
    derived_columns = {
        "unit_price_usd": "try_divide(price_usd, quantity)",
        "is_unknown_product": f"product_key = {UNKNOWN_PRODUCT}",
        "is_free_item": "price_original <=> 0",
    }
    rows = rows.withColumns(
        {name: F.expr(expr) for name, expr in derived_columns.items()}
    )
    available_columns = set(rows.columns)
    return rows.selectExpr(*(name for name in COLUMNS if name in available_columns))
