"""Data quality check definitions for the warehouse. Declare new checks here."""

from collections.abc import Iterable

from tillhouse.models.registry import MODELS, select_models
from tillhouse.quality.checks import (
    CHECK_TYPES,
    WARN,
    Check,
    accepted_values,
    expression,
    not_null,
    relationships,
    unique,
)

# Accepted currencies for catalog prices.
CATALOG_CURRENCIES = ("EUR", "USD", "BGN", "GBP", "TRY", "PLN")

_STAGING_CHECKS = (
    *not_null(
        "stg_sales_orders",
        "mongo_id",
        "order_id",
        "user_id",
        "product_id",
        "order_date",
        "event_ts",
    ),
    *not_null("stg_sales_orders", "quantity", "price_original", "currency_code"),
    *expression("stg_sales_orders", "quantity", must_be="> 0"),
    *expression("stg_sales_orders", "price_original", must_be=">= 0"),
    *not_null("stg_products", "product_id", "product_name"),
    *not_null(
        "stg_products", "min_price_original", "max_price_original", "price_currency"
    ),
    *unique("stg_products", "product_id"),
    *expression(
        "stg_products", "min_price_original", "max_price_original", must_be=">= 0"
    ),
    *accepted_values("stg_products", "price_currency", CATALOG_CURRENCIES),
    *not_null("stg_ip_locations", "ip_address", "location_key", "country_name"),
)

_DIMENSION_CHECKS = (
    *not_null(
        "dim_date", "date_key", "date_day", "year", "quarter", "month", "day_of_week"
    ),
    *unique("dim_date", "date_key", "date_day"),
    *expression("dim_date", "year", must_be="BETWEEN 2020 AND 2030"),
    *expression("dim_date", "quarter", must_be="BETWEEN 1 AND 4"),
    *expression("dim_date", "month", must_be="BETWEEN 1 AND 12"),
    *expression("dim_date", "day_of_week", must_be="BETWEEN 1 AND 7"),
    *not_null(
        "dim_product",
        "product_key",
        "product_id",
        "product_name",
        "min_price",
        "max_price",
    ),
    *unique("dim_product", "product_key", "product_id"),
    *expression("dim_product", "min_price", must_be=">= 0"),
    *expression("dim_product", "max_price", must_be=">= min_price"),
    *not_null("dim_customer", "user_id"),
    *unique("dim_customer", "user_id"),
    *not_null("dim_store", "store_id", "store_name"),
    *unique("dim_store", "store_id"),
    *not_null("dim_location", "location_key", "country_name"),
    *unique("dim_location", "location_key"),
    *not_null("dim_currency_rate", "currency_code", "exchange_rate_to_usd"),
    *unique("dim_currency_rate", "currency_code"),
    *expression("dim_currency_rate", "exchange_rate_to_usd", must_be="> 0"),
)

_FACT_CHECKS = (
    *not_null(
        "fact_sales_order",
        "sales_order_item_key",
        "order_id",
        "order_date",
        "is_paypal",
    ),
    *not_null(
        "fact_sales_order",
        "date_key",
        "product_key",
        "user_id",
        "store_id",
        "currency_code",
    ),
    *not_null(
        "fact_sales_order", "quantity", "price_original", "price_usd", "line_total_usd"
    ),
    *expression("fact_sales_order", "quantity", must_be="> 0"),
    *expression(
        "fact_sales_order",
        "price_original",
        "price_usd",
        "line_total_usd",
        must_be=">= 0",
    ),
    *expression("fact_sales_order", "is_paypal", must_be="IN (true, false)"),
    *relationships("fact_sales_order", "date_key", "dim_date"),
    # Discontinued products are expected to be missing from the catalog, so this check only warns.
    *relationships("fact_sales_order", "product_key", "dim_product", severity=WARN),
    *relationships("fact_sales_order", "user_id", "dim_customer"),
    *relationships("fact_sales_order", "store_id", "dim_store"),
    *relationships("fact_sales_order", "location_key", "dim_location"),
    *relationships("fact_sales_order", "currency_code", "dim_currency_rate"),
)

CHECKS = (*_STAGING_CHECKS, *_DIMENSION_CHECKS, *_FACT_CHECKS)


def select_checks(
    models: Iterable[str] = MODELS, check_types: Iterable[str] = CHECK_TYPES
) -> list[Check]:
    """Return the declared checks of the given types for the given models or layers."""
    selected_models = select_models(models)
    selected_types = set(check_types)
    if unknown_types := selected_types.difference(CHECK_TYPES):
        raise ValueError(
            f"Unknown check types {sorted(unknown_types)}; choose from {', '.join(CHECK_TYPES)}"
        )
    return [
        check
        for check in CHECKS
        if check.model in selected_models and check.check_type in selected_types
    ]
