"""User-facing descriptions of the warehouse models and their columns."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import select_with_comments

MODEL_DESCRIPTIONS = {
    "stg_sales_orders": "One row per usable cart item of a completed checkout; events delivered twice appear twice.",
    "stg_products": "One cleaned row per scraped product, and a stand-in with the id -1.",
    "stg_ip_locations": "One row per listing of a network address, with the place where it was found.",
    "dim_date": "One row per day of the reporting calendar.",
    "dim_product": "One row per catalog product, under a key that depends only on its id.",
    "dim_customer": "One row per account or guest device that has ordered, with its latest contact details.",
    "dim_store": "One row per storefront that has sold.",
    "dim_location": "One row per distinct country, region and city.",
    "dim_currency_rate": "One row per currency, with the single rate that converts sales of any day.",
    "fact_sales_order": "One row per order line and listing of its address, with amounts in US dollars.",
    "mart_sales": "Every fact row with the attributes of all six dimensions, so that reports need no joins.",
}

_COLUMN_DESCRIPTIONS = {
    "category": "Merchandise category of the product, such as Rings.",
    "city_name": "City that the address lookup gave.",
    "collection": "Design line to which the product belongs.",
    "country": "Country that the storefront serves.",
    "country_name": "Country that the address lookup gave; a dash marks a failed lookup.",
    "currency_code": "ISO code of the currency. In sales an unlisted label gives USD, and one meaning free gives null.",
    "currency_name": "Name of the currency on the rate sheet.",
    "current_url": "Page on which the checkout happened, if it is an http or https address.",
    "date_day": "The calendar day.",
    "date_key": "The day as the text yyyyMMdd, which links to dim_date.",
    "day": "Day of the month, from 1.",
    "day_name": "English name of the weekday.",
    "day_of_week": "Weekday from 1 for Sunday to 7 for Saturday.",
    "days_since_first_order": "Days from the customer's first order to this one.",
    "device_id": "Browser or app install of the customer's latest order.",
    "effective_date": "Day on which the rate was entered; it does not limit where the rate applies.",
    "email": "E-mail address given with the customer's latest order, as typed.",
    "event_collection": "Kind of tracker event, always a completed checkout.",
    "event_ts": "Time of the checkout by the device's clock.",
    "exchange_rate_to_usd": "US dollars per unit of the currency.",
    "first_order_date": "UTC day of the customer's earliest order.",
    "gender": "Audience for which the product is offered.",
    "ip_address": "Network address as text, IPv4 or IPv6.",
    "is_first_order": "Whether the order was placed on the customer's first day of ordering.",
    "is_free_item": "Whether the item cost nothing, as gifts and samples do.",
    "is_paypal": "Always false, since the tracker does not record the way of payment.",
    "is_unknown_product": "Whether the catalog lacks the product.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "last_event_ts": "Bookkeeping for loads: time of the event that gave the contact details.",
    "last_mongo_id": "Bookkeeping for loads: id of the event that gave the contact details.",
    "line_total_usd": "Revenue of the line in US dollars: unit price times rate times quantity.",
    "location_key": "Hash of country, region and city, which links to dim_location.",
    "max_price": "Price of the dearest variant, in the catalog's currency; 0 if the page showed none.",
    "min_price": "Price of the cheapest variant, in the catalog's currency; 0 if the page showed none.",
    "mongo_id": "Id of the tracker event; repeated deliveries of an event share it.",
    "month": "Month of the year, from 1.",
    "month_name": "English name of the month.",
    "order_date": "UTC day of the checkout; null if the event has no usable time.",
    "order_id": "Order number; a reloaded checkout page sends it again.",
    "price_currency": "Currency of the catalog prices, as told by their symbol.",
    "price_original": "Price of one piece as the storefront showed it, in the line's own currency.",
    "price_usd": "Price of one piece in US dollars; a currency without a rate is converted at 1.",
    "product_id": "Number of the product in the shop.",
    "product_key": "Hash of the product id, which links to dim_product; sales of unknown products have -1.",
    "product_name": "Title of the product page.",
    "product_type": "Kind of article, as the product page names it.",
    "quantity": "Number of pieces ordered.",
    "quarter": "Quarter of the year, from 1.",
    "referrer_url": "Page visited before the checkout, if it is an http or https address.",
    "region_name": "Region that the address lookup gave.",
    "sales_order_item_key": "Hash of event and product; repeated events, cart entries and addresses share it.",
    "sku": "Stock-keeping code, or UNKNOWN.",
    "store_domain": "Host name of the storefront.",
    "store_id": "Id of the storefront, as text.",
    "store_name": "Label of the storefront for reports.",
    "total_orders": "Number of distinct orders that the customer has ever placed.",
    "unit_price_usd": "price_usd divided by the quantity once more, kept for old dashboards; prefer price_usd.",
    "user_agent": "Browser text of the customer's latest order.",
    "user_id": "The customer's account or, for a guest, their device.",
    "year": "Calendar year.",
}

# Maps each column alias to its source column.
_COLUMN_ALIASES = {
    "customer_city": "city_name",
    "customer_country": "country_name",
    "customer_first_order_date": "first_order_date",
    "customer_lifetime_orders": "total_orders",
    "customer_region": "region_name",
    "max_price_original": "max_price",
    "min_price_original": "min_price",
    "order_day": "day",
    "order_month": "month",
    "order_month_name": "month_name",
    "order_quarter": "quarter",
    "order_year": "year",
    "product_currency": "price_currency",
    "product_max_price": "max_price",
    "product_min_price": "min_price",
    "store_country": "country",
}

# Overrides for columns that have a different meaning in a specific model.
_MODEL_COLUMN_DESCRIPTIONS = {
    (
        "stg_sales_orders",
        "device_id",
    ): "Browser or app install from which the order was placed.",
    ("stg_sales_orders", "email"): "E-mail address given with the order, as typed.",
    ("stg_sales_orders", "user_agent"): "Browser text sent with the order.",
}


def describe_column(model: str, column: str) -> str | None:
    return _MODEL_COLUMN_DESCRIPTIONS.get((model, column)) or _COLUMN_DESCRIPTIONS.get(
        _COLUMN_ALIASES.get(column, column)
    )


def with_column_descriptions(model: str, df: DataFrame) -> DataFrame:
    """Attach the descriptions as column comments, which are preserved in both views and Parquet files."""
    return select_with_comments(
        df, {column: describe_column(model, column) for column in df.columns}
    )
