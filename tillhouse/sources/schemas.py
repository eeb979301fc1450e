"""Explicit schemas for the raw inputs. Nothing is inferred, so schema drift fails instead of giving wrong results."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INTEGER = LongType()
_RATE = DecimalType(38, 9)


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CART_ITEM_SCHEMA = _record(
    product_id=_TEXT, price=_TEXT, amount=_INTEGER, currency=_TEXT
)

TRACKER_EVENT_SCHEMA = _record(
    mongo_id=_TEXT,
    order_id=_TEXT,
    device_id=_TEXT,
    user_id_db=_TEXT,
    email_address=_TEXT,
    ip=_TEXT,
    store_id=_TEXT,
    time_stamp=_INTEGER,
    collection=_TEXT,
    user_agent=_TEXT,
    current_url=_TEXT,
    referrer_url=_TEXT,
    cart_products=ArrayType(CART_ITEM_SCHEMA),
)

_PRODUCT_PAGE_SCHEMA = _record(
    product_id=_TEXT,
    product_name=_TEXT,
    sku=_TEXT,
    collection=_TEXT,
    product_type=_TEXT,
    category=_TEXT,
    gender=_TEXT,
    price=DoubleType(),
    min_price=DoubleType(),
    max_price=DoubleType(),
    min_price_format=_TEXT,
)

SOURCE_SCHEMAS = {
    "raw_events": StructType(
        [*TRACKER_EVENT_SCHEMA, StructField("received_at", TimestampType())]
    ),
    "event_export_lines": _record(line_id=_INTEGER, file_name=_TEXT, json_text=_TEXT),
    "raw_ip_locations": _record(ip=_TEXT, country_long=_TEXT, region=_TEXT, city=_TEXT),
    "raw_products": _PRODUCT_PAGE_SCHEMA,
    "product_recrawls": StructType(
        [
            StructField("crawl_id", _INTEGER),
            *_PRODUCT_PAGE_SCHEMA,
            StructField("crawled_at", TimestampType()),
        ]
    ),
    "currency_rates": _record(
        currency_code=_TEXT,
        currency_name=_TEXT,
        exchange_rate_to_usd=_RATE,
        effective_date=DateType(),
    ),
    "currency_rate_history": _record(
        rate_id=_INTEGER,
        currency_code=_TEXT,
        exchange_rate_to_usd=_RATE,
        effective_date=DateType(),
    ),
    "currency_labels": _record(currency_label=_TEXT, currency_code=_TEXT),
    "store_directory": _record(store_id=_TEXT, store_domain=_TEXT, country=_TEXT),
}
