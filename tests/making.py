"""Factories for small source tables used in tests. All people, addresses and products are synthetic."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SOURCE_SCHEMAS

_event_counter = count(1)


def to_epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


NOON = to_epoch_seconds("2023-03-01 12:00")


def make_item(product_id="1", price="10.00", amount=1, currency="$") -> dict:
    return {
        "product_id": product_id,
        "price": price,
        "amount": amount,
        "currency": currency,
    }


def make_event(**overrides) -> dict:
    """Build a valid single-item checkout event with no ingestion delay; ``overrides`` replaces the defaults."""
    event_number = next(_event_counter)
    defaults = {
        "mongo_id": f"{event_number:024x}",
        "order_id": f"order-{event_number}",
        "device_id": "phone",
        "user_id_db": "ada",
        "email_address": "ada@mail.example",
        "ip": "192.0.2.1",
        "store_id": "1",
        "time_stamp": NOON,
        "collection": "checkout_success",
        "user_agent": "Browser/1",
        "cart_products": [make_item()],
    }
    event = defaults | overrides
    return (
        event
        if "received_at" in event
        else event | {"received_at": to_utc_datetime(event["time_stamp"] or NOON)}
    )


def make_product(product_id="1", **overrides) -> dict:
    defaults = {
        "product_name": f"Ring {product_id}",
        "category": "Rings",
        "min_price": 5.0,
        "max_price": 20.0,
    }
    return {"product_id": product_id, **defaults, **overrides}


def make_crawl(
    crawl_id: int, epoch_seconds: int | None, product_id="1", **overrides
) -> dict:
    return make_product(
        product_id,
        crawl_id=crawl_id,
        crawled_at=None if epoch_seconds is None else to_utc_datetime(epoch_seconds),
        **overrides,
    )


def make_rate(code: str, usd_rate: str, **overrides) -> dict:
    return {
        "currency_code": code,
        "exchange_rate_to_usd": Decimal(usd_rate),
        **overrides,
    }


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[table_name]))


def make_source_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def write_sources(source_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet and return the directory path. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SOURCE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def clean_tables(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Return source tables that pass every declared data quality check; ``overrides`` replaces whole tables."""
    tables = {
        "raw_events": [
            make_event(),
            make_event(
                user_id_db="bo",
                time_stamp=NOON + 86_400,
                cart_products=[make_item(currency="€")],
            ),
        ],
        "raw_ip_locations": [
            {
                "ip": "192.0.2.1",
                "country_long": "Norland",
                "region": "East",
                "city": "Aby",
            }
        ],
        "raw_products": [make_product("1")],
        "currency_rates": [make_rate("USD", "1"), make_rate("EUR", "1.1")],
        "currency_labels": [{"currency_label": "€", "currency_code": "EUR"}],
        "store_directory": [
            {
                "store_id": "1",
                "store_domain": "shop1.gems.example",
                "country": "Norland",
            }
        ],
    }
    return tables | overrides


def dirty_tables(seed: int = 1, num_events: int = 500) -> dict[str, list[dict]]:
    """Generate deliberately corrupted source tables. Low cardinality makes ties, duplicates and boundary cases common."""
    rng = random.Random(seed)
    choice = rng.choice
    crawl_times = [
        None,
        *(
            to_utc_datetime(to_epoch_seconds("2023-01-01") + offset)
            for offset in (-86_400, -0.001, 0, 5, 86_400)
        ),
    ]
    rates = [None, Decimal(0), Decimal("1.05"), Decimal("0.123456789"), Decimal("1.2")]
    effective_dates = [
        None,
        date(2022, 6, 1),
        date(2023, 1, 1),
        date(2023, 10, 1),
        date(2023, 10, 2),
    ]
    code_by_label = {
        "€": "EUR",
        "$": "USD",
        "£": "GBP",
        "₫": "VND",
        "Kč": "CZK",
        "Ucretsiz": None,
    }
    return {
        "raw_events": _dirty_events(rng, num_events),
        "raw_ip_locations": _dirty_ip_locations(),
        "raw_products": [_dirty_product_page(rng, 7) for _ in range(30)],
        "product_recrawls": [
            {
                "crawl_id": n,
                "crawled_at": choice(crawl_times),
                **_dirty_product_page(rng, 9),
            }
            for n in range(60)
        ],
        "currency_rates": [
            make_rate(
                "USD",
                "1",
                currency_name=' dollar, "US" ',
                effective_date=date(2023, 12, 1),
            ),
            make_rate("EUR", "1.093456785", currency_name=""),
            make_rate("GBP", "1.27", currency_name="pound\\sterling\nsecond line"),
            make_rate("VND", "0.000000005"),
        ],
        "currency_rate_history": [
            {
                "rate_id": n,
                "currency_code": choice([None, "EUR", "EUR", "CZK", "eur"]),
                "exchange_rate_to_usd": choice(rates),
                "effective_date": choice(effective_dates),
            }
            for n in range(40)
        ],
        "currency_labels": [
            {"currency_label": label, "currency_code": code}
            for label, code in code_by_label.items()
        ],
        "store_directory": [
            {
                "store_id": "7",
                "store_domain": "shop7.gems.example",
                "country": "Norland",
            },
            {"store_id": "1", "store_domain": None, "country": None},
            {
                "store_id": "99",
                "store_domain": "closed.gems.example",
                "country": "Südmark",
            },
        ],
    }


def _dirty_ip_locations() -> list[dict]:
    rows = [
        ("192.0.2.1", "Norland", "East", "Aby"),
        ("192.0.2.1", "Norland", "East", "Aby"),
        ("192.0.2.2", "Norland", None, None),
        ("192.0.2.2", "Südmark", "", "-"),
        # These two locations concatenate to the same string, so their hash keys collide.
        ("192.0.2.3", "Südmark", "Ost-West", "Au"),
        ("192.0.2.4", "Südmark", "Ost", "West-Au"),
        ("192.0.2.5", None, None, None),
        ("2001:db8::1", "-", "-", "-"),
        ("192.0.2.200", "Farland", "North", "Nowhere"),
        (None, "Lostland", "Lost", "Lost"),
    ]
    return [
        dict(zip(("ip", "country_long", "region", "city"), row, strict=True))
        for row in rows
    ]


def _dirty_product_page(rng: random.Random, num_products: int) -> dict:
    choice = rng.choice
    return {
        "product_id": choice(
            [*map(str, range(1, num_products + 1)), "002", " 3 ", "-1", "x", None]
        ),
        "product_name": choice(["Ring", "ring", "Émail", "", None]),
        "sku": choice(["A", None]),
        "collection": choice(["Dawn", None]),
        "product_type": choice(["finger", None]),
        "category": choice(["Rings", "Rings", "Chains", None]),
        "price": choice([None, 0.0, -0.0, 12.0, float("nan")]),
        "min_price": choice([None, 0.0, 11.0, 11.0, -3.0]),
        "max_price": choice([None, 9.0, 31.0, 31.0]),
        "min_price_format": choice([None, "11,00 €", "$11.00", "£11", "$ or €"]),
    }


def _dirty_item(rng: random.Random) -> dict | None:
    choice = rng.choice
    edge_case_ids = [
        "007",
        " 7 ",
        "+7",
        "-1",
        "7\n",
        "\t7",
        "7.0",
        "",
        None,
        "9" * 19,
        "٧",
    ]
    edge_case_prices = [
        "Free",
        "",
        None,
        "1,234,56",
        "19,90 €",
        "-5,00",
        "47,00\n",
        ",5",
        "1'234.5",
        "٣٤٥",
        "1.480",
    ]
    item = make_item(
        choice(edge_case_ids) if rng.random() < 0.15 else str(rng.randint(1, 10)),
        (
            choice(edge_case_prices)
            if rng.random() < 0.2
            else choice(["0", "€0,00", "0.01", "0,10", "1.234,56", "$19.99", "25"])
        ),
        choice([1, 1, 1, 1, 2, 3, 7, 0, -1, None]),
        choice(["€", "€", "$", "£", "₫", "Kč", "Ucretsiz", "GBP", "€ ", None]),
    )
    return None if rng.random() < 0.03 else item


def _dirty_events(rng: random.Random, num_events: int) -> list[dict]:
    choice = rng.choice
    event_dates = "2021-12-05 2022-01-01 2022-12-31 2023-06-30 2023-09-01 2023-10-01 2023-10-31 2023-11-30 2023-12-31"
    edge_case_timestamps = [
        None,
        0,
        -1,
        to_epoch_seconds("2030-12-30"),
        to_epoch_seconds("2030-12-31"),
        -62_135_596_800,
        253_402_300_799,
        253_402_300_800,
    ]
    referrers = [
        "https://Seek.Example/?q=1",
        "http://blog.example:80",
        "https://shop7.gems.example/",
        "https://",
        None,
    ]
    rows = []
    for _ in range(num_events):
        epoch_seconds = to_epoch_seconds(choice(event_dates.split())) + choice(
            [0, 0, 1, 1_800, 3_600, 3_601, 5_402, 86_399, 86_400, 86_401]
        )
        event = make_event(
            mongo_id=f"{rng.getrandbits(96):024x}",
            order_id=choice(
                [None, "", *(str(rng.randint(1, num_events // 3)) for _ in range(10))]
            ),
            device_id=choice(
                ["phone", "phone", "tablet", "", None, f"pc-{rng.randint(1, 40)}"]
            ),
            user_id_db=choice(
                [None, None, None, "", "ada", "ada", "Bo", "é", "ｚ", "😀"]
            ),
            email_address=choice(
                [
                    None,
                    None,
                    "",
                    "ada@mail.example",
                    " ADA@mail.example ",
                    f"{rng.randint(1, 60)}@x",
                ]
            ),
            ip=choice(
                [None, "unknown", "2001:db8::1", *(f"192.0.2.{n}" for n in range(1, 6))]
            ),
            store_id=choice(["7", "7", "7", "07", "1", "", None]),
            time_stamp=(
                choice(edge_case_timestamps) if rng.random() < 0.08 else epoch_seconds
            ),
            collection=choice(
                ["checkout_success"] * 5
                + ["view_product", "add_to_cart", "checkout_start", None]
            ),
            user_agent=choice(["Browser/1", "Browser/1", None]),
            current_url=choice(
                [
                    "https://shop7.gems.example/",
                    "HTTP://loud.example",
                    "app://cart",
                    None,
                ]
            ),
            referrer_url=choice(referrers),
            cart_products=(
                None
                if rng.random() < 0.05
                else [_dirty_item(rng) for _ in range(rng.randint(0, 8))]
            ),
            received_at=to_utc_datetime(
                epoch_seconds
                + choice([0, 0, 0, 2, 86_400, 86_400.001, 40 * 86_400, 400 * 86_400])
            ),
        )
        rows += [event] * choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows
