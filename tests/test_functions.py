import hashlib
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.making import to_epoch_seconds, make_df
from tillhouse.functions import money
from tillhouse.functions.keys import KEY_NULL_PLACEHOLDER, hash_key, whole_number
from tillhouse.functions.prices import (
    PriceParsingOptions,
    displayed_currency,
    parse_price,
    price_format,
)
from tillhouse.functions.text import normal_email, url_host, web_url
from tillhouse.functions.times import date_key, event_time, utc_date, utc_hour

VALUE = "value"


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function to values and maps each input to its result."""

    def apply(column_fn, values, data_type="string") -> dict:
        df = make_df(spark, [(value,) for value in values], f"{VALUE} {data_type}")
        return dict(
            collect_rows(df.select(VALUE, column_fn(F.col(VALUE)).alias("result")))
        )

    return apply


def round_half_up(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def test_parse_price_handles_regional_formats(applied):
    prices = {
        "1.234,56": 1234.56,
        "$1,234.56": 1234.56,
        "CHF '47'000": 47000,
        "1\N{NO-BREAK SPACE}234,5": 1234.5,
        "199": 199,
        "1.480": 1480,
        "€0,00": 0,
        ",5": 0.5,
        "-5,00": 5,
        "19,90 €": 1990,
        "47,00\n": 4700,
    }
    assert applied(parse_price, prices) == prices


def test_unparseable_prices_return_null(applied):
    invalid_prices = [
        None,
        "",
        " ",
        "\t",
        "Free",
        "1,234,56",
        "1.234.56",
        "٣٤٥",
        "４２０",
    ]
    assert set(applied(parse_price, invalid_prices).values()) == {None}
    assert set(applied(price_format, invalid_prices).values()) == {"unreadable"}


def test_price_format_detects_decimal_separator(applied):
    formats = {
        "1.234,5": "comma",
        "1,234.50": "period",
        "1.234": "plain",
        "1,50 €": "plain",
    }
    assert applied(price_format, formats) == formats


def test_parse_price_applies_free_as_zero_and_strip_suffix(applied):
    options = PriceParsingOptions(free_as_zero=True, strip_suffix=True)
    prices = {" FREE ": 0, "19,90 €": 19.9, "47,00\n": 47, "on request": None}
    assert applied(lambda col: parse_price(col, options), prices) == prices


def test_strict_price_parsing_rejects_non_numeric_text_but_allows_blanks(
    spark, applied
):
    options = PriceParsingOptions(strict=True)
    assert applied(lambda col: parse_price(col, options), [None, "\t", "5"]) == {
        None: None,
        "\t": None,
        "5": 5,
    }
    with pytest.raises(PySparkException, match="Unreadable price: Free"):
        make_df(spark, [("Free",)], "price string").select(
            parse_price(F.col("price"), options)
        ).collect()


def test_displayed_currency_detects_usd_and_defaults_to_eur(applied):
    currencies = {
        "$5": "USD",
        "5 €": "EUR",
        "$5 or 5 €": "EUR",
        "£5": "EUR",
        None: "EUR",
    }
    assert applied(displayed_currency, currencies) == currencies


def test_whole_number_parses_only_valid_bigints(applied):
    valid_cases = {
        "007": 7,
        " +7 ": 7,
        "-1": -1,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        [str(2**63), "7.0", "\t7", "7\n", "1e3", "٧", "", None]
    )
    assert (
        applied(whole_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_hash_key_matches_md5_prefix(spark):
    df = make_df(spark, [("Südmark", None, -12)], "a string, b string, c bigint")
    digest = hashlib.md5(f"Südmark-{KEY_NULL_PLACEHOLDER}--12".encode()).hexdigest()
    assert df.select(hash_key("a", "b", "c")).first()[0] == int(digest[:15], 16)


def test_utc_date_supports_only_years_1_to_9999(applied):
    dates = {
        to_epoch_seconds("2024-02-29 23:59:59"): date(2024, 2, 29),
        -1: date(1969, 12, 31),
        to_epoch_seconds("0001-01-01"): date(1, 1, 1),
        to_epoch_seconds("0001-01-01") - 1: None,
        to_epoch_seconds("9999-12-31 23:59:59") + 1: None,
        2**62: None,
    }
    assert (
        applied(
            lambda epoch_seconds: utc_date(event_time(epoch_seconds)), dates, "bigint"
        )
        == dates
    )


def test_utc_hour_truncates_to_start_of_hour(applied):
    hours = {
        to_epoch_seconds("2023-03-01 12:59:59"): datetime(2023, 3, 1, 12),
        -1: datetime(1969, 12, 31, 23),
    }
    assert (
        applied(
            lambda epoch_seconds: utc_hour(event_time(epoch_seconds)), hours, "bigint"
        )
        == hours
    )


def test_date_key_uses_yyyymmdd_format(applied):
    keys = {date(2023, 3, 1): "20230301", date(1, 1, 1): "00010101", None: None}
    assert applied(date_key, keys, "date") == keys


def test_url_parsing_and_email_normalization(applied):
    urls = {"http://a": "http://a", "HTTP://a": None, "app://a": None}
    assert applied(web_url, urls) == urls
    hosts = {
        "https://Seek.Example:8/x": "seek.example",
        "http://Ärzte.example#a": "Ärzte.example",
        "https:///x": None,
    }
    assert applied(url_host, hosts) == hosts
    assert applied(normal_email, [" ÄDA@Mail.example "]) == {
        " ÄDA@Mail.example ": "Äda@mail.example"
    }


def test_usd_conversion_is_exact_and_returns_null_on_overflow(spark):
    rng = random.Random(1)
    rows = [
        (Decimal("0.10"), Decimal("0.000000005"), 1),
        (Decimal("0.01"), Decimal("0.000000049"), 1),
    ]
    with localcontext(prec=100):
        for _ in range(500):
            price = Decimal(rng.randrange(10 ** rng.randint(1, 31))).scaleb(-2)
            rate = Decimal(rng.randrange(10 ** rng.randint(1, 20))).scaleb(-9)
            rows.append(
                (price, rate * rng.choice([1, 1, -1]), rng.choice([1, 3, 10**6, 2**62]))
            )
        exact_amounts = [
            round_half_up(price * rate * quantity, 9) for price, rate, quantity in rows
        ]
    amounts_df = make_df(
        spark, rows, f"p {money.MONEY_TYPE}, r {money.MONEY_TYPE}, q bigint"
    ).select(money.to_usd("p", "r", "q"))
    assert [row[0] for row in collect_rows(amounts_df)] == [
        amount if abs(amount) < 10**29 else None for amount in exact_amounts
    ]


def test_ratios_are_rounded_only_once(spark):
    pairs = [
        ("1", "8"),
        ("-1", "8"),
        ("0.014999999", "3"),
        ("0.015", "3"),
        ("2", "3"),
        ("1e25", "4"),
        ("0", "5"),
    ]
    rows = [(Decimal(a), Decimal(b)) for a, b in pairs]
    df = make_df(
        spark,
        [*rows, (Decimal(1), Decimal(0)), (Decimal(1), None)],
        f"a {money.MONEY_TYPE}, b {money.MONEY_TYPE}",
    )
    results = collect_rows(
        df.select(
            money.rounded_ratio("a", "b").alias("ratio"), money.percentage("a", "b")
        )
    )
    with localcontext(prec=100):
        assert (
            results
            == [
                (round_half_up(a / b, 2), round_half_up(100 * a / b, 2))
                for a, b in rows
            ]
            + [(None, None)] * 2
        )


def test_difference_preserves_nine_decimal_places(spark):
    df = make_df(
        spark,
        [(Decimal("1.000000003"), Decimal("0.000000001"))],
        f"a {money.MONEY_TYPE}, b {money.MONEY_TYPE}",
    )
    assert df.select(money.difference("a", "b")).first()[0] == Decimal("1.000000002")
