"""Parsing of localized storefront prices such as ``1.234,56``, ``$1,234.56`` and ``CHF 47'000``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that storefronts show in place of a price of zero, in lower case.
FREE_WORDS = ("free", "gratis", "ucretsiz")


@dataclass(frozen=True)
class PriceParsingOptions:
    """Options that override the default price parsing behavior."""

    strict: bool = False
    """Fail the job on a non-blank price that cannot be parsed, instead of rejecting the item."""

    free_as_zero: bool = False
    """Parse words such as ``Free`` as 0."""

    strip_suffix: bool = False
    """Strip everything after the last digit, so that ``19,90 €`` parses as 19.90 rather than 1990."""


def detect_decimal_separator(text: Column) -> Column:
    """Return the comma or period followed by one or two digits at the end of the text, or an empty string."""
    return F.regexp_extract(text, r"([.,])[0-9]{1,2}\z", 1)


def _extract_numeric_part(text: Column, rules: PriceParsingOptions) -> Column:
    return F.regexp_replace(text, r"[^0-9]+\z", "") if rules.strip_suffix else text


def parse_price(
    text: Column, rules: PriceParsingOptions = PriceParsingOptions()
) -> Column:
    """Parse a price string, returning null if it has no ASCII digits or multiple decimal separators.

    Only digits and the decimal separator are used. Signs, symbols and thousands separators are ignored, so
    ``1.480`` parses as 1480 and ``-5,00`` as 5.
    """
    numeric_part = _extract_numeric_part(text, rules)
    separator = detect_decimal_separator(numeric_part)
    cleaned_text = F.regexp_replace(numeric_part, "[^0-9.,]+", "")
    price = (
        F.when(separator == ",", F.translate(cleaned_text, ",.", "."))
        .when(separator == ".", F.translate(cleaned_text, ",", ""))
        .otherwise(F.translate(cleaned_text, ",.", ""))
        .try_cast("double")
    )
    if rules.free_as_zero:
        price = F.when(F.lower(F.trim(text)).isin(*FREE_WORDS), 0.0).otherwise(price)
    if rules.strict:
        parse_error = F.raise_error(F.concat(F.lit("Unreadable price: "), text))
        price = F.coalesce(price, F.when(text.rlike(r"(?U)\S"), parse_error))
    return price


def price_format(
    text: Column, rules: PriceParsingOptions = PriceParsingOptions()
) -> Column:
    """Return the format that :func:`parse_price` detects: ``comma``, ``period``, ``plain`` or ``unreadable``."""
    separator = detect_decimal_separator(_extract_numeric_part(text, rules))
    return (
        F.when(parse_price(text, rules).isNull(), "unreadable")
        .when(separator == ",", "comma")
        .when(separator == ".", "period")
        .otherwise("plain")
    )


def displayed_currency(price_text: Column) -> Column:
    """Infer the currency of a catalog price: USD if it has a dollar sign and no euro sign, otherwise EUR."""
    return F.when(
        price_text.contains("$") & ~price_text.contains("€"), "USD"
    ).otherwise("EUR")
