"""Seed data for manually maintained reference tables that do not exist yet."""

from pyspark.sql import SparkSession

from tillhouse.sources.raw import Sources
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.sheets import write_sheet

# Known storefront labels for each ISO currency code. The last label means "free" and has no code.
KNOWN_CURRENCY_LABELS = {
    "USD": ["$", "$US", "US $", "US$", "USD", "USD $", "dolar", "долл США"],
    "CAD": ["$ CAD", "CAD $", "加元", "加币$"],
    "EUR": ["EUR", "€", "евро", "يورو"],
    "GBP": ["£"],
    "AUD": ["AU $", "AUD $"],
    "NZD": ["NZD $"],
    "CHF": ["CHF", "CHF '", "швейцарских франка", "швейцарских франков"],
    "SEK": ["SEK", "kr", "шведских крон", "瑞典克朗", "، كرونة"],
    "PLN": ["PLN", "zł", "зл", "злотых"],
    "CZK": ["CZK", "Kč"],
    "HUF": ["Ft"],
    "RON": ["RON", "Lei"],
    "BGN": ["BGN", "лв"],
    "HRK": ["kn"],
    "RSD": ["din"],
    "UAH": ["₴"],
    "TRY": ["₺"],
    "ILS": ["דולר"],
    "AED": ["AED", "، درهم"],
    "KWD": ["د ك"],
    "MXN": ["MXN", "MXN $"],
    "BRL": ["R$"],
    "CLP": ["CLP"],
    "COP": ["COP $"],
    "PEN": ["PEN S", "PEN S/"],
    "BOB": ["BOB Bs"],
    "UYU": ["UYU"],
    "CRC": ["CRC ₡"],
    "GTQ": ["GTQ Q"],
    "DOP": ["DOP $"],
    "HNL": ["HNL L"],
    "PYG": ["₲"],
    "SGD": ["SGD $"],
    "HKD": ["HKD $", "港币$"],
    "TWD": ["NT$"],
    "CNY": ["¥", "￥"],
    "KRW": ["₩"],
    "THB": ["฿"],
    "VND": ["VND", "₫"],
    "PHP": ["₱"],
    "INR": ["₹"],
    "IDR": ["Rp"],
    "MYR": ["RM"],
    "ZAR": ["ZAR"],
    "KMF": ["KMF"],
    "ALL": ["Lekë"],
    "AZN": ["AZN"],
    "AFN": ["AFN"],
    None: ["Ucretsiz"],
}

_SEEDS = {
    "currency_labels": [
        (label, code)
        for code, labels in KNOWN_CURRENCY_LABELS.items()
        for label in labels
    ],
    "store_directory": [],
}


def write_missing_sheets(spark: SparkSession, source_dir: str) -> list[str]:
    """Seed ``currency_labels`` and an empty ``store_directory`` if missing, and return the names written."""
    sources = Sources(spark, source_dir)
    missing = [name for name in _SEEDS if name not in sources]
    for name in missing:
        seed_df = spark.createDataFrame(_SEEDS[name], SOURCE_SCHEMAS[name])
        write_sheet(seed_df.coalesce(1), f"{sources.folder}/{name}.csv")
    return missing
