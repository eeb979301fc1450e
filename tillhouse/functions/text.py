"""URL parsing and email address normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; Unicode case folding would merge distinct addresses."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def web_url(text: Column) -> Column:
    """Return the text if it starts with ``http://`` or ``https://``, otherwise null."""
    return F.when(text.startswith("https://") | text.startswith("http://"), text)


def url_host(url: Column) -> Column:
    """Return the lowercase host, or null if the URL is not HTTP(S) or has no host."""
    return F.nullif(
        ascii_lower(F.regexp_extract(url, r"\Ahttps?://([^/?#:]*)", 1)), F.lit("")
    )


def normal_email(address: Column) -> Column:
    """Normalize an email address by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(address))
