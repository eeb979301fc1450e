"""Business ids and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrogate key hash format. These values must never change: keys stored elsewhere depend on them.
KEY_SEPARATOR = "-"
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
KEY_HEX_DIGITS = 15

UNKNOWN_PRODUCT = -1
"""The id of the catalog's unknown member, also used as the product key for sales with no catalog match."""


def hash_key(*columns: str) -> Column:
    """Return a deterministic, non-null, non-negative surrogate key from the MD5 hash of the column values."""
    values_sql = ", ".join(
        f"coalesce(cast({name} AS string), '{KEY_NULL_PLACEHOLDER}')"
        for name in columns
    )
    digest = f"md5(concat_ws('{KEY_SEPARATOR}', {values_sql}))"
    # Coalesce makes the key non-nullable; otherwise joins would recompute each row's hash for a null check.
    return F.expr(
        f"coalesce(cast(conv(left({digest}, {KEY_HEX_DIGITS}), 16, 10) AS bigint), 0)"
    )


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))
