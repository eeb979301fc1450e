"""Exact decimal arithmetic for monetary amounts.

Amounts are ``decimal(38,9)``. At this precision, Spark reduces the scale when it multiplies, divides or even
subtracts, so these functions first cast the operands to a lower precision or to integer nanos (billionths).
Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,9)"


def _to_nanos_sql(amount: str) -> str:
    return f"cast(try_multiply(cast({amount} AS {MONEY_TYPE}), 1000000000) AS decimal(38,0))"


def to_usd(price: str, rate: str, quantity: str = "1") -> Column:
    """Return ``price * rate * quantity``, rounded half up once to nine decimal places, or null on overflow.

    Assumes ``price`` has at most two decimal places, as all displayed prices do.
    """
    amount = f"try_multiply(cast({price} AS decimal(31,2)), {quantity})"
    direct_usd = (
        f"try_cast({amount} AS decimal(18,2)) * try_cast({rate} AS decimal(18,9))"
    )

    # Above 16 integer digits, convert whole units and cents separately, then restore the scale via a string cast.
    units = f"try_multiply(floor({amount}), {_to_nanos_sql(rate)})"
    cents = f"round(try_multiply(cast({amount} % 1 AS decimal(2,2)), {_to_nanos_sql(rate)}), 0)"
    fallback_usd = f"try_cast(concat(cast(try_add({units}, {cents}) AS string), 'E-9') AS {MONEY_TYPE})"
    return F.expr(f"coalesce(cast({direct_usd} AS {MONEY_TYPE}), {fallback_usd})")


def difference(left: str, right: str) -> Column:
    """Return ``left - right``, preserving all nine decimal places."""
    return F.expr(f"cast({left} AS decimal(37,9)) - cast({right} AS decimal(37,9))")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is null or 0."""
    return F.expr(
        f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"
    )


def rounded_ratio(numerator: str, denominator: str, times: int = 1) -> Column:
    """Return ``times * numerator / denominator`` to two decimal places, or null if the denominator is null or 0.

    Ties round away from zero. Rounding Spark's own quotient would round twice and occasionally be off by a cent.
    """
    divisor = f"abs({_to_nanos_sql(denominator)})"
    dividend = f"try_add(try_multiply(abs({_to_nanos_sql(numerator)}), {200 * times}), {divisor})"
    hundredths = (
        f"try_divide({dividend} - try_mod({dividend}, 2 * {divisor}), 2 * {divisor})"
    )
    sign = f"cast(signum({numerator}) * signum({denominator}) AS int)"
    # Fall back to plain division only for amounts above 22 digits, which overflow when computed in nanos.
    fallback = f"try_divide({numerator}, {denominator}) * {times}"
    return F.expr(
        f"coalesce(cast({sign} * {hundredths} / 100 AS decimal(38,2)), cast({fallback} AS decimal(38,2)))"
    )


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part, total, times=100)


def is_below_percent(part: str, total: str, percent: int) -> Column:
    """Return whether ``part`` is less than ``percent`` percent of ``total``, without rounding."""
    return F.expr(f"{_to_nanos_sql(part)} * 100 < {_to_nanos_sql(total)} * {percent}")


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))
