"""Deduplication to one row per key.

These use aggregates instead of windows, so partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> list[Column]:
    """Return sort keys that order by the columns ascending, with nulls last."""
    return [key for name in columns for key in (F.isnull(name), F.col(name))]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by`` ascending, nulls first."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by`` ascending, nulls first."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(non_key_values, F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )
