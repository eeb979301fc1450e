"""As-of join: match each left row to the right row with the same key that is nearest in time."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_window_columns


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    within_seconds: int,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Add ``match``: the last right row at or before each left row (backward), or the first at or after it (forward).

    Both sides must have the ``keys`` columns and the timestamp ``time_col``, and ``right`` must be unique on them.
    ``match`` is a struct of the right row's timestamp and other non-key columns. It is null if there is no match
    within ``within_seconds``, or if the left row has a null key or timestamp.

    The two sides are unioned and sorted to avoid a range join, which would pair every left row of a hot key with
    every right row in its time range.
    """
    right_values = F.struct(*(name for name in right.columns if name not in keys))
    timeline = left.withColumn("_row", F.xxhash64(*left.columns)).unionByName(
        right.dropna(subset=[*keys, time_col]).select(
            *keys, time_col, right_values.alias("_mark")
        ),
        allowMissingColumns=True,
    )
    sort_key = F.unix_micros(time_col) * (1 if direction == "backward" else -1)
    # Right rows have a null row hash, so they sort first on ties; the hash lets tied left rows span partitions.
    filled = with_window_columns(
        timeline, keys, [sort_key, "_row"], previous={"match": F.col("_mark")}
    )

    gap_micros = F.abs(F.unix_micros(time_col) - F.unix_micros(f"match.{time_col}"))
    match = F.when(gap_micros <= within_seconds * 1_000_000, F.col("match"))
    return filled.filter(F.isnotnull("_row")).select(
        *left.columns, match.alias("match")
    )
