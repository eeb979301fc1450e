"""Lookup joins that enrich rows before they are written to a date-partitioned table.

Regular joins to large tables shuffle the rows once per join key, with more columns each time, and once more to
partition them by day. Here the rows are shuffled only once, while still narrow, into slices of a day. Each slice's
distinct keys are joined to the lookup tables, and only the matches are shuffled to that slice.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df

JOIN_WITHIN_SLICES = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
"""Without this setting, Spark reshuffles both sides of a lookup join by slice and key."""

LookupFn = Callable[[DataFrame, DataFrame, str], DataFrame]

_SLICE_COLUMN = "_day_slice"


def left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table, for rows whose partitioning does not need to be preserved."""
    return rows.join(table, key, "left")


class DaySlices:
    """``rows`` partitioned by ``day``, with large days salted on ``salt_columns`` into slices of about ``size`` rows.

    Every lookup rescans a few columns of the input, so it should come from a materialized table.
    """

    def __init__(
        self,
        rows: DataFrame,
        day: str,
        salt_columns: Sequence[str],
        size: int = 100_000,
    ):
        spark = rows.sparkSession
        # Safe to collect: there is one row per date, regardless of the input size.
        daily_counts = dict(rows.groupBy(F.unix_date(day)).count().collect())
        large_days = [
            (epoch_day, math.ceil(count / size))
            for epoch_day, count in daily_counts.items()
            if count > size
        ]
        slice_counts = F.broadcast(
            create_literal_df(spark, large_days, "_day int, _slices int")
        )
        salt = F.pmod(F.xxhash64(*salt_columns), F.coalesce("_slices", F.lit(1)))
        with_slice_counts = rows.join(
            slice_counts, F.unix_date(day).eqNullSafe(F.col("_day")), "left"
        )
        self._sliced = with_slice_counts.select(
            *rows.columns, F.hash(day, salt).alias(_SLICE_COLUMN)
        )
        # Spark reuses a partitioning for a join only if it has at least spark.sql.shuffle.partitions partitions.
        self._tasks = max(
            sum(daily_counts.values()) // size,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        self.rows = self._gather(self._sliced)

    def look_up(self, rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Join like :func:`left_join`, without reshuffling rows derived from :attr:`rows`. Handles skewed keys."""
        matches = self._sliced.select(_SLICE_COLUMN, key).distinct().join(table, key)
        return rows.join(
            self._gather(matches).hint("merge"), [_SLICE_COLUMN, key], "left"
        )

    def _gather(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._tasks, _SLICE_COLUMN)
