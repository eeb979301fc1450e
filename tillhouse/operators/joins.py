"""Joins between large tables and their own aggregates.

The library never forces a broadcast of a table that grows with the data. Spark broadcasts a side whose runtime
size is small and shuffles otherwise, and adaptive query execution (AQE) then splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame

from tillhouse.storage.scratch import materialize


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance the result of a ``groupBy`` or join before joining it, on the same key, to potentially skewed data.

    Spark would reuse the existing partitioning for the join, but AQE splits a skewed partition only when both
    sides come directly from a shuffle. An extra shuffle of ``df`` keeps a hot key from landing on a single task.
    """
    return df.hint("rebalance")


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``. Handles skew on either side."""
    return left.join(
        prepare_for_skew_join(right.select(*keys).distinct()), list(keys), "left_semi"
    )


def with_global_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add aggregates over all rows as columns, without shuffling the rows into a single partition."""
    df = materialize(df)
    return df.withColumns(
        {name: df.agg(agg_expr).scalar() for name, agg_expr in totals.items()}
    )
