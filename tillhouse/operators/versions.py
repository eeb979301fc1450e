"""Slowly changing dimensions (SCD Type 2): convert snapshots into versions with validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_window_columns


def build_scd2_history(
    snapshots: DataFrame, key: str, time_col: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row for each interval in which a key's ``tracked_columns`` were unchanged.

    ``snapshots`` must have one row per key and timestamp; null timestamps sort first. Comparison is null-safe, and
    reverting to earlier values starts a new version. ``valid_to`` is exclusive, and null for the current version.
    """
    tracked_values = F.struct(*tracked_columns)
    with_previous = with_window_columns(
        snapshots.select(key, time_col, *tracked_columns),
        [key],
        [time_col],
        previous={"before": tracked_values},
    )
    changes = with_previous.filter(~tracked_values.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = with_window_columns(
        changes,
        [key],
        [time_col],
        totals={"version": F.lit(1)},
        following={"valid_to": F.col(time_col)},
    )
    return versions.select(
        key,
        F.col("version").cast("int"),
        *tracked_columns,
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
