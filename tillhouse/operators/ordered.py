"""Running totals and lag/lead values over groups of any size.

A window processes all rows of a group in one task, which does not scale to a hot key, such as a reseller with a tenth
of all orders, or to a global ranking of customers. Here the rows are range-partitioned into even slices by group and
sort order. Windows run within each slice, and two boundary rows summarize the group's rows in earlier and later slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"
_SIDE_COLUMN = "_side"


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns computed over each group of ``keys``, or over all rows if there are no keys.

    Rows are sorted by ``order_by`` ascending, nulls first. It should be unique within a group, since tied rows
    cannot be split across partitions. The other arguments map new column names to expressions:

    * ``totals``: the running sum, including the current row. Summing 1 gives the row number.
    * ``previous``: the last non-null value before the current row.
    * ``following``: the first non-null value after the current row.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    sort_columns = {
        f"_place_{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    group_key = F.struct(*keys) if keys else F.lit(0)
    # Materialize to fix the slice boundaries, which Spark resamples each time it runs a range partitioning.
    partitioned = materialize(
        df.withColumns(
            {
                _GROUP_COLUMN: group_key,
                **sort_columns,
                **totals,
                **previous,
                **following,
            }
        )
        .repartitionByRange(*keys, *sort_columns)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    boundary_rows = _build_slice_boundary_rows(
        partitioned, list(sort_columns), list(totals), list(previous), list(following)
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN)
    asc_window = slice_window.orderBy(_SIDE_COLUMN, *sort_columns)
    desc_window = slice_window.orderBy(*map(F.desc, [_SIDE_COLUMN, *sort_columns]))
    window_columns = {
        **{
            name: F.sum(name).over(_cumulative_window(asc_window, 0)) for name in totals
        },
        **{
            name: F.last(name, ignorenulls=True).over(
                _cumulative_window(asc_window, -1)
            )
            for name in previous
        },
        **{
            name: F.last(name, ignorenulls=True).over(
                _cumulative_window(desc_window, -1)
            )
            for name in following
        },
    }
    return (
        partitioned.withColumn(_SIDE_COLUMN, F.lit(0))
        .unionByName(
            boundary_rows.select("*", *(f"{_GROUP_COLUMN}.{key}" for key in keys)),
            allowMissingColumns=True,
        )
        .withColumns(window_columns)
        .filter(F.col(_SIDE_COLUMN) == 0)
        .drop(_GROUP_COLUMN, _SLICE_COLUMN, _SIDE_COLUMN, *sort_columns)
    )


def _cumulative_window(ordered_window: WindowSpec, offset: int) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, offset)


def _build_slice_boundary_rows(
    partitioned: DataFrame,
    sort_columns: list[str],
    totals: list[str],
    previous: list[str],
    following: list[str],
) -> DataFrame:
    """Build synthetic rows that summarize a group's rows before each slice (side -1) and after it (side 1)."""
    # Only a slice's first and last groups can span other slices, so this broadcasts two rows per shuffle partition.
    boundary_groups = partitioned.groupBy(_SLICE_COLUMN).agg(
        F.array(F.min(_GROUP_COLUMN), F.max(_GROUP_COLUMN)).alias("groups")
    )
    boundary_groups = F.broadcast(
        boundary_groups.select(_SLICE_COLUMN, F.explode("groups").alias(_GROUP_COLUMN))
    )

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.isnotnull(name), F.struct(*sort_columns))

    slice_summaries = (
        partitioned.join(boundary_groups, [_SLICE_COLUMN, _GROUP_COLUMN], "left_semi")
        .groupBy(_GROUP_COLUMN, _SLICE_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            *(
                F.max_by(name, sort_key_if_not_null(name)).alias(name)
                for name in previous
            ),
            *(
                F.min_by(name, sort_key_if_not_null(name)).alias(name)
                for name in following
            ),
        )
    )
    group_window = Window.partitionBy(_GROUP_COLUMN)
    preceding_window = _cumulative_window(group_window.orderBy(_SLICE_COLUMN), -1)
    following_window = _cumulative_window(
        group_window.orderBy(F.desc(_SLICE_COLUMN)), -1
    )
    return slice_summaries.select(
        _GROUP_COLUMN,
        _SLICE_COLUMN,
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ),
        *(
            F.last(name, ignorenulls=True).over(following_window).alias(name)
            for name in following
        ),
    ).withColumn(_SIDE_COLUMN, F.explode(F.lit([-1, 1])))
