"""Utilities for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(single_row_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def split_by_bounds(
    df: DataFrame, value: Column, bounds: Iterable[Column]
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``value`` at the ascending ``bounds``. Upper bounds are exclusive."""
    splits = []
    for bound in bounds:
        splits.append(df.filter(value < bound))
        df = df.filter(value >= bound)
    return [*splits, df]


def get_time_lower_bound(
    df: DataFrame, time_col: str, lookback_seconds: int = 0
) -> Column:
    """Return the earliest timestamp, floored to the second, minus the lookback, as a literal for file skipping."""
    epoch_seconds = df.agg(F.min(F.unix_seconds(time_col)) - lookback_seconds).first()[
        0
    ]
    return F.timestamp_seconds(F.lit(epoch_seconds).cast("bigint"))


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date | None]:
    """Collect the distinct values of a date column. The result is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def select_with_comments(
    df: DataFrame, comments: Mapping[str, str | None]
) -> DataFrame:
    """Select the columns in ``comments``, in order, attaching any comments as column metadata."""
    return df.select(
        *(
            F.col(name).alias(name, metadata={"comment": comment}) if comment else name
            for name, comment in comments.items()
        )
    )
