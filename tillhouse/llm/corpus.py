"""Helpers for reading corpus tables and joining results to documents with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import apply_defaults


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory under ``corpus_dir``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes documents with null or duplicate ids."""
    return F.xxhash64(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    left: DataFrame, right: DataFrame, struct_col: str, **join_keys: Column
) -> DataFrame:
    """Left join ``right`` to ``left`` as the struct column ``struct_col``, which is null for unmatched rows.

    ``join_keys`` maps key columns of ``right`` to expressions over ``left``, compared with null-safe equality. If the
    join needs a shuffle, both sides feed it directly from the exchange, so adaptive execution can split skewed keys.
    """
    packed = right.select(F.struct("*").alias(struct_col))
    return left.join(
        packed,
        [expr.eqNullSafe(F.col(struct_col)[key]) for key, expr in join_keys.items()],
        "left",
    )
