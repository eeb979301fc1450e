"""Data catalog of a published warehouse, profiled as an external reader without this library would see it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.descriptions import MODEL_DESCRIPTIONS, describe_column
from tillhouse.models.dimensions import METADATA_COLUMNS
from tillhouse.models.registry import MODELS
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans.warehouse import Warehouse

_CATALOG_ENTRY_SCHEMA = """
    model string, column_name string, layer string, position int, data_type string,
    model_description string, column_description string, location string
"""


def build_catalog(warehouse: Warehouse) -> DataFrame:
    """List each model's columns with descriptions, table location, and row and null counts, in one scan per model."""
    entries, count_dfs = [], []
    for name, model in MODELS.items():
        df = warehouse[name].drop(*METADATA_COLUMNS)
        location = None if model.is_view else f"{model.layer}/{name}"
        for position, (column, data_type) in enumerate(df.dtypes, start=1):
            descriptions = MODEL_DESCRIPTIONS[name], describe_column(name, column)
            entries.append(
                (
                    name,
                    column,
                    model.layer,
                    position,
                    data_type,
                    *descriptions,
                    location,
                )
            )
        if location:
            df = warehouse.spark.read.schema(df.schema).parquet(
                f"{warehouse.target}/{location}"
            )
        count_dfs.append(_count_nulls(df).withColumn("model", F.lit(name)))
    return create_literal_df(warehouse.spark, entries, _CATALOG_ENTRY_SCHEMA).join(
        union_all(count_dfs), ["model", "column_name"]
    )


def _count_nulls(df: DataFrame) -> DataFrame:
    null_counts_sql = ", ".join(
        f"'{column}', count_if({column} IS NULL)" for column in df.columns
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"map({null_counts_sql}) AS nulls"
    )
    return counts_df.selectExpr(
        "row_count", "explode(nulls) AS (column_name, null_rows)"
    )
