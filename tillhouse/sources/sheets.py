"""Read and write manually maintained reference tables, such as exchange rates, as UTF-8 CSV with a header.

An unquoted empty field is null, and ``""`` is an empty string. Whitespace is preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is set to a value that never occurs in the data.
_UNUSED_NULL_MARKER = "￿￾"


def read_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a reference CSV. A header or row that does not match ``schema`` fails the job that reads it."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    df = reader.csv(path, multiLine=True, nullValue=_UNUSED_NULL_MARKER)
    # Spark only validates the columns a job reads. This always-true filter prevents column pruning.
    return df.filter(F.xxhash64(*schema.names) >= -(2**63))


def write_sheet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV that round-trips exactly through :func:`read_sheet`."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="errorifexists")
