"""Read raw input tables from a source directory."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.session import apply_defaults, run_concurrently
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.sheets import read_sheet
from tillhouse.storage.files import FileSystemClient

_FORMATS = ("parquet", "json", "csv")


class SourceError(Exception):
    """Raised when a source or one of its declared columns is missing."""


class Sources:
    """The raw tables in ``source_dir``, each a file or directory named ``<name>.parquet``, ``.json`` or ``.csv``.

    ``sources["raw_events"]`` reads a table with its declared schema. DataFrames in ``overrides`` replace the
    tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(source_dir).rstrip("/")
        self._overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        path = self.path(name)
        schema = SOURCE_SCHEMAS[name]
        if path.endswith(".csv"):
            return read_sheet(self.spark, path, schema)
        if path.endswith(".json"):
            return self.spark.read.schema(schema).json(path, mode="FAILFAST")
        return self.spark.read.schema(schema).parquet(path)

    def __contains__(self, name: str) -> bool:
        return name in self._overrides or any(
            f"{name}.{extension}" in self._entries for extension in _FORMATS
        )

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy with some tables overridden, e.g. by a single load of events or revised exchange rates."""
        return Sources(self.spark, self.folder, {**self._overrides, **overrides})

    def path(self, name: str) -> str:
        for extension in _FORMATS:
            if f"{name}.{extension}" in self._entries:
                return f"{self.folder}/{name}.{extension}"
        raise SourceError(
            f"Source {name} is missing: {self.folder} holds no {name}.parquet, .json or .csv"
        )

    def verify(self, names: Iterable[str]) -> None:
        """Raise if a source or declared column is missing, since Spark reads a missing Parquet column as nulls."""
        run_concurrently(
            self.spark, self._verify_one, sorted(set(names) - set(self._overrides))
        )

    def _verify_one(self, name: str) -> None:
        path = self.path(name)
        if path.endswith(".parquet"):
            missing = _get_field_paths(SOURCE_SCHEMAS[name]) - _get_field_paths(
                self.spark.read.parquet(path).schema
            )
            if missing:
                raise SourceError(
                    f"Source {name} in {path} lacks the columns {', '.join(sorted(missing))}"
                )

    @cached_property
    def _entries(self) -> set[str]:
        return set(FileSystemClient(self.spark).names(self.folder))


def _get_field_paths(data_type: DataType, prefix: str = "") -> set[str]:
    """Return the dotted paths of all fields, including nested struct fields."""
    if isinstance(data_type, ArrayType):
        return _get_field_paths(data_type.elementType, prefix)
    paths = set()
    if isinstance(data_type, StructType):
        for field in data_type:
            paths |= {prefix + field.name} | _get_field_paths(
                field.dataType, f"{prefix}{field.name}."
            )
    return paths
