"""Plain Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so a failed job loses the table. Here Spark writes to a
staging directory, a small version record commits the write, and only then are the files renamed into place::

    marts/mart_sales/order_date=2023-12-01/part-....parquet     current rows only, for any Parquet reader
    marts/_history/mart_sales/_versions/00000002.json
    marts/_history/mart_sales/staged/00000003-5f3a9c1e/         an uncommitted write
    marts/_history/mart_sales/superseded/00000002-b07d44aa/     files replaced by version 2

A failure before the commit leaves the table unchanged. After the commit, the next access completes the renames.
A write may carry a label, such as a load name, as an idempotency key: repeating a label is a no-op, so jobs are safe to
retry. A table supports one writer at a time. Files are never deleted: see :meth:`Table.superseded_folders`.
"""

import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.days import JOIN_WITHIN_SLICES
from tillhouse.operators.frames import select_with_comments
from tillhouse.session import is_local_mode, scoped_defaults
from tillhouse.storage.files import FileSystemClient

COMPRESSION = "zstd"
"""Tables consist mostly of IDs and addresses, which Snappy compresses poorly."""

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# On local disk Hadoop writes a checksum file per data file by default, which slows down tables with many partitions.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
_rename_locks: defaultdict[str, Lock] = defaultdict(Lock)


class TableNotPublished(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Version:
    schema: dict
    day_column: str | None
    cluster_by: list[str]
    base: int
    label: str = ""
    write: str = ""
    retired: Sequence[str] = ()
    """The partitions or files this version replaces; an empty string means the whole table."""


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rsplit("=", 1)[1]
    return None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)


def _write_files(df: DataFrame, metadata: _Version, path: str, gathered: bool) -> None:
    partition_cols = [metadata.day_column] if metadata.day_column else []
    if partition_cols and not gathered:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        df = df.hint("rebalance", *partition_cols)
    if metadata.cluster_by:
        df = df.sortWithinPartitions(*partition_cols, *metadata.cluster_by)
    # Per-file overhead dominates with many small partitions, so disable coalescing in local mode to use all cores.
    conf = (
        _NO_PARTITION_COALESCING
        if partition_cols and is_local_mode(df.sparkSession)
        else {}
    )
    with scoped_defaults(df.sparkSession, JOIN_WITHIN_SLICES if gathered else conf):
        writer = df.write.options(**_NO_CHECKSUM_FILES).partitionBy(*partition_cols)
        codec = (
            df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
            or COMPRESSION
        )
        writer.parquet(path, mode="errorifexists", compression=codec)


class Table:
    """A versioned Parquet table at ``path``, optionally partitioned by one date column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark)
        layer_dir, sep, name = path.rpartition("/")
        self._history = f"{layer_dir}{sep}_history/{name}"

    def version(self) -> int:
        """Return the number of committed writes. Binary search keeps this cheap for long histories."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._record(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if version_number:
            self._finish(version_number)
        return version_number

    def exists(self) -> bool:
        return self.version() > 0

    def base_version(self) -> int:
        """Return the version of the last full overwrite."""
        return self._current().base

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.exists() and self._files.exists(
            f"{self._history}/labels/{label}.json"
        )

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed writes."""
        file_names = (
            self._files.names(f"{self._history}/labels") if self.exists() else []
        )
        return [name.removesuffix(".json") for name in file_names]

    def days(self) -> list[date | None]:
        """Return the partition dates of a partitioned table; ``None`` represents the null partition."""
        self._current()
        return list(map(_parse_partition_date, self._files.names(self.path)))

    def read(self, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current rows, optionally only for ``dates``. Read again after a write replaces any of them."""
        current = self._current()
        if dates is None:
            return self._scan(current, [""])
        selected_dates = set(dates)
        return self._scan(
            current,
            [
                folder
                for folder in self._files.names(self.path)
                if _parse_partition_date(folder) in selected_dates
            ],
        )

    def replace(
        self,
        df: DataFrame,
        *,
        day_column: str | None = None,
        cluster_by: Sequence[str] = (),
        label: str = "",
        gathered: bool = False,
    ) -> None:
        """Overwrite the table with ``df``, which may read from this table. Each file is sorted by ``cluster_by``.

        Set ``gathered`` to skip rebalancing when ``DaySlices`` has already partitioned the rows.
        """
        metadata = _Version(
            df.schema.jsonValue(), day_column, list(cluster_by), base=self.version() + 1
        )
        self._commit(
            df,
            metadata,
            label,
            lambda staging_dir: [""] * self._files.exists(self.path),
            gathered,
        )

    def append(
        self, df: DataFrame, *, day_column: str | None = None, label: str = ""
    ) -> None:
        """Append ``df`` without rewriting existing files. ``day_column`` only applies when creating the table."""
        if self.exists():
            self._commit(df, self._current(), label, retired=lambda staging_dir: [])
        else:
            self.replace(df, day_column=day_column, label=label)

    def replace_days(
        self, df: DataFrame, *, label: str = "", gathered: bool = False
    ) -> None:
        """Overwrite the date partitions present in ``df``, each in one step, leaving other partitions untouched."""
        current = self._current()
        if current.day_column is None:
            raise ValueError(f"{self.path} is not partitioned by day")
        existing = set(self._files.names(self.path))
        self._commit(
            df,
            current,
            label,
            lambda staging_dir: sorted(existing & set(self._files.names(staging_dir))),
            gathered,
        )

    def upsert(self, df: DataFrame, key: str, *, label: str = "") -> None:
        """Upsert ``df`` into an unpartitioned table, rewriting only the files that contain matching keys."""
        current = self._current()
        matched_df = (
            self._scan(current, [""])
            .select(key, "_metadata.file_name")
            .join(df, key, "left_semi")
        )
        affected_files = [
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        ]
        unchanged_df = self._scan(current, affected_files).join(df, key, "left_anti")
        self._commit(
            df.unionByName(unchanged_df).hint("rebalance"),
            current,
            label,
            retired=lambda staging_dir: affected_files,
        )

    def compact(self, dates: Iterable[date | None] | None = None) -> None:
        """Compact the small files left by repeated appends, across the table or only for ``dates``."""
        current = self._current()
        if current.day_column:
            self.replace_days(self.read(dates))
        else:
            self.replace(self.read().hint("rebalance"), cluster_by=current.cluster_by)

    def superseded_folders(self) -> list[str]:
        """List unused directories: superseded data and staging directories from earlier or failed writes."""
        next_version = f"{self.version() + 1:08d}"
        parents = [f"{self._history}/{subdir}" for subdir in ("superseded", "staged")]
        return [
            f"{parent}/{write_id}"
            for parent in parents
            for write_id in self._files.names(parent)
            if write_id < next_version
        ]

    def _record(self, version_number: int) -> str:
        return f"{self._history}/_versions/{version_number:08d}.json"

    def _current(self) -> _Version:
        if not (version_number := self.version()):
            raise TableNotPublished(f"No table has been published in {self.path}")
        return _Version(**self._files.read_record(self._record(version_number)))

    def _scan(self, metadata: _Version, subpaths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{subpath}" for subpath in subpaths)
        ).selectExpr(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        metadata: _Version,
        label: str,
        retired: Callable[[str], list[str]],
        gathered: bool = False,
    ) -> None:
        """Stage and commit ``df``. ``retired`` takes the staging directory and returns the subpaths to replace."""
        if not re.fullmatch(r"([^\W_][\w-]*)?", label):
            raise ValueError(
                f"A label is a letter or digit, followed by more of them, '_' or '-': {label!r}"
            )
        if label and self.has(label):
            return
        expected_schema = StructType.fromJson(metadata.schema)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in expected_schema
        }:
            raise ValueError(
                f"{self.path} holds {expected_schema.simpleString()}, not {df.schema.simpleString()}"
            )

        version_number = self.version() + 1
        write_id = f"{version_number:08d}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self._history}/staged/{write_id}"
        commented_df = select_with_comments(
            df, {field.name: field.metadata.get("comment") for field in expected_schema}
        )
        _write_files(commented_df, metadata, staging_dir, gathered)
        if self.version() >= version_number:
            raise RuntimeError(
                f"Another run changed {self.path} during this write, which is discarded"
            )
        version = replace(
            metadata, label=label, write=write_id, retired=retired(staging_dir)
        )
        self._files.create_record(self._record(version_number), asdict(version))
        self._finish(version_number)

    def _finish(self, version_number: int) -> None:
        """Apply a committed version to the table directory. Every step is idempotent."""
        completion_marker = f"{self._history}/finished/{version_number:08d}.json"
        with _rename_locks[self.path]:
            if self._files.exists(completion_marker):
                return
            version = _Version(**self._files.read_record(self._record(version_number)))
            for subpath in version.retired:
                if not self._files.exists(
                    archive_path := f"{self._history}/superseded/{version.write}/{subpath}"
                ):
                    self._files.move(f"{self.path}/{subpath}", archive_path)
            if self._files.exists(
                staging_dir := f"{self._history}/staged/{version.write}"
            ):
                self._files.move(staging_dir, self.path)
            if version.label and not self._files.exists(
                label_path := f"{self._history}/labels/{version.label}.json"
            ):
                self._files.create_record(label_path, {"version": version_number})
            self._files.create_record(completion_marker, {})
