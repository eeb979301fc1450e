"""Base class for streaming jobs that read event files and write each micro-batch exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import utc_date
from tillhouse.models.staging import is_order
from tillhouse.operators.frames import collect_distinct_dates
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import scoped_defaults
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.storage.files import FileSystemClient
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import Table

LIVE_LAYER = "live"

_COMMON_COLUMNS = (
    "mongo_id",
    "received_at",
    "time_stamp",
    "collection",
    "order_id",
    "device_id",
)

_STREAMING_SETTINGS = {
    # State grows with order volume, so keep it on disk and upload only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class EventStream(ABC):
    """A streaming job that reads a directory of event files and updates tables in the warehouse's ``live`` layer.

    Spark's checkpoint records the files in each micro-batch, and each table commits a batch label only once, so a
    stream can restart from any point without losing or duplicating rows.

    Files may arrive in any order and at any time. Streams do not use watermarks, which would drop late data.
    """

    name: str
    columns: tuple[str, ...]
    """The event columns this stream requires in addition to the common columns."""
    output_mode = "append"
    compact_every = 100

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = f"{warehouse.target}/_streams/{self.name}"

    def wanted(self) -> Column:
        """Return the filter condition for the events this stream processes."""
        return is_order()

    def used(self, events_df: DataFrame) -> DataFrame:
        """Filter to this stream's events and set unused columns to null so they are pruned from the scan."""
        unused_fields = [
            field
            for field in events_df.schema
            if field.name not in (*_COMMON_COLUMNS, *self.columns)
        ]
        null_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in unused_fields
        }
        return events_df.filter(self.wanted()).withColumns(null_cols)

    @abstractmethod
    def transform(self, events_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any that keep state across micro-batches."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write a transformed micro-batch to the output tables, using ``label`` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Process new Parquet files in ``input_dir`` once, or on every ``trigger_interval`` (e.g. ``"1 minute"``)."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        if self.table(self.name).exists() and not FileSystemClient(self.spark).exists(
            checkpoint_dir
        ):
            raise ValueError(
                f"{checkpoint_dir} is gone, so new batches would be taken for stored ones; use a new target"
            )
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS["raw_events"]).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        with scoped_defaults(self.spark, _STREAMING_SETTINGS):
            return (
                self.transform(self.used(reader.parquet(input_dir)))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(
                    **(
                        {"processingTime": trigger_interval}
                        if trigger_interval
                        else {"availableNow": True}
                    )
                )
                .foreachBatch(self._handle)
                .start()
            )

    def table(self, name: str) -> Table:
        return self.warehouse.table(name, LIVE_LAYER)

    def keyed_table(self, *key_cols: str) -> KeyedTable:
        return KeyedTable(self.table(self.name), key_cols)

    def append(self, name: str, df: DataFrame, day_column: str, label: str) -> None:
        """Append to a date-partitioned table, periodically compacting only the partitions being written."""
        table = self.table(name)
        table.append(df, day_column=day_column, label=label)
        if table.version() % self.compact_every == 0:
            table.compact(collect_distinct_dates(df, day_column))

    def first_deliveries(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Deduplicate events within and across micro-batches, and add ``received_day``.

        Duplicates share the same ``received_at``, so only IDs seen on this batch's dates need to be read.
        """
        table_name = f"{self.name}_seen"
        events_df = batch_df.dropDuplicates(["mongo_id"]).withColumn(
            "received_day", utc_date("received_at")
        )
        if self.table(table_name).exists():
            seen_df = self.table(table_name).read(
                collect_distinct_dates(batch_df, utc_date("received_at"))
            )
            events_df = events_df.join(
                seen_df.filter(F.col("batch") != label), "mongo_id", "left_anti"
            )
        events_df = materialize(events_df)
        self.append(
            table_name,
            events_df.select("mongo_id", F.lit(label).alias("batch"), "received_day"),
            "received_day",
            label,
        )
        return events_df

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the state exactly once. It also moves the rows to the main session: the
        # streaming session has adaptive query execution disabled, so it cannot split skewed join keys.
        with scratch_scope():
            self.store(materialize(batch_df, self.spark), f"{self.name}-{batch_id}")
