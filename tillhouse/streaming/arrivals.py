"""Handle duplicate and late-arriving events."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY_SECONDS

ALLOWED_LATENESS_SECONDS = DAY_SECONDS


def is_within_allowed_lateness() -> Column:
    """Check that an event has a timestamp and reached the tracker at most a day after it.

    Lateness is evaluated per row. With an event-time watermark, one device with a fast clock could make all other
    events late, and the result would depend on micro-batch boundaries.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return F.coalesce(
        delay_micros <= ALLOWED_LATENESS_SECONDS * 1_000_000, F.lit(False)
    )


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row no matter how late a duplicate arrives."""
    return _deduplicate_arrow_batches(df, keys).dropDuplicates(keys)


def _deduplicate_arrow_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate within each Arrow batch. This is stateless and reduces a hot key to about one row in 10,000.

    Unlike a batch job, a stream would otherwise shuffle all duplicates of a key to one task before dropping any.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
