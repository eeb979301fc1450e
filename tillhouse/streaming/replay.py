"""Backfill a stream from archived events."""

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY_SECONDS, period_number
from tillhouse.operators.frames import split_by_bounds
from tillhouse.storage.files import FileSystemClient
from tillhouse.streaming.base import EventStream

_MIN_BATCHES = 3
_BATCH_BYTES = 2**39


def replay(stream: EventStream) -> DataFrame:
    """Replay the archived ``raw_events`` through a stream in several batches and return its result.

    A Parquet directory is read in place. Rerunning resumes an interrupted replay and processes any events added to
    the archive since the last run.
    """
    sources = stream.warehouse.sources
    fs = FileSystemClient(stream.spark)
    archive_path = sources.path("raw_events")
    input_dir = f"{stream.folder}/replayed"
    num_batches = max(_MIN_BATCHES, math.ceil(fs.size(archive_path) / _BATCH_BYTES))
    if (
        archive_path.endswith(".parquet")
        and fs.is_folder(archive_path)
        and not fs.exists(input_dir)
    ):
        stream.start(
            archive_path, max_files=math.ceil(fs.count(archive_path) / num_batches)
        ).awaitTermination()
    else:
        _replay_in_batches(stream, input_dir, num_batches)
    return stream.result()


def _replay_in_batches(stream: EventStream, input_dir: str, num_batches: int) -> None:
    """Replay a single-file or non-Parquet archive in batches containing only the rows and columns the stream uses.

    The stream stops after each batch and restarts from its checkpoint, as a scheduled job would.
    """
    fs = FileSystemClient(stream.spark)
    events_df = stream.used(stream.warehouse["raw_events"])
    if existing_batches := fs.names(input_dir):
        reader = stream.spark.read.schema(events_df.schema).option(
            "recursiveFileLookup", True
        )
        events_df = events_df.exceptAll(reader.parquet(input_dir))
    for batch_number, batch_df in enumerate(
        _split_by_arrival_date(events_df, num_batches), start=len(existing_batches)
    ):
        batch_df.write.parquet(f"{input_dir}/delivery-{batch_number:05d}")
        stream.start(input_dir).awaitTermination()


def _split_by_arrival_date(events_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split events into similarly sized batches on arrival date boundaries."""
    daily_counts = (
        events_df.groupBy(period_number("received_at", DAY_SECONDS).alias("day"))
        .count()
        .collect()
    )
    daily_counts.sort()
    running_totals = list(accumulate(event_count for _, event_count in daily_counts))
    end_days = [
        daily_counts[
            bisect_left(running_totals, running_totals[-1] * i / num_batches)
        ].day
        + 1
        for i in range(1, num_batches)
        if daily_counts
    ]
    return split_by_bounds(
        events_df,
        F.col("received_at"),
        [F.timestamp_seconds(F.lit(day * DAY_SECONDS)) for day in end_days],
    )
