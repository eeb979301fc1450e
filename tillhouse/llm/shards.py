"""Write token sequences to binary shards in training order.

All documents, each terminated by an end token, are concatenated into one stream and split into fixed-length sequences.
A keyed Feistel permutation assigns each sequence a slot, and each range of slots is stored in one file::

    layout.json             commit marker, written last; the output is incomplete without it
    shard-00000000.bin      slots starting at 0, as little-endian unsigned token ids with no header
    index/wave=0/...        Parquet index with the location and checksum of each sequence

A trainer reads the files sequentially and only needs the number of consumed sequences to resume.
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import pack_binary, expand_ranges, unpack_binary
from tillhouse.llm.corpus import doc_id, text_bytes, text_hash
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.permutation import FeistelPermutation
from tillhouse.session import scoped_defaults
from tillhouse.storage.files import FileSystemClient
from tillhouse.storage.scratch import EAGER_SHUFFLE_CLEANUP, materialize, scratch_scope

_RUN_TOKENS = 4096
_RUNS_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "offset": pa.int64(),
        "tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_FRAGMENTS_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "position": pa.int64(),
        "ids": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot", "sequence_id", "shard", "byte_offset", "n_tokens", "ids_crc32"],
        pa.int64(),
    )
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot in the shard files."""

    tokenizer: str
    id_bytes: int
    end_id: int
    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def dtype(self) -> str:
        return f"<u{self.id_bytes}"


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    *,
    end_id: int,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Write all documents as shards to a new or empty ``folder`` and return the index, one row per sequence.

    The stream is ordered by ``doc_id``, nulls first, so the output depends on the rows and ``key`` but not on the input
    partitioning. A null or empty text produces only ``end_id``, and duplicate rows are not removed. The last sequence
    of the stream is padded with ``end_id``. Empty input produces a layout with no shards.

    The index holds each sequence's ``slot``, its ``sequence_id`` in the stream, its ``shard`` and ``byte_offset``, its
    ``n_tokens`` excluding padding, and the ``ids_crc32`` of its stored bytes. Shards are written in up to ``waves``
    passes, so shuffle files hold only one pass's token ids at a time. Shard writes are atomic and idempotent: a
    retried task writes the same bytes.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be at least 1"
        )
    spark = docs.sparkSession
    fs = FileSystemClient(spark)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    id_bytes = 2 if max(tokenizer.encoder().size - 1, end_id) < 1 << 16 else 4

    with scratch_scope(), scoped_defaults(spark, EAGER_SHUFFLE_CLEANUP):
        runs = materialize(
            _token_runs(docs, tokenizer, end_id, f"<u{id_bytes}"), compression="zstd"
        )
        # One token count per range partition is enough to compute the global offset of every run.
        partition_sizes = dict(sorted(runs.groupBy("slice").sum("tokens").collect()))
        partition_offsets = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )
        total_tokens = sum(partition_sizes.values())
        layout = ShardLayout(
            tokenizer.name,
            id_bytes,
            end_id,
            key,
            total_tokens,
            sequence_length,
            sequences_per_shard,
        )
        wave_bounds = sorted(
            {layout.shards * wave // waves for wave in range(waves + 1)}
        )
        for wave, (start, stop) in enumerate(pairwise(wave_bounds)):
            fragments = _split_into_fragments(
                runs, partition_offsets, layout, range(start, stop)
            )
            index_df = _write_shards(
                fragments, fs.uri(folder), layout, range(start, stop)
            )
            index_df.write.parquet(f"{folder}/index/wave={wave}")

    fs.create_record(f"{folder}/layout.json", asdict(layout))
    index_paths = [f"{folder}/index"] if layout.shards else []
    return (
        spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        .parquet(*index_paths)
        .select(*_INDEX_SCHEMA.names)
    )


def read_layout(folder: str) -> ShardLayout:
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/layout.json") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking to ``first_slot`` and then reading sequentially."""
    layout = read_layout(folder)
    fs, path = _resolve_filesystem(folder)
    for shard, slots in groupby(
        range(first_slot, layout.sequences),
        lambda slot: slot // layout.sequences_per_shard,
    ):
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(
                max(0, first_slot - shard * layout.sequences_per_shard) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


@contextmanager
def _atomic_write(
    system: FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Yield a temporary file that is renamed to ``name`` on success and deleted on failure."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        with system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            yield file
        system.move(temp_path, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            system.delete_file(temp_path)
        raise


def _token_runs(
    docs: DataFrame, tokenizer: BroadcastTokenizer, end_id: int, dtype: str
) -> DataFrame:
    """Sort and tokenize documents into short runs of ids, each with its partition (``slice``) and ``offset`` within it."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            ids = tokenizer.encoder().ids(batch["text"], end_id)[0].astype(dtype)
            run_bounds = np.append(np.arange(0, len(ids), _RUN_TOKENS), len(ids))
            columns = [
                np.full(len(run_bounds) - 1, partition_id),
                offset + run_bounds[:-1],
                np.diff(run_bounds),
            ]
            yield pa.record_batch(
                [*columns, pack_binary(ids, run_bounds)], _RUNS_SCHEMA
            )
            offset += len(ids)

    # The input partition id only breaks ties between duplicates, letting a hot key span several range partitions.
    sort_columns = ["doc_id", "text_hash", "origin"]
    keyed_df = docs.select(
        doc_id(), text_hash(), F.spark_partition_id(), text_bytes()
    ).toDF(*sort_columns, "text")
    sorted_df = keyed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_df.select("text").mapInArrow(encode, from_arrow_schema(_RUNS_SCHEMA))


def _split_into_fragments(
    runs: DataFrame,
    partition_offsets: dict[int, int],
    layout: ShardLayout,
    shards: range,
) -> DataFrame:
    """Split runs at sequence boundaries and keep the fragments whose slots belong to ``shards``."""
    permutation = FeistelPermutation(layout.sequences, layout.key)
    seq_len = layout.sequence_length

    def split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = (
                np.array(
                    [
                        partition_offsets[partition]
                        for partition in batch["slice"].to_pylist()
                    ]
                )
                + batch["offset"].to_numpy()
            )
            stops = starts + batch["tokens"].to_numpy()
            fragment_counts = (stops - 1) // seq_len - starts // seq_len + 1
            sequence_ids = expand_ranges(starts // seq_len, fragment_counts)
            positions = np.maximum(
                sequence_ids * seq_len, np.repeat(starts, fragment_counts)
            )
            lengths = (
                np.minimum(
                    (sequence_ids + 1) * seq_len, np.repeat(stops, fragment_counts)
                )
                - positions
            )
            ids = pack_binary(
                unpack_binary(batch["ids"])[0],
                np.append(0, np.cumsum(lengths)) * layout.id_bytes,
            )
            slots = permutation.forward(sequence_ids)
            shard_ids = slots // layout.sequences_per_shard
            fragments = pa.record_batch(
                [slots, sequence_ids, positions, ids], _FRAGMENTS_SCHEMA
            )
            yield fragments.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    return runs.mapInArrow(split_runs, from_arrow_schema(_FRAGMENTS_SCHEMA))


def _write_shards(
    fragments: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> DataFrame:
    """Assign each task a range of whole shards to stream to files, and return their index rows."""
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(
            rows, lambda row: row[0] // layout.sequences_per_shard
        ):
            index_rows = []
            with _atomic_write(fs, path, _shard_name(shard)) as file:
                for (slot, sequence_id), sequence_rows in groupby(
                    shard_rows, itemgetter(0, 1)
                ):
                    ids = b"".join(row[-1] for row in sequence_rows)
                    record = ids + padding[len(ids) :]
                    location = shard, len(index_rows) * layout.stride
                    index_rows.append(
                        (
                            slot,
                            sequence_id,
                            *location,
                            len(ids) // layout.id_bytes,
                            zlib.crc32(record),
                        )
                    )
                    file.write(record)
            yield pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA)

    # Slots are dense, so ranges balance without sampling. Cap the task count: a large corpus has millions of shards.
    num_partitions = min(
        len(shards),
        int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = F.expr(
        f"CAST((slot DIV {layout.sequences_per_shard} - {shards.start}) * {num_partitions} DIV {len(shards)} AS INT)"
    )
    partitioned_df = fragments.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("slot", "position")
    return partitioned_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
