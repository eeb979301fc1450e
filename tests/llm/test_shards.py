"""Tests that shards store the token stream losslessly, shuffled by key, and that reads can resume at any slot."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from tests.llm.making import (
    documents,
    edge_case_rows,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.permutation import FeistelPermutation
from tillhouse.llm.shards import (
    _atomic_write,
    read_layout,
    read_sequences,
    write_training_shards,
)

BYTE_BPE, END = "byte_bpe_50k.json", 50256


def write(spark, docs_df, output_dir: Path, **options):
    options = {
        "end_id": END,
        "sequence_length": 50,
        "sequences_per_shard": 16,
        "waves": 2,
        **options,
    }
    return write_training_shards(
        docs_df, str(output_dir), BroadcastTokenizer(spark, BYTE_BPE), **options
    )


def read_token_stream(shard_dir: Path) -> np.ndarray:
    layout = read_layout(str(shard_dir))
    slots = FeistelPermutation(layout.sequences, layout.key).forward(
        np.arange(layout.sequences)
    )
    return np.array(list(read_sequences(str(shard_dir))))[slots].ravel()[
        : layout.tokens
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutations_are_uncorrelated_and_need_no_lookup_table():
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).forward(np.arange(10_000)) for key in "ab"
    )
    pairs = [
        (slots_a, slots_b),
        (slots_a, np.arange(10_000)),
        (slots_a[1:], slots_a[:-1]),
    ]
    assert all(abs(np.corrcoef(*pair)[0, 1]) < 0.04 for pair in pairs)
    large_permutation = FeistelPermutation(10**15, "a")
    assert large_permutation.backward(
        large_permutation.forward([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]


def test_edge_case_rows_round_trip(spark, tmp_path, library_ids, many_partitions):
    rows = edge_case_rows(long_words=3000)
    index = (
        write(spark, with_conflicting_columns(documents(spark, rows)), tmp_path)
        .orderBy("slot")
        .collect()
    )
    stream = read_token_stream(tmp_path)
    stored_ids = [
        ids[:-1].tolist()
        for ids in np.split(stream, np.flatnonzero(stream == END) + 1)[:-1]
    ]
    assert sorted(stored_ids) == sorted(
        library_ids(BYTE_BPE, text) for _, text, _ in rows
    )

    assert (
        [row.slot for row in index]
        == list(range(len(index)))
        != [row.sequence_id for row in index]
    )
    assert sum(row.n_tokens for row in index) == len(stream)
    for row in index:
        shard = (tmp_path / f"shard-{row.shard:08d}.bin").read_bytes()
        assert (
            zlib.crc32(shard[row.byte_offset : row.byte_offset + 100]) == row.ids_crc32
        )
    for start_slot in (1, 16, 37, len(index)):
        resumed_checksums = [
            zlib.crc32(ids) for ids in read_sequences(str(tmp_path), start_slot)
        ]
        assert resumed_checksums == [row.ids_crc32 for row in index[start_slot:]]


def test_shard_contents_depend_on_key_but_not_on_partitioning(
    spark, tmp_path, many_partitions
):
    rows = [(i // 2, random_text(i % 15, 20)) for i in range(30)]
    contents = []
    for name, num_partitions, key in [
        ("one", 1, "a"),
        ("five", 5, "a"),
        ("other", 1, "b"),
    ]:
        write(
            spark,
            documents(spark, rows, num_partitions),
            tmp_path / name,
            key=key,
            waves=1,
        )
        contents.append(
            [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]
        )
    assert contents[0] == contents[1] != contents[2]


def test_shards_are_distributed_evenly_across_tasks(spark, tmp_path):
    write(
        spark,
        documents(spark, [(1, random_text(1, 2000))]),
        tmp_path,
        sequences_per_shard=2,
        waves=1,
    )
    shards_by_task = [
        sorted(set(pq.read_table(path)["shard"].to_pylist()))
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert len(shards_by_task) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [shard for shards in shards_by_task for shard in shards] == list(
        range(read_layout(str(tmp_path)).shards)
    )
    assert 1 < min(map(len, shards_by_task)) >= max(map(len, shards_by_task)) - 1


def test_failed_atomic_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ConnectionError), _atomic_write(
        LocalFileSystem(), str(tmp_path), "shard.bin"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert not any(tmp_path.iterdir())


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write(spark, documents(spark, [(1, None)]), tmp_path, end_id=70_000)
    assert read_layout(str(tmp_path)).id_bytes == 4 and read_token_stream(
        tmp_path
    ).tolist() == [70_000]


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert (
        write(spark, documents(spark, []), tmp_path).collect()
        == list(read_sequences(str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write(spark, documents(spark, []), tmp_path)


def test_training_shards_job_concatenates_documents_in_id_order(
    spark, sample, tmp_path, library_ids
):
    jobs.training_shards(spark, sample, str(tmp_path))
    expected = [
        token
        for _, text, _ in sorted(read_corpus_rows(sample))
        for token in [*library_ids(BYTE_BPE, text), END]
    ]
    assert read_token_stream(tmp_path).tolist() == expected
