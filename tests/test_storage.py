from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.making import make_df
from tillhouse.storage.files import FileSystemClient
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import (
    materialize_and_cleanup,
    materialize,
    release,
    scratch_scope,
    get_scratch_root,
)
from tillhouse.storage.table import Table, TableNotPublished

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)


@pytest.fixture
def table(spark, target):
    return Table(spark, target)


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, list(rows), "day date, n int")


def local_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_read_raises_for_unpublished_table(table):
    assert not table.exists()
    with pytest.raises(TableNotPublished):
        table.read()


def test_replace_drops_stale_partitions_and_keeps_null_dates(table, days):
    table.replace(days((MONDAY, 1), (TUESDAY, 2)), day_column="day")
    table.replace(days((TUESDAY, 3), (None, 4)), day_column="day")
    assert_same_rows(table.read(), [(TUESDAY, 3), (None, 4)])


def test_replace_days_does_not_rewrite_other_partitions(table, days):
    table.replace(days((MONDAY, 1), (TUESDAY, 2), (None, 3)), day_column="day")
    monday_files = local_files(table.read([MONDAY]))
    table.replace_days(days((TUESDAY, 4), (None, 5)))
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 4), (None, 5)])
    assert local_files(table.read([MONDAY])) == monday_files


def test_self_overwrite_exposes_only_new_rows_to_parquet_readers(spark, table, days):
    table.replace(days((MONDAY, 1)))
    table.replace(table.read().withColumn("n", F.col("n") + 1))
    assert_same_rows(table.read(), [(MONDAY, 2)])
    assert_same_rows(spark.read.parquet(table.path), [(MONDAY, 2)])
    assert_same_rows(spark.read.parquet(*table.superseded_folders()), [(MONDAY, 1)])


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_commit_is_recovered_on_next_access(
    spark, table, days, monkeypatch, renames
):
    table.replace(days((MONDAY, 1), (TUESDAY, 2), (None, 3)), day_column="day")
    original_move = FileSystemClient.move
    allowed_moves = iter(range(renames))

    def move_or_fail(fs, path, destination):
        if next(allowed_moves, None) is None:
            raise ConnectionError("the cluster went away")
        original_move(fs, path, destination)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystemClient, "move", move_or_fail)
        table.replace_days(days((MONDAY, 4), (TUESDAY, 5)), label="load")
    assert table.has("load")
    assert_same_rows(
        spark.read.parquet(table.path).select("day", "n"),
        [(MONDAY, 4), (TUESDAY, 5), (None, 3)],
    )


def test_upsert_rewrites_only_files_with_matching_keys(table, days):
    table.append(days((MONDAY, 1)))
    unaffected_files = local_files(table.read())
    table.append(days((MONDAY, 2), (MONDAY, 3)).coalesce(1))
    table.upsert(days((TUESDAY, 3), (TUESDAY, 4)), "n")
    assert_same_rows(
        table.read(), [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3), (TUESDAY, 4)]
    )
    assert unaffected_files < local_files(table.read())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(100, numPartitions=4).filter(
                "if(id = 99, raise_error('executor lost'), true)"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    table.append(spark.range(1))
    assert table.read().count() == 4


def test_append_is_idempotent_per_label(table, days):
    for label, n in (("first", 1), ("second", 2), ("first", 3)):
        table.append(days((MONDAY, n)), day_column="day", label=label)
    assert table.labels() == ["first", "second"]
    assert_same_rows(table.read(), [(MONDAY, 1), (MONDAY, 2)])


def test_append_rejects_schema_mismatch(spark, table, days):
    table.replace(days((MONDAY, 1)))
    with pytest.raises(ValueError, match="holds struct<day:date,n:int>"):
        table.append(spark.range(1))


def test_empty_partitioned_table_preserves_schema(table, days):
    table.replace(days(), day_column="day")
    assert table.read().dtypes == [("day", "date"), ("n", "int")]
    assert table.read().isEmpty()


def test_files_are_sorted_by_cluster_columns(table, days):
    table.replace(
        days((MONDAY, 3), (TUESDAY, 9), (MONDAY, 1), (MONDAY, 2)),
        day_column="day",
        cluster_by=["n"],
    )
    (file,) = local_files(table.read([MONDAY]))
    assert pq.ParquetFile(file).read()["n"].to_pylist() == [1, 2, 3]


def test_compaction_merges_files_and_lists_superseded_files(table, days):
    for n in (1, 2):
        table.append(days((MONDAY, n)), day_column="day")
    original_files = {file.name for file in local_files(table.read())}

    def get_superseded_files() -> set[str]:
        return {
            file.name
            for folder in table.superseded_folders()
            for file in Path(folder).rglob("*.parquet")
        }

    assert get_superseded_files() == set()
    table.compact()
    assert_same_rows(table.read(), [(MONDAY, 1), (MONDAY, 2)])
    assert len(local_files(table.read())) == 1
    assert get_superseded_files() == original_files


def test_keyed_table_keeps_latest_row_across_compactions(spark, target, days):
    table = KeyedTable(Table(spark, target), ["day"], compact_every=2)
    table.upsert(days((MONDAY, 1), (TUESDAY, 1), (None, 1)), label="a")
    table.upsert(days((MONDAY, 2)), delete=days((MONDAY, 1), (TUESDAY, 1)), label="b")
    table.upsert(days((None, None)), label="c")
    table.upsert(days((MONDAY, 9)), label="a")
    assert_same_rows(table.read(), [(MONDAY, 2), (None, None)])


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    unscoped_files = local_files(materialize(spark.range(1)))
    with scratch_scope():
        scoped_files = local_files(materialize(spark.range(1)))
        assert all(
            file.is_relative_to(urlparse(get_scratch_root(spark)).path)
            and file.exists()
            for file in scoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files)


def test_materialize_and_cleanup_keeps_only_result_until_released(spark):
    intermediate_files = []

    def compute():
        intermediate_df = materialize(spark.range(2))
        intermediate_files.extend(local_files(intermediate_df))
        return intermediate_df.filter("id = 1")

    result = materialize_and_cleanup(compute)
    result_files = local_files(result)
    assert result.collect() == [(1,)] and not any(
        file.exists() for file in intermediate_files
    )
    release(result)
    assert not any(file.exists() for file in result_files)
    with pytest.raises(KeyError):
        release(spark.range(1))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
