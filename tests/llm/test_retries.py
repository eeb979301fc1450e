"""Tests that results are unchanged when a task fails after emitting partial output and is retried."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows
from tests.llm.making import documents, edge_case_rows, random_text
from tillhouse.llm.encoding import BroadcastTokenizer
from tillhouse.llm.jobs import pack_documents
from tillhouse.llm.mixing import Mixture
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.shards import write_training_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.storage.scratch import materialize


@pytest.fixture(scope="module")
def docs(spark):
    shared_passage_rows = [
        (doc_id, f"{random_text(doc_id)} {random_text(99, 60)}", "b")
        for doc_id in range(100, 110)
    ]
    return materialize(
        documents(spark, edge_case_rows(long_words=3000) + shared_passage_rows)
    )


@pytest.fixture
def dying_tasks(docs, monkeypatch, tmp_path_factory):
    """Return a context manager that fails partition 0 once in the ``docs`` scan and in every ``mapInArrow`` call."""
    map_in_arrow = type(docs).mapInArrow
    failure_marker_dir = tmp_path_factory.mktemp("deaths")

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if task_context.partitionId() == task_context.attemptNumber() == 0:
                    (failure_marker_dir / uuid.uuid4().hex).touch()
                    raise RuntimeError("the machine went away")

        return map_in_arrow(df, fail_first_attempt, schema)

    @contextmanager
    def inject_task_failures():
        with monkeypatch.context() as patch:
            patch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
            yield docs.mapInArrow(lambda batches: batches, docs.schema)
        assert any(failure_marker_dir.iterdir())

    return inject_task_failures


def mix(docs):
    return Mixture(docs, [1, 2, 3]).documents()


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, remove_repeats, mix, pack_documents]
)
def test_rows_are_unchanged_after_task_retry(docs, dying_tasks, operator):
    with dying_tasks() as flaky_df:
        retried = operator(flaky_df).toArrow()
    assert_same_rows(retried, operator(docs))


def test_shards_are_byte_identical_after_task_retry(spark, docs, dying_tasks, tmp_path):
    def write_and_read_shards(df, name: str):
        options = {
            "end_id": 50256,
            "sequence_length": 256,
            "sequences_per_shard": 32,
            "waves": 1,
        }
        index_df = write_training_shards(
            df,
            str(tmp_path / name),
            BroadcastTokenizer(spark, "byte_bpe_50k.json"),
            **options,
        )
        return sorted(index_df.collect()), {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*.bin")
        }

    with dying_tasks() as flaky_df:
        retried = write_and_read_shards(flaky_df, "retried")
    assert retried == write_and_read_shards(docs, "steady")
