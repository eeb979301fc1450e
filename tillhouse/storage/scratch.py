"""Scratch space for intermediate results, in a directory shared across the cluster."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local_mode, scoped_defaults

# Shuffle files are not needed once a step is materialized. By default Spark keeps them until garbage collection.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[Callable[[], object]] | None] = ContextVar(
    "scratch_scope", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tillhouse-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a Parquet table gives
    downstream steps column pruning and accurate sizes for join planning. It is deleted by :func:`release`, when
    the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    with scoped_defaults(df.sparkSession, EAGER_SHUFFLE_CLEANUP):
        df.write.parquet(path, mode="errorifexists", compression=compression)

    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = partial(fs.delete, hadoop_path, True)
    if (scope := _scope.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.append(_cleanup_callbacks[materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. Call only after all dependent results are written."""
    for df in dfs:
        _cleanup_callbacks.pop(df)()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate during long runs."""
    callbacks = []
    token = _scope.set(callbacks)
    try:
        yield
    finally:
        _scope.reset(token)
        for cleanup in callbacks:
            cleanup()


def materialize_and_cleanup(
    compute: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_scope = _scope.get()
    with scratch_scope():
        df = compute()
        _scope.set(outer_scope)
        return materialize(df, compression=compression)
