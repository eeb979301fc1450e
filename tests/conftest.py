import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.making import dirty_tables, clean_tables, write_sources
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.session import build_session
from tillhouse.storage.files import FileSystemClient


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose date and time logic that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small test data."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse_of(spark, tmp_path_factory, target):
    """Return a factory that opens the test warehouse on clean source data, with optional table overrides."""

    def open_with_overrides(**tables):
        return open_warehouse(
            spark,
            write_sources(tmp_path_factory.mktemp("source"), clean_tables(**tables)),
            target,
        )

    return open_with_overrides


@pytest.fixture
def dying_at(monkeypatch):
    """Return a context manager that fails a job after it writes a table's files but before it commits them."""
    create_record = FileSystemClient.create_record

    @contextmanager
    def fail_before_commit(table: str):
        def failing_create_record(client, path, record):
            if f"/{table}/_versions/" in path:
                raise ConnectionError("the cluster went away")
            create_record(client, path, record)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the cluster went away"
        ):
            patch.setattr(FileSystemClient, "create_record", failing_create_record)
            yield

    return fail_before_commit
