"""Test that streaming results do not depend on micro-batch boundaries or restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.making import (
    NOON,
    arrow_table,
    dirty_tables,
    clean_tables,
    make_event,
    to_utc_datetime,
    make_item,
)
from tillhouse.definitions import build_query
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.streaming.carts import CartStream
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sales import (
    HourlyRevenueStream,
    QualityAlertStream,
    SalesFactStream,
)
from tillhouse.streaming.sessions import SessionStream
from tillhouse.streaming.upserts import CustomerStream, OrderStream

DAY_SECONDS = 86_400


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes an event file and runs a stream until all available input is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_run(stream, events):
        pq.write_table(
            arrow_table("raw_events", events),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        query = stream.start(str(input_dir))
        query.awaitTermination()
        return query

    return write_and_run


@pytest.mark.parametrize(
    ("stream_type", "defined_by"),
    [
        (SalesFactStream, "sales_fact"),
        (HourlyRevenueStream, "hourly_store_revenue"),
        (QualityAlertStream, "daily_quality_alerts"),
        (OrderStream, "first_order_events"),
        (CustomerStream, "customer_states"),
        (SessionStream, "visit_sessions"),
        (CartStream, "cart_outcomes"),
    ],
)
def test_out_of_order_and_retried_batches_match_reference_sql(
    spark, awkward, target, deliver, stream_type, defined_by
):
    class FailAfterWriteStream(stream_type):
        def store(self, batch, label):
            super().store(batch, label)
            raise ConnectionError("the cluster went away")

    warehouse = open_warehouse(spark, awkward, target)
    events = dirty_tables()["raw_events"]
    with pytest.raises(Exception, match="the cluster went away"):
        deliver(FailAfterWriteStream(warehouse), events[::3])
    deliver(stream_type(warehouse), events[1::3])
    deliver(stream_type(warehouse), events[2::3])
    assert_same_rows(
        stream_type(warehouse).result(), run_sql(awkward, build_query(defined_by))
    )


def test_late_event_merges_two_sessions(warehouse_of, deliver):
    stream = SessionStream(warehouse_of())
    deliver(
        stream,
        [
            make_event(order_id="same"),
            make_event(order_id="same", time_stamp=NOON + 3_600),
        ],
    )
    assert stream.result().count() == 2
    deliver(stream, [make_event(collection="view_product", time_stamp=NOON + 1_800)])
    assert_same_rows(
        stream.result(),
        [("phone", datetime(2023, 3, 1, 12), datetime(2023, 3, 1, 13), 3, 1)],
    )


def test_clock_skew_does_not_mark_events_late_and_late_events_count_once(
    warehouse_of, deliver
):
    stream = HourlyRevenueStream(warehouse_of())
    first = make_event()
    late = make_event(
        order_id="late", received_at=to_utc_datetime(NOON + 30 * DAY_SECONDS)
    )
    deliver(
        stream,
        [
            first,
            make_event(
                time_stamp=NOON + 900 * DAY_SECONDS, received_at=to_utc_datetime(NOON)
            ),
        ],
    )
    future_dates = [to_utc_datetime(NOON + 900 * DAY_SECONDS).date()]
    unaffected_files = stream.table(stream.name).read(future_dates).inputFiles()
    deliver(
        stream,
        [make_event(received_at=to_utc_datetime(NOON + DAY_SECONDS)), late, first],
    )
    query = deliver(stream, [late, make_event()])

    assert_same_rows(
        stream.result().select("checkouts", "revenue_usd"), [(3, 30), (1, 10)]
    )
    assert_same_rows(
        stream.table("late_checkouts").read().select("order_id"), [("late",)]
    )
    assert (
        stream.table(stream.name).read(future_dates).inputFiles()
        == unaffected_files
        != []
    )
    assert not query.lastProgress.stateOperators


def test_redelivery_is_not_counted_as_submission_regardless_of_age(
    warehouse_of, deliver
):
    stream = OrderStream(warehouse_of())
    first = make_event(order_id="same")
    resubmitted = make_event(order_id="same", time_stamp=NOON + 30 * DAY_SECONDS)
    for batch in ([first] * 25_000 + [resubmitted], [resubmitted], [first]):
        deliver(stream, batch)
    counts = stream.result().select("mongo_id", "submissions", "deliveries")
    assert_same_rows(counts, [(first["mongo_id"], 2, 25_003)])


def test_directory_replay_ingests_new_files_in_place_and_compacts_output(
    spark, tmp_path, target
):
    archive = tmp_path / "raw_events.parquet"
    archive.mkdir()
    for name, rows in clean_tables().items():
        if name != "raw_events":
            pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    stream = SalesFactStream(open_warehouse(spark, str(tmp_path), target))
    stream.compact_every = 3
    for total in (3, 6):
        for file_index in range(total - 3, total):
            pq.write_table(
                arrow_table("raw_events", [make_event()]),
                archive / f"{file_index}.parquet",
            )
        assert replay(stream).count() == total
    assert (
        len(stream.table(stream.name).labels()) == 5
        and len(stream.result().inputFiles()) < 3
    )
    assert not Path(stream.folder, "replayed").exists()


def test_single_file_replay_stages_only_new_and_required_data(warehouse_of):
    first = make_event(current_url="https://shop1.gems.example/")
    for events in (
        [first, make_event(collection="view_product")],
        [first, first, make_event(time_stamp=NOON - 90 * DAY_SECONDS)],
    ):
        stream = QualityAlertStream(warehouse_of(raw_events=events))
        result = replay(stream)
    assert_same_rows(result.select("cart_items"), [(2,), (1,)])
    assert (
        pq.read_table(Path(stream.folder, "replayed"))["current_url"].to_pylist()
        == [None] * 3
    )


def test_replay_recovers_from_failure_between_table_writes(warehouse_of, dying_at):
    stream = SalesFactStream(
        warehouse_of(
            raw_events=[
                make_event(cart_products=[make_item(), make_item(price="Free")])
            ]
        )
    )
    with dying_at(stream.name):
        replay(stream)
    assert replay(stream).count() == 1
    assert_same_rows(
        stream.table("rejected_order_lines").read().select("price", "reason"),
        [("Free", "price")],
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, warehouse_of, deliver):
    stream = QualityAlertStream(warehouse_of())
    stream.table(stream.name).replace(spark.range(1))
    with pytest.raises(ValueError, match="checkpoint is gone"):
        deliver(stream, [make_event()])
