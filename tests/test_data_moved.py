"""Tests for shuffle volume when no table is small enough to broadcast. All test data is synthetic."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.making import NOON, make_event, make_df, make_source_df
from tillhouse.learning.recommender import Recommender
from tillhouse.operators.days import JOIN_WITHIN_SLICES, DaySlices
from tillhouse.plans.comparison import diff_tables
from tillhouse.quality.checks import relationships, unique


@pytest.fixture
def shuffled(spark, settings):
    """Return a function that runs an action and reports its total shuffle write bytes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "4KB"})
    sc = spark.sparkContext

    def measure_shuffle_bytes(action) -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )

    return measure_shuffle_bytes


def incompressible_text_sql(seed_expr: str) -> str:
    """Return a SQL expression for a 2,048-byte string that shuffle compression cannot shrink."""
    return f"array_join(transform(sequence(1, 16), n -> sha2(concat({seed_expr}, '-', n), 512)), '')"


NUM_ROWS = 2_000
PAYLOAD_BYTES = NUM_ROWS * 2_048


def test_diff_tables_does_not_shuffle_unchanged_columns(spark, shuffled):
    old_df = spark.range(NUM_ROWS).selectExpr(
        "id", f"{incompressible_text_sql('id')} AS text", "0L AS n"
    )
    new_df = old_df.withColumn("n", F.col("id") % 2).filter("id > 0")
    expected = [
        ("0", "removed", 1, 0, []),
        *((str(n), "changed", 1, 1, ["n"]) for n in range(1, NUM_ROWS, 2)),
    ]
    assert (
        shuffled(lambda: assert_same_rows(diff_tables(old_df, new_df, "id"), expected))
        < PAYLOAD_BYTES / 4
    )


def test_diff_tables_detects_moved_nulls_swapped_values_and_changed_duplicates(spark):
    schema = "key int, a string, b string, c array<int>, d double"
    old_rows = [
        (1, "x", None, [], 1.0),
        (2, "p", "", [], 1.0),
        (3, "q", "", [], 1.0),
        (4, "", "", [1, None], 1.0),
    ]
    new_rows = [
        (1, None, "x", [], 1.0),
        (2, "q", "", [], 1.0),
        (3, "p", "", [], 1.0),
        (4, "", "", [None, 1], 1.0),
    ]
    old_rows += [(5, "", "", [], 1.0), (5, "", "", [], 1.0), (6, "", "", [], 0.0)]
    new_rows += [(5, "", "", [], 2.0), (5, "", "", [], 2.0), (6, "", "", [], -0.0)]
    assert_same_rows(
        diff_tables(
            make_df(spark, old_rows, schema), make_df(spark, new_rows, schema), "key"
        ).select("key_value", "changed_columns"),
        [("1", ["a", "b"]), ("2", ["a"]), ("3", ["a"]), ("4", ["c"]), ("5", ["d"])],
    )


def make_checkouts(spark, **overrides: str):
    """Build checkout events for ``NUM_ROWS`` customers, one order each, spread over five days."""
    column_exprs = {
        "mongo_id": "string(id)",
        "order_id": "string(id)",
        "user_id_db": "string(id)",
        "time_stamp": f"{NOON} + 86400 * (id % 5)",
    }
    template_df = make_source_df(spark, "raw_events", [make_event()]).selectExpr(
        "*", f"explode(sequence(1L, {NUM_ROWS})) AS id"
    )
    return template_df.withColumns(
        {name: F.expr(expr) for name, expr in (column_exprs | overrides).items()}
    ).drop("id")


def test_sliced_lookup_matches_left_join_and_splits_skewed_day(spark, settings):
    settings(JOIN_WITHIN_SLICES)
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "if(id < 50, date'2023-03-01', NULL) AS day", "nullif(id % 4, 0) AS key"
    )
    lookup_df = make_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key bigint, value string"
    )
    slices = DaySlices(df, "day", ["id"], size=100)
    joined_df = slices.look_up(slices.rows, lookup_df, "key").select(
        "key", "id", "day", "value"
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        max(
            count
            for _, count in slices.rows.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < NUM_ROWS / 3
    )


def test_recommendations_are_not_shuffled_and_match_top_of_full_ranking(
    spark, shuffled
):
    history_df = spark.range(600).selectExpr(
        "string(id DIV 3) AS user_id", "id % 400 AS product_id"
    )
    recommender = Recommender(history_df, 20)
    top_1_bytes, top_300_bytes = (
        shuffled(lambda k=k: recommender.offers(k).collect()) for k in (1, 300)
    )
    assert top_300_bytes < 1.5 * top_1_bytes
    assert_same_rows(
        recommender.offers(10), recommender.offers(1_000).filter("rank <= 10")
    )
