"""Test that each model beats its baseline on holdout data, has no data leakage, and is deterministic."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.making import (
    to_epoch_seconds,
    clean_tables,
    make_event,
    make_df,
    make_item,
    make_product,
    write_sources,
)
from tillhouse.definitions import build_query
from tillhouse.learning import forecast, jobs, uplift
from tillhouse.learning.evaluation import LAYER
from tillhouse.learning.segments import Segmentation
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.storage.table import Table

CUTOFF = date(2023, 7, 1)
BEFORE_CUTOFF = f"order_date < '{CUTOFF}'"
IN_HOLDOUT_PERIOD = f"order_date BETWEEN '{CUTOFF}' AND '2023-12-31'"


def select(source: str, columns: str, table: str, clauses: str = "") -> list[tuple]:
    return collect_rows(
        run_sql(source, f"SELECT {columns} FROM ({build_query(table)}) {clauses}")
    )


def read_quality_metrics(warehouse, model_name: str) -> dict[str, tuple]:
    return {
        metric: tuple(values)
        for metric, *values in collect_rows(
            warehouse.table(f"{model_name}_quality", LAYER).read()
        )
    }


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def test_recommendations_beat_best_seller_baseline(spark, large, target):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    purchase_filter = (
        "WHERE price_original > 0 AND user_id IS NOT NULL AND order_date IS NOT NULL"
    )
    for user, product_id, is_before_cutoff in select(
        large, f"user_id, product_id, {BEFORE_CUTOFF}", "order_lines", purchase_filter
    ):
        (history if is_before_cutoff else holdout)[user].add(product_id)
    for user, *rec in sorted(
        collect_rows(jobs.recommend_products(spark, large, target))
    ):
        recs_by_user[user].append(rec)
    buyer_counts = Counter(
        product_id for products in history.values() for product_id in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    assert recs_by_user.keys() == history.keys()
    hits = []
    for user, recs in recs_by_user.items():
        ranks, products, scores = zip(*recs, strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len({p for p in products if p in buyer_counts and p not in history[user]})
            == 10
        )
        if relevant := {p for p in holdout[user] if p in buyer_counts} - history[user]:
            baseline = islice((p for p in best_sellers if p not in history[user]), 10)
            hits.append(
                (not relevant.isdisjoint(products), not relevant.isdisjoint(baseline))
            )
    hit_rates = tuple(np.mean(hits, axis=0))
    assert hit_rates[0] > 1.1 * hit_rates[1]
    assert read_quality_metrics(
        open_warehouse(spark, large, target), "recommendations"
    )["hit_rate"] == pytest.approx(hit_rates)


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    events = [
        make_event(cart_products=[make_item("1"), make_item("2"), make_item("3")]),
        make_event(user_id_db="bo"),
    ]
    recs_df = jobs.recommend_products(
        spark, write_sources(tmp_path, clean_tables(raw_events=events))
    )
    assert_same_rows(recs_df.drop("score"), [("bo", 1, 2), ("bo", 2, 3)])


def test_store_forecast_beats_trailing_average_baseline(spark, large):
    daily_rows = select(
        large,
        "store_id, order_date, count(DISTINCT order_id)",
        "order_lines",
        "GROUP BY ALL",
    )
    order_counts = Counter({(store, day): orders for store, day, orders in daily_rows})
    stores = {
        store
        for store, day in order_counts
        if None not in (store, day) and date(2022, 1, 1) <= day < date(2023, 10, 1)
    }
    days = [date(2023, 10, n) for n in range(1, 29)]
    forecast_df = jobs.forecast_store_orders(spark, large)
    assert_same_rows(
        forecast_df.drop("forecast_orders"),
        [
            (
                s,
                day,
                order_counts[s, day],
                sum(order_counts[s, d - timedelta(28)] for d in days) / 28,
            )
            for s in stores
            for day in days
        ],
    )
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_rows(forecast_df)]
    ).T
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_and_customer_value_are_robust_to_event_spikes(spark, tmp_path):
    days = range(to_epoch_seconds("2022-01-01"), to_epoch_seconds("2023-10-01"), 86_400)
    regular_events = [
        make_event(user_id_db=str((day // 86_400 * 3 + n) % 200), time_stamp=day)
        for day in days
        for n in range(3)
    ]
    spike_events = [
        make_event(
            user_id_db=None, device_id=None, time_stamp=to_epoch_seconds("2023-08-01")
        )
        for _ in range(1_000)
    ]
    duplicate_events = [make_event(user_id_db="0")] * 20_000
    source = write_sources(
        tmp_path,
        clean_tables(raw_events=regular_events + spike_events + duplicate_events),
    )
    assert [
        row[4] for row in collect_rows(jobs.forecast_store_orders(spark, source))
    ] == pytest.approx([3] * 28, rel=0.05)
    predicted_revenue = sum(
        row[3] for row in collect_rows(jobs.predict_customer_value(spark, source))
    )
    assert predicted_revenue == pytest.approx(184 * 3 * 10, rel=0.3)


@pytest.mark.parametrize("factor", [2.5, 4, 20])
def test_forecast_repeats_annual_sale_week_at_any_magnitude(factor):
    daily_totals = np.full(638, 100.0)
    daily_totals[280:287] *= factor
    predicted, _ = forecast.fit_chain_forecast(
        daily_totals, date(2022, 1, 1), horizon_days=28
    )
    assert predicted[645:652] == pytest.approx(100 * factor, rel=0.05)
    assert predicted[652:] == pytest.approx(100, rel=0.05)


@pytest.mark.parametrize(
    ("training", "guess"), [([make_product("1", category="")], ""), ([], None)]
)
def test_holdout_categories_are_never_predicted(spark, tmp_path, training, guess):
    catalog = [
        *training,
        make_product("5", category="Secret"),
        make_product("6", category=None, product_name=""),
    ]
    predictions_df = jobs.fill_missing_categories(
        spark, write_sources(tmp_path, {"raw_products": catalog})
    )
    assert_same_rows(
        predictions_df.select("product_id", "predicted_category"),
        [(5, guess), (6, guess)],
    )


def test_segments_have_lower_inertia_than_rfm_score_baseline(spark, large):
    rows = sorted(collect_rows(jobs.customer_segments(spark, large)))
    rfm_rows = sorted(collect_rows(run_sql(large, build_query("customer_rfm_scores"))))
    assert [row[:4] for row in rows] == [row[:4] for row in rfm_rows]

    features = np.array([row[1:4] for row in rows], dtype=float)
    scaled_features = (np.log1p(features) - np.log1p(features).mean(axis=0)) / np.log1p(
        features
    ).std(axis=0)

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        return np.linalg.norm(scaled_features[:, None] - centroids, axis=2)

    segments = np.array([row[4] - 1 for row in rows])
    baseline_segments = np.array([row[6] - 1 for row in rfm_rows])
    assigned_distances = np.choose(segments, compute_distances(segments).T)
    assert [row[5] for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (compute_distances(segments).argmin(axis=1) == segments).mean() > 0.99
    assert (assigned_distances**2).sum() < (
        np.choose(baseline_segments, compute_distances(baseline_segments).T) ** 2
    ).sum()
    assert np.all(
        np.diff([features[segments == segment, 2].mean() for segment in range(5)]) > 0
    )


def test_identical_customers_share_segment_after_model_reload(spark, target):
    rows = [(3, 1, 10.0)] * 3 + [(3, 1, 900.0)] * 2
    customers_df = make_df(
        spark, rows, "recency_days int, orders int, revenue_usd double"
    )
    Segmentation.fit(customers_df, segments=5).save(Table(spark, target))
    assigned_df = Segmentation.load(Table(spark, target)).assign(customers_df)
    assert_same_rows(
        assigned_df.selectExpr("segment", "distance < 1e-6"),
        [(1, True)] * 3 + [(2, True)] * 2,
    )


def test_injected_anomalies_are_detected_per_store(spark, tmp_path):
    def make_order(store: str, price: int, amount: int, **fields) -> dict:
        return make_event(
            store_id=store,
            cart_products=[make_item(price=str(price), amount=amount)],
            **fields,
        )

    events = [make_order("retail", 10 + n % 5, 1 + n % 2) for n in range(400)]
    events += [make_order("wholesale", 10 + n % 5, 150 + n) for n in range(100)]
    events += [
        make_order("retail", 1_290, 1, order_id="misread"),
        make_order("retail", 12, 200, order_id="bulk"),
    ]
    scores_df = jobs.order_anomaly_scores(
        spark, write_sources(tmp_path, clean_tables(raw_events=events))
    )
    assert scores_df.count() == len(events)
    assert_same_rows(
        scores_df.filter("is_suspect").select("order_id"), [("misread",), ("bulk",)]
    )


def test_adjusted_uplift_recovers_true_effect_under_confounding(spark):
    rng, rows = random.Random(1), []
    for _ in range(6_000):
        store = rng.choice([0, 1])
        log_first_value = rng.gauss(0, 1)
        got_gift = rng.random() < 1 / (1 + np.exp(1 - log_first_value - store))
        later_revenue = (
            500 + 100 * log_first_value + 200 * store + 50 * got_gift + rng.gauss(0, 50)
        )
        rows.append((got_gift, str(store), CUTOFF, log_first_value, 1.0, later_revenue))
    numeric_fields = (
        "log_first_value double, log_first_units double, later_revenue double"
    )
    schema = f"got_gift boolean, store string, month date, {numeric_fields}"
    estimates = {
        row.method: row
        for row in uplift.estimate_uplift(make_df(spark, rows, schema)).collect()
    }
    assert estimates["unadjusted"].low_usd > 150
    for method in ("propensity_weighted", "doubly_robust"):
        assert estimates[method].low_usd < 50 < estimates[method].high_usd
    assert estimates["doubly_robust"].standard_error < 3


def test_uplift_uses_fixed_follow_up_window(spark, tmp_path):
    def make_order(user: str, day: int, *prices: str) -> dict:
        cart = [make_item(price=price) for price in prices]
        return make_event(
            user_id_db=user,
            time_stamp=to_epoch_seconds(f"2023-03-{day:02d}"),
            cart_products=cart,
        )

    treated_events = [
        make_order("ada", 1, "10", "0"),
        make_order("ada", 11, "7"),
        make_order("ada", 12, "1000"),
    ]
    control_events = [
        make_order("bo", 21, "10"),
        make_order("bo", 31, "2"),
        make_order("too recent", 22, "10"),
    ]
    source = write_sources(
        tmp_path, clean_tables(raw_events=treated_events + control_events)
    )
    estimates_df = jobs.promotion_uplift_estimate(
        spark, source, as_of=date(2023, 4, 1), follow_up_days=10
    )
    assert_same_rows(
        estimates_df.select("customers", "gifted_customers", "uplift_usd"),
        [(2, 1, 5.0)] * 3,
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "hindsight"),
    [
        (jobs.predict_repeat_purchase, "2023-07-01", ["bought_again"]),
        (jobs.predict_customer_value, "2023-07-01", ["actual_revenue_usd"]),
        (jobs.recommend_products, "2023-07-01", []),
        (jobs.forecast_store_orders, "2023-10-01", ["actual_orders"]),
    ],
)
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, sample, tmp_path, job, cutoff, hindsight
):
    tables = {
        name: pq.read_table(Path(sample, f"{name}.parquet")).to_pylist()
        for name in SOURCE_SCHEMAS
    }
    history = [
        row
        for row in reversed(tables["raw_events"])
        if (row["time_stamp"] or 0) < to_epoch_seconds(cutoff)
    ]
    pre_cutoff_source = write_sources(tmp_path, tables | {"raw_events": history})
    assert sorted(
        collect_rows(job(spark, pre_cutoff_source).drop(*hindsight))
    ) == sorted(collect_rows(job(spark, sample).drop(*hindsight)))
