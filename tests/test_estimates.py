"""Tests that sketch-based estimates stay within their stated error bounds."""

import pytest

from tests.comparing import collect_rows, run_sql
from tillhouse.definitions import build_query
from tillhouse.reports import estimates, jobs


@pytest.fixture(params=["awkward", "large"])
def source(request):
    return request.getfixturevalue(request.param)


def test_customer_reach_is_within_error_bounds(spark, source):
    exact_result = run_sql(
        source,
        f"""
        SELECT customer_country, period, count(DISTINCT user_id), count(DISTINCT order_id), sum(line_total_usd)
        FROM (SELECT *, unnest([left(order_date::TEXT, 7), left(order_date::TEXT, 4), 'all']) AS period
              FROM ({build_query("paid_sales")}) WHERE order_date IS NOT NULL)
        GROUP BY ALL
        """,
    )
    expected = {row[:2]: row[2:] for row in collect_rows(exact_result)}
    estimated = collect_rows(jobs.approx_customer_reach(spark, source))
    assert len(estimated) == len(expected)
    for country, period, customer_count, order_count, revenue in estimated:
        exact_customer_count, exact_order_count, exact_revenue = expected[
            country, period
        ]
        assert (customer_count, order_count) == pytest.approx(
            (exact_customer_count, exact_order_count), rel=0.04, abs=1
        )
        assert revenue == exact_revenue


def test_order_value_percentiles_are_within_error_bounds(spark, source):
    paid_sales_sql = f"FROM ({build_query('sales_fact')}) WHERE price_usd > 0"
    order_totals_sql = f"SELECT store_id, sum(line_total_usd)::DOUBLE AS v {paid_sales_sql} GROUP BY store_id, order_id"
    exact_result = run_sql(
        source,
        f"SELECT store_id, list(v ORDER BY v) FROM ({order_totals_sql}) GROUP BY store_id",
    )
    values_by_store = dict(collect_rows(exact_result))
    estimated = collect_rows(jobs.approx_order_value_percentiles(spark, source))
    assert len(estimated) == len(values_by_store)
    for store_id, order_count, min_value, *quantiles, max_value in estimated:
        values = values_by_store[store_id]
        assert (order_count, min_value, max_value) == pytest.approx(
            (len(values), values[0], values[-1])
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                sum(value < estimate * (1 - 1e-9) for value in values)
                <= (probability + 0.001) * order_count + 1
            )
            assert (
                sum(value <= estimate * (1 + 1e-9) for value in values)
                >= (probability - 0.001) * order_count - 1
            )


def test_heavy_hitter_ips_are_within_error_bounds(spark, source, many_partitions):
    exact_counts = dict(
        collect_rows(
            run_sql(
                source,
                "SELECT ip, count(*) FROM raw_events WHERE ip IS NOT NULL GROUP BY 1",
            )
        )
    )
    assert_heavy_hitters(
        collect_rows(jobs.approx_heavy_addresses(spark, source)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_heavy_hitter_ips_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 400 = 1 THEN 'light' ELSE string(id) END AS ip"
    heavy_hitters_df = estimates.find_heavy_hitter_ips(
        spark.range(1_000_000, numPartitions=2).selectExpr(ip_expr), 0.005
    )
    assert_heavy_hitters(
        collect_rows(heavy_hitters_df), {"heavy": 5_000, "light": 2_500}, 1_000_000
    )


def assert_heavy_hitters(
    reported: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    assert {
        ip for ip, event_count in exact_counts.items() if event_count >= 0.005 * total
    } <= {row[0] for row in reported}
    for ip, event_count, total_events, share in reported:
        assert exact_counts[ip] >= 0.004 * total
        assert abs(event_count - exact_counts[ip]) <= 0.0005 * total
        assert (total_events, share) == (total, pytest.approx(event_count / total))
