"""Test report parameters, since the SQL definitions cover only the default values."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.making import (
    to_epoch_seconds,
    clean_tables,
    make_event,
    make_item,
    make_product,
    write_sources,
)
from tillhouse.quality.jobs import price_range_outliers
from tillhouse.reports import jobs


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write one order per day for March 1-6, priced at ten times the day number. Even days are Chains orders from Farland."""
    events = [
        make_event(
            time_stamp=to_epoch_seconds(f"2023-03-0{day}"),
            ip=f"192.0.2.{day % 2}",
            cart_products=[make_item(str(day % 2), f"{day}0")],
        )
        for day in range(1, 7)
    ]
    countries = ["Farland", "Norland"]
    tables = clean_tables(
        raw_events=events,
        raw_products=[make_product("0", category="Chains"), make_product("1")],
        raw_ip_locations=[
            {"ip": f"192.0.2.{n}", "country_long": name}
            for n, name in enumerate(countries)
        ],
    )
    return write_sources(tmp_path_factory.mktemp("march"), tables)


def march(day: int) -> date:
    return date(2023, 3, day)


def test_scorecards_compare_with_previous_period_of_equal_length(spark, source):
    scorecards_df = jobs.period_scorecards(
        spark, source, first_day=march(4), last_day=march(5)
    )
    assert_same_rows(
        scorecards_df.filter("metric = 'revenue'"), [("revenue", 90.0, 50.0, 80.0)]
    )


def test_scorecards_without_previous_period(spark, source):
    scorecards_df = jobs.period_scorecards(
        spark, source, first_day=march(1), last_day=march(3), category="Rings"
    )
    expected = [
        ("revenue", 40.0, 0.0),
        ("orders", 2.0, 0.0),
        ("units", 2.0, 0.0),
        ("aov", 20.0, None),
    ]
    assert_same_rows(scorecards_df, [(*row, None) for row in expected])


def test_dashboard_filters_by_date_range_and_country(spark, source):
    panels_df = jobs.revenue_dashboard_refresh(
        spark, source, first_day=march(2), last_day=march(5), country="Farland"
    )
    labels = [
        ("total", "all"),
        ("month", "2023-03"),
        ("country", "Farland"),
        ("product", "Ring 0"),
    ]
    assert_same_rows(panels_df, [(*label, 2, 2, 60, 30.0) for label in labels])


def test_period_defaults_to_twelve_months_ending_at_latest_event(spark, source):
    trend_df = jobs.dashboard_revenue_trend(
        spark, source, first_day=None, last_day=None
    )
    assert [row.order_date for row in trend_df.collect()] == list(
        map(march, range(1, 7))
    )
    later_trend_df = jobs.dashboard_revenue_trend(
        spark, source, first_day=None, last_day=date(2024, 3, 4)
    )
    assert [row.order_date for row in later_trend_df.collect()] == [march(5), march(6)]


def test_period_rejects_end_date_before_start_date(spark, source):
    with pytest.raises(ValueError, match="before it starts"):
        jobs.dashboard_revenue_trend(
            spark, source, first_day=march(2), last_day=march(1)
        )


def test_top_country_revenue_share_is_relative_to_all_countries(spark, source):
    ((country, *_, share),) = collect_rows(
        jobs.revenue_by_country(spark, source, count=1)
    )
    assert (country, str(share)) == ("Farland", "57.14")


def test_rolling_sums_include_days_before_period_start(spark, source):
    rolling_df = jobs.rolling_store_revenue(
        spark, source, first_day=march(7), last_day=march(8)
    )
    assert_same_rows(
        rolling_df, [("1", march(7), 0, 210, 210, 1), ("1", march(8), 0, 200, 210, 1)]
    )


def test_price_outliers_use_catalog_range_in_usd(spark, source):
    outliers_df = price_range_outliers(spark, source, factor=2.0)
    assert_same_rows(
        outliers_df.select("price_usd", "direction"), [(50, "high"), (60, "high")]
    )
