"""Test the models' business rules on inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.making import to_epoch_seconds, make_event, make_item
from tillhouse.models.mart import COLUMNS
from tillhouse.quality.jobs import cleaning_repair_impact

DUPLICATE_IP_LOCATIONS = [
    {"ip": "192.0.2.1", "country_long": "Aland", "region": "-", "city": None},
    {"ip": "192.0.2.1", "country_long": "Norland", "region": "East", "city": "Aby"},
]


def test_reports_impact_of_each_cleaning_repair(spark, warehouse_of):
    warehouse = warehouse_of(
        raw_events=[
            make_event(
                cart_products=[
                    make_item(price="Free"),
                    make_item(price="1,50 $"),
                    make_item(price="100", currency="EUR"),
                ]
            )
        ],
        raw_ip_locations=DUPLICATE_IP_LOCATIONS,
    )
    assert_same_rows(
        cleaning_repair_impact(spark, warehouse.sources.folder),
        [
            ("none", 4, 500, 0, 0),
            ("free_as_zero", 6, 500, 0, 0),
            ("strip_suffix", 4, 203, -297, Decimal("-59.4")),
            ("accept_iso_codes", 4, 520, 20, 4),
            ("one_place_per_address", 2, 250, -250, -50),
            ("all", 3, Decimal("111.5"), Decimal("-388.5"), Decimal("-77.7")),
        ],
    )
