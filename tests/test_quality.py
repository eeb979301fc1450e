"""Test that each data quality check type detects injected violations and, except for not_null, ignores nulls."""

import json
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.making import make_product
from tillhouse.quality import checks
from tillhouse.quality.runner import get_failing_rows, run_checks
from tillhouse.quality.suite import CHECKS, select_checks

CATALOG = [
    make_product("1", sku="EUR", price=1.0),
    make_product("2", sku="odd", price=-1.0),
    make_product("3", sku="odd", price=-1.0),
    make_product("4", sku="odd", price=None),
    make_product("5", sku=None, price=None),
    make_product("6", sku=None, price=0.0),
]


@pytest.mark.parametrize(
    ("declared", "failures", "failing_ids"),
    [
        (checks.not_null("raw_products", "sku"), 2, "56"),
        (checks.not_null("raw_products", "product_id"), 0, ""),
        (checks.unique("raw_products", "sku"), 1, "234"),
        (checks.unique("raw_products", "product_id"), 0, ""),
        (checks.accepted_values("raw_products", "sku", ["EUR"]), 1, "234"),
        (
            checks.expression(
                "raw_products", "price", must_be=">= 0", severity=checks.WARN
            ),
            2,
            "23",
        ),
        (
            checks.relationships(
                "raw_products", "sku", "currency_rates", "currency_code"
            ),
            3,
            "234",
        ),
    ],
)
def test_check_reports_failure_count_and_failing_rows(
    warehouse_of, declared, failures, failing_ids
):
    warehouse, (check,) = warehouse_of(raw_products=CATALOG), declared
    (result,) = run_checks(warehouse, [check])
    assert (result.failures, result.status) == (
        failures,
        check.severity if failures else "pass",
    )
    assert_same_rows(
        get_failing_rows(warehouse, check).select("product_id"),
        [(product_id,) for product_id in failing_ids],
    )


def test_suite_check_counts_and_selection():
    expected_counts = {
        "not_null": 48,
        "unique": 9,
        "accepted_values": 1,
        "expression": 16,
        "relationships": 6,
    }
    assert Counter(check.check_type for check in CHECKS) == expected_counts
    assert [
        len(select_checks([layer]))
        for layer in ("staging", "dimensions", "facts", "marts")
    ] == [23, 33, 24, 0]
    with pytest.raises(ValueError, match="Unknown check types"):
        select_checks(check_types=["uniqe"])
