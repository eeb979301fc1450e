"""Tests for which outputs a build publishes, retains and skips."""

from datetime import date

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.making import make_df
from tillhouse.plans.build import build
from tillhouse.plans.comparison import diff_tables
from tillhouse.plans.jobs import (
    build_with_quarantine,
    publish_warehouse_catalog,
    reload_rates_and_rebuild,
)


def test_diff_tables_counts_duplicates_and_compares_value_sets(spark):
    nan = float("nan")
    schema = "key int, b string, a double"
    unchanged_rows = [(1, None, nan), (1, None, nan)]
    old_rows = [
        (2, "x", 1.0),
        (3, "x", 1.0),
        (4, "x", 1.0),
        (4, "y", 2.0),
        (5, "", 1.0),
        (None, "x", 1.0),
    ]
    new_rows = [
        (6, "x", 1.0),
        (3, "x", 1.0),
        (3, "x", 1.0),
        (4, "x", 2.0),
        (4, "y", 1.0),
        (5, None, nan),
        (None, "X", 1.0),
    ]
    assert_same_rows(
        diff_tables(
            make_df(spark, unchanged_rows + old_rows, schema),
            make_df(spark, new_rows + unchanged_rows, schema),
            "key",
        ),
        [
            ("2", "removed", 1, 0, []),
            ("3", "changed", 1, 2, []),
            ("4", "changed", 2, 2, []),
            ("5", "changed", 1, 1, ["a", "b"]),
            ("6", "added", 0, 1, []),
            (None, "changed", 1, 1, ["b"]),
        ],
    )
