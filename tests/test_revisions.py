"""Test that recrawled products and reloaded rates persist across a full build."""

from datetime import date

from tests.comparing import assert_same_rows
from tests.making import make_rate, make_source_df
from tillhouse.models.rates import get_latest_rates, apply_reloaded_rates
from tillhouse.plans.build import build
from tillhouse.plans.jobs import reload_rates_and_rebuild


def make_rate_update(code: str, usd_rate: str) -> dict:
    return make_rate(code, usd_rate, rate_id=1, effective_date=date(2024, 1, 1))


def test_later_sheet_edit_overrides_reloaded_rate(spark):
    def make_rates_df(**rates: str):
        return make_source_df(
            spark,
            "currency_rates",
            [make_rate(code, usd_rate) for code, usd_rate in rates.items()],
        )

    codes = ("EUR", "GBP", "CHF", "SEK", "NOK")
    history_df = make_source_df(
        spark, "currency_rate_history", [make_rate_update(code, "9") for code in codes]
    )
    reloaded_df = get_latest_rates(
        make_rates_df(USD="1", EUR="2", GBP="3", CHF="4"), history_df
    )
    revised_df = apply_reloaded_rates(
        make_rates_df(USD="1", EUR="2", GBP="5", NOK="6"), reloaded_df
    )
    expected = {"USD": 1, "EUR": 9, "GBP": 5, "SEK": 9, "NOK": 6}
    assert_same_rows(
        revised_df["currency_code", "exchange_rate_to_usd"], list(expected.items())
    )
