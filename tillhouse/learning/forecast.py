"""Forecasts of daily orders per store, several weeks ahead.

Most stores have too few orders to model individually. A single model of trend, day-of-week and yearly seasonality is
therefore fitted to the whole chain and scaled to each store's level. Store-level trend and day-of-week effects are
shrunk toward the chain's, so they deviate only as far as the store's data supports.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning.evaluation import MetricComparison
from tillhouse.reports.measures import count_orders
from tillhouse.storage.scratch import materialize

_YEAR_DAYS = 365.25
_BASELINE_DAYS = 28
_HALF_LIFE_DAYS = 270
# The scale of the Cauchy loss on daily log residuals: a day with a residual of this size gets half weight.
_LOSS_SCALE = 0.5
# The weight of days before the chain's first sale. It is nonzero only to keep the linear system solvable.
_PRE_OPENING_WEIGHT = 1e-9
# The relative noise of a daily total, and the prior scale of an ordinary week-of-year effect.
_DAILY_NOISE = 0.15
_ORDINARY_WEEK = 0.02
_SEASON_REFITS = 10
# Store-level priors: day-of-week effects are smoothed with this many pseudo-orders that follow the chain's pattern,
# and the trend is expected to be within about 10% per year of the chain's.
_WEEKDAY_PRIOR_ORDERS = 200.0
_TREND_PRECISION = 100.0


def daily_orders(order_lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count distinct ``orders`` per store and ``day``, omitting days without orders."""
    valid_lines = order_lines.filter(
        F.isnotnull("store_id") & F.col("order_date").between(first_day, last_day)
    )
    return materialize(
        valid_lines.groupBy("store_id", F.col("order_date").alias("day")).agg(
            count_orders()
        )
    )


def forecast(
    history: DataFrame, first_day: date, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return each store's forecast and recent-mean baseline from ``cutoff`` on, given its :func:`daily_orders`."""
    history_days = (cutoff - first_day).days
    daily_totals = np.zeros(history_days)
    for day, total in history.groupBy("day").sum("orders").collect():
        daily_totals[(day - first_day).days] = total
    chain_forecast, robust_weights = fit_chain_forecast(
        daily_totals, first_day, horizon_days
    )
    weights = np.pad(
        robust_weights * 0.5 ** (np.arange(history_days, 0, -1) / _HALF_LIFE_DAYS),
        (0, horizon_days),
    )

    actuals = history.selectExpr(
        "store_id", f"datediff(day, DATE '{first_day}') AS n", "orders"
    )
    date_spine = actuals.groupBy("store_id").agg(
        F.sequence(F.min("n"), F.lit(len(chain_forecast) - 1)).alias("days")
    )
    store_days = (
        date_spine.select("store_id", F.explode("days").alias("n"))
        .join(actuals, ["store_id", "n"], "left")
        .fillna({"orders": 0})
        .withColumns(
            {
                "expected": F.lit(chain_forecast)[F.col("n")],
                "weight": F.lit(weights)[F.col("n")],
            }
        )
    )
    recent_orders = F.when(F.col("n") >= history_days - _BASELINE_DAYS, F.col("orders"))
    return (
        _fit_stores(store_days)
        .select(
            "store_id",
            F.date_add(F.lit(first_day), "n").alias("day"),
            (
                F.sum(recent_orders).over(Window.partitionBy("store_id"))
                / _BASELINE_DAYS
            ).alias("baseline_orders"),
            F.round("expected", 9).alias("forecast_orders"),
        )
        .filter(F.col("day") >= cutoff)
    )


def judge(forecasts: DataFrame) -> MetricComparison:
    """Compute the sum of squared errors for the forecast and for the per-store recent-mean baseline."""
    errors = [
        F.sum(F.pow(F.col(name) - F.col("actual_orders"), 2))
        for name in ("forecast_orders", "baseline_orders")
    ]
    return MetricComparison("squared_error", *forecasts.agg(*errors).first())


def fit_chain_forecast(
    daily_totals: np.ndarray, first_day: date, horizon_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chain's expected orders for past and future days, and each past day's weight in the fit.

    Fits a ridge regression on log daily totals with a Cauchy loss, which down-weights days with large residuals
    without excluding them. Each iteration also relaxes the penalty on weeks with large effects. A sale week of any
    size therefore raises the forecast and keeps its weight, while a single-day spike or outage has little impact.
    """
    dates = [first_day + timedelta(n) for n in range(len(daily_totals) + horizon_days)]
    weekday_dummies = np.eye(7)[[day.weekday() for day in dates]]
    week_dummies = np.eye(53)[[(day.timetuple().tm_yday - 1) // 7 for day in dates]]
    design_matrix = np.column_stack(
        [
            np.ones(len(dates)),
            np.arange(len(dates)) / _YEAR_DAYS,
            weekday_dummies,
            week_dummies,
        ]
    )
    x_train = design_matrix[: len(daily_totals)]
    y_train = np.log(daily_totals + 0.5)
    weights = base_weights = np.where(
        daily_totals.cumsum() > 0, 1.0, _PRE_OPENING_WEIGHT
    )

    week_effects = np.ones(53)
    for _ in range(_SEASON_REFITS):
        penalties = [
            1e-9,
            0.1,
            *[0.1] * 7,
            *_DAILY_NOISE**2 / (week_effects**2 + _ORDINARY_WEEK**2),
        ]
        coefs = np.linalg.solve(
            (x_train.T * weights) @ x_train + np.diag(penalties),
            (x_train.T * weights) @ y_train,
        )
        week_effects = coefs[-53:]
        weights = base_weights / (1 + ((y_train - x_train @ coefs) / _LOSS_SCALE) ** 2)
    return np.exp(design_matrix @ coefs), weights


def _fit_stores(store_days: DataFrame) -> DataFrame:
    """Adjust ``expected`` for store level, then trend, then day of week. Expects one row per store and day."""

    def weighted_sum(value: Column, *partition_cols: Column) -> Column:
        return F.sum(F.col("weight") * value).over(
            Window.partitionBy("store_id", *partition_cols)
        )

    actual = F.col("orders")
    expected = F.col("expected")
    years = F.col("years")
    weekday = F.col("n") % 7
    slope = weighted_sum((actual - expected) * years) / (
        weighted_sum(expected * years * years) + _TREND_PRECISION
    )
    weekday_factor = (weighted_sum(actual, weekday) + _WEEKDAY_PRIOR_ORDERS) / (
        weighted_sum(expected, weekday) + _WEEKDAY_PRIOR_ORDERS
    )
    return (
        store_days.withColumn(
            "expected", expected * weighted_sum(actual) / weighted_sum(expected)
        )
        .withColumn(
            "years",
            (F.col("n") - weighted_sum(expected * F.col("n")) / weighted_sum(expected))
            / _YEAR_DAYS,
        )
        .withColumn("expected", expected * F.greatest(1 + slope * years, F.lit(0.0)))
        .withColumn("expected", expected * weekday_factor)
    )
