"""Estimates of the causal effect of a first-order gift on a customer's later spending.

Gifts are not randomly assigned: they correlate with store, season and basket size, which also predict later
spending. The estimates adjust for these confounders, but cannot adjust for unobserved ones.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import month_start
from tillhouse.learning.linear import LinearModel
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.reports.measures import revenue
from tillhouse.storage.scratch import materialize

_CONFOUNDERS = (
    "log_first_value",
    "log_first_units",
    "store_gift_odds",
    "month_gift_odds",
)
# A propensity score closer to 0 or 1 than this would let a single customer outweigh hundreds of others.
MIN_PROPENSITY = 0.02
_Z_SCORE_95 = 1.96


def first_orders(
    mart: DataFrame, first_day: date, as_of: date, follow_up_days: int
) -> DataFrame:
    """Return the customers acquired on or after ``first_day`` whose follow-up period ended before ``as_of``.

    Each row has features of the first day's purchases, whether they included a gift, and ``later_revenue``.
    """
    customer_days = (
        mart.dropna(subset=["user_id", "order_date"])
        .groupBy("user_id", "order_date")
        .agg(
            revenue(),
            F.expr("sum(if(is_free_item, 0, quantity)) AS units"),
            F.max("is_free_item").alias("got_gift"),
            F.coalesce(F.min("store_id"), F.lit("")).alias("store"),
        )
    )
    # With one row per customer and day, the size of a window partition is bounded by the number of days.
    customer_window = Window.partitionBy("user_id").orderBy(F.unix_date("order_date"))
    later_revenue = F.sum("revenue_usd").over(
        customer_window.rangeBetween(1, follow_up_days)
    )
    visits = customer_days.withColumns(
        {"visit": F.row_number().over(customer_window), "later": later_revenue}
    )
    last_day = as_of - timedelta(follow_up_days + 1)
    return visits.filter(
        (F.col("visit") == 1) & F.col("order_date").between(first_day, last_day)
    ).select(
        "got_gift",
        "store",
        month_start("order_date").alias("month"),
        F.expr("log1p(greatest(double(revenue_usd), 0)) AS log_first_value"),
        F.expr("log1p(units) AS log_first_units"),
        F.expr("zeroifnull(double(later)) AS later_revenue"),
    )


def estimate_uplift(
    customers: DataFrame, min_propensity: float = MIN_PROPENSITY
) -> DataFrame:
    """Estimate a gift's average treatment effect in USD, with its standard error and 95% CI, using three methods.

    ``unadjusted`` is the raw difference in group means. ``propensity_weighted`` applies inverse propensity
    weighting. ``doubly_robust`` also models spending with and without a gift, and is consistent if either the outcome
    model or the propensity model is correct. Effects are null if the treatment or control group is empty.
    For the weights, the probability of a customer's observed group is clipped to at least ``min_propensity``.
    """
    scored = materialize(
        _with_weights_and_predictions(materialize(customers), min_propensity)
    )
    outcome = F.col("later_revenue")
    weight = F.col("weight")
    residual = outcome - F.when(F.col("got_gift"), F.col("with_gift")).otherwise(
        F.col("without_gift")
    )
    return union_all(
        [
            _compare_groups(scored, "unadjusted", outcome, F.lit(1.0), F.lit(0.0)),
            _compare_groups(scored, "propensity_weighted", outcome, weight, F.lit(0.0)),
            _compare_groups(
                scored,
                "doubly_robust",
                residual,
                weight,
                F.col("with_gift") - F.col("without_gift"),
            ),
        ]
    )


def _compare_groups(
    customers: DataFrame,
    method: str,
    value: Column,
    weight: Column,
    predicted_effect: Column,
) -> DataFrame:
    """Return the mean ``predicted_effect`` plus the treatment-control difference in the weighted mean of ``value``."""
    mean = F.sum(weight * value) / F.sum(weight)
    sum_of_squares = (
        F.sum((weight * value) ** 2)
        - 2 * mean * F.sum(weight**2 * value)
        + mean**2 * F.sum(weight**2)
    )
    group_stats = customers.groupBy("got_gift").agg(
        F.count("*").alias("size"),
        F.sum(predicted_effect).alias("predicted"),
        mean.alias("mean"),
        F.greatest(sum_of_squares / F.sum(weight) ** 2, F.lit(0.0)).alias("variance"),
    )
    has_both_groups = F.count("*") == 2
    effect = F.expr("sum(predicted) / sum(size) + sum(if(got_gift, mean, -mean))")
    margin = _Z_SCORE_95 * F.col("standard_error")
    return group_stats.agg(
        F.lit(method).alias("method"),
        F.expr("zeroifnull(sum(size)) AS customers"),
        F.expr("zeroifnull(sum(size) FILTER (WHERE got_gift)) AS gifted_customers"),
        F.when(has_both_groups, F.round(effect, 4)).alias("uplift_usd"),
        F.when(has_both_groups, F.round(F.sqrt(F.sum("variance")), 4)).alias(
            "standard_error"
        ),
    ).withColumns(
        {
            "low_usd": F.col("uplift_usd") - margin,
            "high_usd": F.col("uplift_usd") + margin,
        }
    )


def _with_weights_and_predictions(
    customers: DataFrame, min_propensity: float
) -> DataFrame:
    """Add each customer's inverse-propensity ``weight`` and their predicted spending with and without a gift."""
    features_df = customers
    for group_col in ("store", "month"):
        log_odds = F.expr(
            f"log((count_if(got_gift) + 1) / (count_if(NOT got_gift) + 1)) AS {group_col}_gift_odds"
        )
        features_df = features_df.join(
            prepare_for_skew_join(customers.groupBy(group_col).agg(log_odds)), group_col
        )
    features_df = materialize(features_df)

    propensity = LinearModel.fit(
        features_df, "binomial", "got_gift", _CONFOUNDERS
    ).prediction()
    observed_group_prob = F.when(F.col("got_gift"), propensity).otherwise(
        1 - propensity
    )
    predicted_outcomes = {
        name: LinearModel.fit(
            features_df.filter(condition), "gaussian", "later_revenue", _CONFOUNDERS
        ).prediction()
        for name, condition in (
            ("with_gift", "got_gift"),
            ("without_gift", "NOT got_gift"),
        )
    }
    return features_df.withColumns(
        {
            "weight": 1 / F.greatest(observed_group_prob, F.lit(min_propensity)),
            **predicted_outcomes,
        }
    )
