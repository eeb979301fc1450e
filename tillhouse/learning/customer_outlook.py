"""Repeat-purchase and customer value models.

Both models train on historical data only: they compute customer features at several earlier cutoffs and take the
labels from the horizon after each one. Orders on days with unusually high traffic are down-weighted, so that a single
peak day skews neither the overall prediction level nor customer recency.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.learning.evaluation import MetricComparison
from tillhouse.learning.linear import LinearModel
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordered import with_window_columns
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

_FEATURES = {
    "years_quiet": "felt_quiet / 365",
    "log_days_quiet": "log(30 + felt_quiet)",
    "years_known": "felt_known / 365",
    "rarity": "1 / sqrt(orders)",
    "is_one_off": "double(orders = 1)",
    "one_off_years_quiet": "felt_quiet / 365 / orders",
}
# Log of recent orders per day, smoothed with a prior of 0.5 orders in 60 days.
_LOG_ORDER_RATE = "log((recent_orders + 0.5) / (felt_known + 60))"
# For recency, an order with weight 0.5 is equivalent to a full-weight order placed this many days earlier.
_HALF_LIFE_DAYS = 10
# The training cutoffs, in horizons before the prediction cutoff.
_LOOKBACK_HORIZONS = (1, 1.5, 2)
# The order count at which a customer's average order value has the same weight as the typical order value.
_CREDIBILITY_ORDERS = 8


@dataclass(frozen=True)
class RobustnessConfig:
    """Caps that limit the influence of outliers on the models. No orders or customers are dropped."""

    peak_factor: float = 3.0
    """Soft cap on a day's total order weight, as a multiple of the median daily order count."""
    quiet_days: int = 730
    """Cap on days of inactivity, so that a date from a clock reset to 1970 stays in range."""
    recent_days: int = 365
    """Lookback window for a customer's order rate, and the cap on customer tenure."""
    largest_order_factor: float = 10.0
    """Cap on a customer's largest order, as a multiple of the typical order value."""
    value_variance: float = 4.0
    """Cap on the variance of log order values."""


def aggregate_order_days(
    sales: DataFrame, robustness: RobustnessConfig = RobustnessConfig()
) -> DataFrame:
    """Aggregate to one row per customer, order and day. ``amount`` is in USD for fact rows and 0 for order lines.

    ``weight`` is normally close to 1 and decreases smoothly as the day's volume exceeds the trailing four-week median.
    """
    amount = F.sum("line_total_usd") if "line_total_usd" in sales.columns else F.lit(0)
    valid_sales = sales.dropna(subset=["user_id", "order_date"])
    orders = materialize(
        valid_sales.groupBy("user_id", "order_id", "order_date").agg(
            amount.alias("amount")
        )
    )
    # The unpartitioned window has only one row per day. Decimal weights keep sums independent of row order.
    median_orders = F.percentile_approx("count", 0.5).over(
        Window.orderBy(F.unix_date("order_date")).rangeBetween(-28, 0)
    )
    weight = F.pow(
        1 + F.pow(F.col("count") / median_orders / robustness.peak_factor, 4), -0.25
    )
    weights = (
        orders.groupBy("order_date")
        .count()
        .select("order_date", weight.cast("decimal(13,12)").alias("weight"))
    )
    return orders.join(materialize(weights), "order_date")


def build_customer_snapshot(
    orders: DataFrame,
    cutoff: date,
    horizon_days: int,
    robustness: RobustnessConfig = RobustnessConfig(),
) -> DataFrame:
    """Build point-in-time features and labels for each customer who ordered before ``cutoff``.

    The labels ``later_amount``, ``bought_again`` and the weighted ``later_orders`` cover the horizon from the cutoff.
    """
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    customer_stats = (
        orders.withColumn("days_ago", days_ago)
        .filter(F.col("days_ago") > -horizon_days)
        .groupBy("user_id", "order_id", F.expr("days_ago > 0 AS is_past"))
        .agg(
            F.min("days_ago").alias("latest"),
            F.max("days_ago").alias("earliest"),
            F.sum("amount").alias("amount"),
            F.max("weight").alias("weight"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("count_if(is_past) AS orders"),
            F.expr(
                f"double(sum(if(is_past AND latest <= {robustness.recent_days}, weight, 0))) AS recent_orders"
            ),
            F.expr(
                f"min(latest - {_HALF_LIFE_DAYS} * log2(weight)) FILTER (WHERE is_past) AS felt_quiet"
            ),
            F.expr("min(latest) FILTER (WHERE is_past) AS days_quiet"),
            F.expr("max(earliest) AS days_known"),
            zero_if_null(F.expr("sum(amount) FILTER (WHERE is_past)")).alias("amount"),
            F.expr(
                "zeroifnull(double(max(amount) FILTER (WHERE is_past))) AS largest_order"
            ),
            F.expr("double(sum(if(is_past, 0, weight))) AS later_orders"),
            zero_if_null(F.expr("sum(amount) FILTER (WHERE NOT is_past)")).alias(
                "later_amount"
            ),
        )
        .withColumn("felt_quiet", F.least("felt_quiet", F.lit(robustness.quiet_days)))
        .withColumn("felt_known", F.least("days_known", F.lit(robustness.recent_days)))
    )
    derived_columns = {
        **_FEATURES,
        "log_pace": _LOG_ORDER_RATE,
        "bought_again": "later_orders > 0",
    }
    return customer_stats.filter("orders > 0").selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in derived_columns.items())
    )


def _build_training_examples(
    orders: DataFrame, cutoff: date, horizon_days: int, robustness: RobustnessConfig
) -> DataFrame:
    history = orders.filter(F.col("order_date") < cutoff)
    train_cutoffs = (
        cutoff - timedelta(round(lookback * horizon_days))
        for lookback in _LOOKBACK_HORIZONS
    )
    return union_all(
        build_customer_snapshot(history, train_cutoff, horizon_days, robustness)
        for train_cutoff in train_cutoffs
    )


def fit_repeat_model(
    orders: DataFrame,
    cutoff: date,
    horizon_days: int,
    robustness: RobustnessConfig = RobustnessConfig(),
) -> LinearModel:
    """Fit a logistic regression for the probability of a repeat purchase within the horizon."""
    examples = _build_training_examples(
        orders, cutoff, horizon_days, robustness
    ).selectExpr("*", "least(later_orders, 1) AS returned")
    return LinearModel.fit(examples, "binomial", "returned", list(_FEATURES))


@dataclass(frozen=True)
class ValueModel:
    """Predicts revenue within the horizon as the expected order count times the expected order value.

    The count comes from a Poisson regression with the customer's log order rate as an offset. The value is their
    average shrunk toward the typical order value, which limits the impact of a bad price or a heavily duplicated event.
    """

    order_count: LinearModel
    typical_order_value: float

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        cutoff: date,
        horizon_days: int,
        robustness: RobustnessConfig = RobustnessConfig(),
    ) -> "ValueModel":
        examples = _build_training_examples(orders, cutoff, horizon_days, robustness)
        order_count_model = LinearModel.fit(
            examples, "poisson", "later_orders", list(_FEATURES), offset="log_pace"
        )
        # Use the log-normal mean, which is less sensitive to a few extreme orders than the arithmetic mean.
        log_values = build_customer_snapshot(orders, cutoff, horizon_days=0).selectExpr(
            "log(amount / orders) AS value"
        )
        variance = F.least(F.var_pop("value"), F.lit(robustness.value_variance))
        (typical_value,) = log_values.agg(F.exp(F.avg("value") + variance / 2)).first()
        return cls(order_count_model, round(typical_value or 0.0, 2))

    @classmethod
    def load(cls, table: Table) -> "ValueModel":
        return cls(LinearModel.load(table), table.read().first().typical_order_value)

    def save(self, table: Table) -> None:
        weights = self.order_count.as_rows(table.spark)
        table.replace(
            weights.withColumn("typical_order_value", F.lit(self.typical_order_value))
        )

    def prediction(self, robustness: RobustnessConfig = RobustnessConfig()) -> Column:
        """Return the expected revenue for each row of :func:`build_customer_snapshot`."""
        order_value_cap = self.typical_order_value * robustness.largest_order_factor
        excess = F.greatest(F.col("largest_order") - order_value_cap, F.lit(0.0))
        smoothed_amount = (
            F.col("amount") - excess + self.typical_order_value * _CREDIBILITY_ORDERS
        )
        order_value = F.greatest(
            smoothed_amount / (F.col("orders") + _CREDIBILITY_ORDERS), F.lit(0.0)
        )
        return self.order_count.prediction() * order_value


def evaluate_repeat_model(predictions: DataFrame) -> list[MetricComparison]:
    """Compare ROC AUC with a recency baseline, and the mean predicted probability with the actual repeat rate."""
    mean_probability, repeat_rate = predictions.agg(
        F.avg("probability"), F.avg(F.col("bought_again").cast("int"))
    ).first()

    def area_under_roc(score_expr: str) -> float | None:
        labeled_scores = predictions.selectExpr(
            f"double({score_expr}) AS rawPrediction", "double(bought_again) AS label"
        )
        return (
            BinaryClassificationEvaluator(numBins=0).evaluate(labeled_scores)
            if repeat_rate and repeat_rate < 1
            else None
        )

    return [
        MetricComparison(
            "area_under_roc",
            area_under_roc("probability"),
            area_under_roc("unix_date(last_order_date)"),
        ),
        MetricComparison("share_buying_again", mean_probability, repeat_rate),
    ]


def evaluate_value_model(predictions: DataFrame) -> list[MetricComparison]:
    """Compare actual top-decile revenue when ranking by predicted vs. past revenue, and predicted vs. actual totals."""
    customer_count, predicted_total, actual_total = predictions.selectExpr(
        "count(*)", "sum(predicted_revenue_usd)", "double(sum(actual_revenue_usd))"
    ).first()
    scores = predictions.selectExpr(
        "user_id",
        "actual_revenue_usd",
        "stack(2, 'model', predicted_revenue_usd, 'baseline', double(past_revenue_usd)) AS (ranker, score)",
    )
    ranked = with_window_columns(
        scores, ["ranker"], [-F.col("score"), "user_id"], totals={"rank": F.lit(1)}
    )
    top_decile = ranked.filter(F.col("rank") <= customer_count // 10).groupBy("ranker")
    revenue_by_ranker = dict(
        top_decile.agg(F.sum("actual_revenue_usd").cast("double")).collect()
    )
    return [
        MetricComparison(
            "top_tenth_revenue_usd",
            revenue_by_ranker.get("model"),
            revenue_by_ranker.get("baseline"),
        ),
        MetricComparison("total_revenue_usd", predicted_total, actual_total),
    ]
