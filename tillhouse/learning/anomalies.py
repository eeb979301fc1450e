"""Per-store anomaly detection for orders, such as misparsed prices or suspicious bulk purchases.

The baseline for each store and feature is a median and a spread on a log scale. Unlike mean and variance, these
statistics are robust to the outliers being detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.measures import filter_paid, revenue, sum_units

_FEATURES = ("order_value", "unit_price", "quantity", "price_vs_catalog")

# Interdecile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
# Lower bound on the spread. Without it, a store with mostly single-item orders would flag any two-item order.
_MIN_SPREAD = 0.25
# Order count at which a store's statistics get the same weight as the chain-wide statistics.
_MIN_PROFILE_ORDERS = 30


def build_order_features(mart: DataFrame) -> DataFrame:
    """Return one row per store and paid order, with revenue, units and log-transformed features."""
    # Catalog prices are in EUR or USD; the difference between them is well below the minimum spread.
    catalog_price = (
        "(product_min_price + greatest(product_min_price, product_max_price)) / 2"
    )
    has_price_range = "product_min_price > 0 AND product_min_price + product_max_price < double('inf')"
    lines = filter_paid(mart).selectExpr(
        "*",
        f"if({has_price_range}, log(price_usd / ({catalog_price})), NULL) AS markup",
    )
    return (
        lines.groupBy("store_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            revenue(),
            sum_units(),
            F.expr("log(max(price_usd)) AS unit_price"),
            F.expr(
                "if(max(markup) >= -min(markup), max(markup), min(markup)) AS price_vs_catalog"
            ),
        )
        .withColumns({"order_value": F.log("revenue_usd"), "quantity": F.log("units")})
    )


def fit_profiles(orders: DataFrame) -> DataFrame:
    """Compute the ``orders``, ``median`` and ``spread`` of each feature per store, plus a chain-wide rollup row."""

    def build_profile_sql(feature: str) -> str:
        p10, median, p90 = (f"{feature}[{index}]" for index in range(3))
        spread = (
            f"greatest(({p90} - {p10}) / {_NORMAL_INTERDECILE_RANGE}, {_MIN_SPREAD})"
        )
        return f"struct({feature}_orders AS orders, {median} AS median, {spread} AS spread) AS {feature}"

    # Rounding log values to two decimals keeps cardinality low, so exact percentiles need only a small histogram.
    deciles = [
        F.expr(f"percentile(round({feature}, 2), array(0.1, 0.5, 0.9)) AS {feature}")
        for feature in _FEATURES
    ]
    counts = [F.count(feature).alias(f"{feature}_orders") for feature in _FEATURES]
    stats = orders.rollup("store_id").agg(
        (F.grouping_id() == 1).alias("is_chain"), *deciles, *counts
    )
    return stats.selectExpr("store_id", "is_chain", *map(build_profile_sql, _FEATURES))


def score(orders: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Score each order by its largest absolute robust z-score, and report that feature as the ``reason``."""
    chain_profile = profiles.filter("is_chain").select(F.struct(*_FEATURES)).scalar()
    store_profiles = profiles.filter("NOT is_chain").select(
        F.col("store_id").alias("profiled"), F.struct(*_FEATURES).alias("own")
    )

    def build_blend_sql(feature: str, stat: str) -> str:
        weight = (
            f"own.{feature}.orders / (own.{feature}.orders + {_MIN_PROFILE_ORDERS})"
        )
        return f"(chain.{feature}.{stat} + zeroifnull({weight} * (own.{feature}.{stat} - chain.{feature}.{stat})))"

    def build_score_sql(feature: str) -> str:
        z_score = f"abs({feature} - {build_blend_sql(feature, 'median')}) / {build_blend_sql(feature, 'spread')}"
        return f"struct({z_score} AS score, '{feature}' AS reason)"

    return (
        orders.join(
            store_profiles, F.col("store_id").eqNullSafe(F.col("profiled")), "left"
        )
        .withColumn("chain", chain_profile)
        .withColumn(
            "oddest", F.expr(f"greatest({', '.join(map(build_score_sql, _FEATURES))})")
        )
        .select(
            "store_id", "order_id", "order_date", "revenue_usd", "units", "oddest.*"
        )
        .withColumn("is_suspect", F.col("score") > threshold)
    )
