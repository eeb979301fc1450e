"""Entry points that train a model, save it or its output to the warehouse's ``learning`` layer, and evaluate it.

Data from ``cutoff`` on is held out from training and used only to compare a model with its baseline, in the table
``<name>_quality``. Results are deterministic for a given input.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning import anomalies, categories, customer_outlook, forecast, uplift
from tillhouse.learning.customer_outlook import RobustnessConfig
from tillhouse.learning.evaluation import LAYER, report_metrics
from tillhouse.learning.recommender import Recommender, distinct_purchases
from tillhouse.learning.segments import KMeansGrid, Segmentation
from tillhouse.plans.warehouse import open_models, open_warehouse
from tillhouse.reports.customers import compute_rfm_measures
from tillhouse.storage.files import FileSystemClient
from tillhouse.storage.scratch import materialize, scratch_scope


@scratch_scope()
def predict_repeat_purchase(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2023, 7, 1),
    horizon_days: int = 184,
    steadying: RobustnessConfig = RobustnessConfig(),
) -> DataFrame:
    """Predict each customer's probability of ordering again within the horizon."""
    warehouse = open_warehouse(spark, source_dir, target)
    orders = customer_outlook.aggregate_order_days(
        warehouse["stg_sales_orders"], steadying
    )
    model = customer_outlook.fit_repeat_model(orders, cutoff, horizon_days, steadying)
    model.save(warehouse.table("repeat_purchase_model", LAYER))

    predictions = customer_outlook.build_customer_snapshot(
        orders, cutoff, horizon_days, steadying
    ).select(
        "user_id",
        F.col("orders").alias("history_orders"),
        F.date_sub(F.lit(cutoff), "days_quiet").alias("last_order_date"),
        "bought_again",
        model.prediction().alias("probability"),
    )
    predictions = warehouse.save(LAYER, "repeat_purchase", predictions)
    report_metrics(
        warehouse,
        "repeat_purchase",
        *customer_outlook.evaluate_repeat_model(predictions),
    )
    return predictions


@scratch_scope()
def predict_customer_value(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2023, 7, 1),
    horizon_days: int = 184,
    steadying: RobustnessConfig = RobustnessConfig(),
) -> DataFrame:
    """Predict each customer's revenue within the horizon."""
    warehouse = open_warehouse(spark, source_dir, target)
    orders = customer_outlook.aggregate_order_days(
        open_models(spark, source_dir, target)["fact_sales_order"], steadying
    )
    model = customer_outlook.ValueModel.fit(orders, cutoff, horizon_days, steadying)
    model.save(warehouse.table("customer_value_model", LAYER))

    predictions = customer_outlook.build_customer_snapshot(
        orders, cutoff, horizon_days, steadying
    ).select(
        "user_id",
        F.col("amount").alias("past_revenue_usd"),
        F.col("later_amount").alias("actual_revenue_usd"),
        model.prediction(steadying).alias("predicted_revenue_usd"),
    )
    predictions = warehouse.save(LAYER, "customer_value", predictions)
    report_metrics(
        warehouse, "customer_value", *customer_outlook.evaluate_value_model(predictions)
    )
    return predictions


@scratch_scope()
def recommend_products(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2023, 7, 1),
    count: int = 10,
    full_weight_products: int = 20,
) -> DataFrame:
    """Recommend the top ``count`` products for each customer.

    A customer's weight in the clustering is capped at that of a customer with ``full_weight_products`` products.
    """
    warehouse = open_warehouse(spark, source_dir, target)
    order_lines = warehouse["stg_sales_orders"]
    recommender = Recommender(
        distinct_purchases(order_lines.filter(F.col("order_date") < cutoff)),
        full_weight_products,
    )
    recommendations = warehouse.save(
        LAYER, "recommendations", recommender.offers(count)
    )
    holdout = distinct_purchases(order_lines.filter(F.col("order_date") >= cutoff))
    report_metrics(
        warehouse, "recommendations", recommender.judge(recommendations, holdout, count)
    )
    return recommendations


@scratch_scope()
def forecast_store_orders(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date = date(2022, 1, 1),
    cutoff: date = date(2023, 10, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each store's daily orders from ``cutoff`` on, using the history since ``first_day``."""
    warehouse = open_warehouse(spark, source_dir, target)
    actuals = forecast.daily_orders(
        warehouse["stg_sales_orders"], first_day, cutoff + timedelta(horizon_days - 1)
    )
    forecasts = (
        forecast.forecast(
            actuals.filter(F.col("day") < cutoff), first_day, cutoff, horizon_days
        )
        .join(actuals, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day",
            "zeroifnull(orders) AS actual_orders",
            "baseline_orders",
            "forecast_orders",
        )
    )
    forecasts = warehouse.save(LAYER, "store_forecast", forecasts)
    report_metrics(warehouse, "store_forecast", forecast.judge(forecasts))
    return forecasts


@scratch_scope()
def fill_missing_categories(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Predict categories for uncategorized products, and for a 20% holdout of labeled products for evaluation."""
    warehouse = open_warehouse(spark, source_dir, target)
    products = materialize(categories.assign_splits(warehouse["stg_products"]))
    train_df = products.filter("role = 'train'")
    model = None
    if not train_df.isEmpty():
        model = categories.fit(train_df)
        model_dir = f"{warehouse.target}/{LAYER}/category_model"
        model.save(
            f"{model_dir}/version-{len(FileSystemClient(spark).names(model_dir)) + 1:06d}"
        )

    predictions = warehouse.save(
        LAYER,
        "categories",
        categories.classify(model, products.filter("role != 'train'")),
    )
    report_metrics(
        warehouse,
        "categories",
        categories.judge(predictions.filter("role = 'test'"), train_df),
    )
    return predictions.selectExpr(
        "product_id",
        "role",
        "category AS actual_category",
        "predicted_category",
        "confidence",
    )


@scratch_scope()
def customer_segments(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = date(2024, 1, 1),
    segments: int = 5,
    grid: KMeansGrid = KMeansGrid(),
) -> DataFrame:
    """Assign customers to recency, frequency and monetary value (RFM) segments, numbered by ascending mean revenue."""
    warehouse = open_warehouse(spark, source_dir, target)
    customers = materialize(
        compute_rfm_measures(open_models(spark, source_dir, target).mart(), as_of)
    )
    segmentation = Segmentation.fit(customers, segments, grid)
    segmentation.save(warehouse.table("segment_model", LAYER))
    return warehouse.save(LAYER, "customer_segments", segmentation.assign(customers))


@scratch_scope()
def order_anomaly_scores(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    threshold: float = 6.0,
) -> DataFrame:
    """Score how anomalous each paid order is for its store, and on which feature. Flag scores above ``threshold``."""
    warehouse = open_warehouse(spark, source_dir, target)
    orders = materialize(
        anomalies.build_order_features(
            open_models(spark, source_dir, target).mart("dim_product")
        )
    )
    profiles = warehouse.save(LAYER, "order_profiles", anomalies.fit_profiles(orders))
    return warehouse.save(
        LAYER, "order_anomalies", anomalies.score(orders, profiles, threshold)
    )


def promotion_uplift_estimate(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date = date(2022, 1, 1),
    as_of: date = date(2024, 1, 1),
    follow_up_days: int = 180,
    min_propensity: float = uplift.MIN_PROPENSITY,
) -> DataFrame:
    """Estimate the uplift in a customer's later spending caused by a gift with their first order."""
    mart = open_models(spark, source_dir, target).mart()
    return uplift.estimate_uplift(
        uplift.first_orders(mart, first_day, as_of, follow_up_days), min_propensity
    )
