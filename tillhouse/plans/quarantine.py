"""Build an error-free warehouse from dirty sources by quarantining rows that fail a check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, zero_if_null
from tillhouse.models.registry import LAYERS, MODELS, select_models, sources_of
from tillhouse.operators.frames import cross_join_all, union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.checks import ERROR, Check
from tillhouse.quality.runner import with_failed_checks
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import scratch_scope

QUARANTINE_LAYER = "quarantine"


def build_from_valid_rows(warehouse: Warehouse, checks: Sequence[Check]) -> Warehouse:
    """Publish each model from the valid rows of its upstream models, and return the resulting warehouse.

    A row that fails an ``error``-severity check is written in full, with its ``failed_checks``, to the model's table
    in the ``quarantine`` layer. The staging views read the persisted valid rows rather than the current sources.
    """
    warehouse.sources.verify(sources_of("mart_sales"))

    def build_model(name: str) -> DataFrame:
        error_checks = [
            check for check in checks if check.model == name and check.severity == ERROR
        ]
        # Validation writes rows to a scratch table, so they have to be repartitioned by day afterwards.
        gathered = not error_checks and MODELS[name].derive_by_day is not None
        with scratch_scope():
            checked_df = with_failed_checks(
                warehouse, warehouse.derive(name, gathered=gathered), error_checks
            )
            warehouse.save(
                QUARANTINE_LAYER,
                name,
                (
                    checked_df.filter("size(failed_checks) > 0")
                    if error_checks
                    else checked_df.limit(0)
                ),
            )
            valid_df = checked_df.filter("size(failed_checks) = 0").drop(
                "failed_checks"
            )
            if MODELS[name].is_view:
                valid_df = warehouse.save(MODELS[name].layer, name, valid_df)
            warehouse.publish(name, valid_df, gathered=gathered)
        return valid_df

    for layer in LAYERS:
        model_names = select_models([layer])
        results = zip(
            model_names,
            run_concurrently(warehouse.spark, build_model, model_names),
            strict=True,
        )
        warehouse = warehouse.showing(
            **{name: df for name, df in results if MODELS[name].is_view}
        )
    return warehouse


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the valid and quarantined row counts for each model, with revenue where applicable."""

    def compute_metrics(df: DataFrame, prefix: str) -> DataFrame:
        revenue = (
            zero_if_null(F.sum("line_total_usd"))
            if "line_total_usd" in df.columns
            else F.lit(None).cast(MONEY_TYPE)
        )
        return df.agg(
            F.count("*").alias(f"{prefix}_rows"), revenue.alias(f"{prefix}_revenue_usd")
        )

    def summarize_model(name: str) -> DataFrame:
        quarantine_stats_df = compute_metrics(
            warehouse.table(name, QUARANTINE_LAYER).read(), "quarantined"
        )
        return cross_join_all(
            compute_metrics(warehouse[name], "kept"), quarantine_stats_df
        ).withColumn("model", F.lit(name))

    columns = (
        "model",
        "kept_rows",
        "quarantined_rows",
        "kept_revenue_usd",
        "quarantined_revenue_usd",
    )
    return union_all(map(summarize_model, MODELS)).select(*columns)
