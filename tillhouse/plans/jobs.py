"""Entry points that build the whole warehouse and report on what they published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.rates import get_latest_rates
from tillhouse.models.registry import MODELS, TABLES, select_models
from tillhouse.operators.frames import create_literal_df, cross_join_all
from tillhouse.plans import quarantine
from tillhouse.plans.build import build, measure
from tillhouse.plans.catalog import build_catalog
from tillhouse.plans.comparison import diff_builds
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.quality import monitors
from tillhouse.quality.checks import ERROR, PASS, SKIPPED, WARN
from tillhouse.quality.outcomes import count_status, raise_on_errors, record_outcomes
from tillhouse.quality.runner import run_checks
from tillhouse.quality.suite import CHECKS
from tillhouse.storage.scratch import materialize, scratch_scope


def build_warehouse(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build all eleven models without quality checks and return metrics for each published model."""
    warehouse = open_warehouse(spark, source_dir, target)
    result = build(warehouse)
    layout = [
        (
            name,
            model.layer,
            "view" if model.is_view else "table",
            len(warehouse.table(name).days()) if name == "mart_sales" else None,
        )
        for name, model in MODELS.items()
    ]
    return (
        create_literal_df(
            spark,
            layout,
            "model string, layer string, stored_as string, day_partitions bigint",
        )
        .join(measure(warehouse, MODELS, result.view_rows), "model")
        .select(
            "model", "layer", "stored_as", "row_count", "revenue_usd", "day_partitions"
        )
    )


def build_with_quality_gate(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    raise_on_error: bool = False,
) -> DataFrame:
    """Build and validate each model, so that an error stops bad data from propagating downstream.

    Failures are returned as rows with status ``error``, or raise ``ChecksFailed`` if ``raise_on_error`` is set.
    """
    warehouse = open_warehouse(spark, source_dir, target)
    result = build(warehouse, gate=CHECKS)
    if raise_on_error:
        result.raise_if_failed()
    statuses = [
        (name, m.status, m.count(WARN, ERROR), m.count(SKIPPED))
        for name, m in result.models.items()
    ]
    built_models = [
        name for name, model in result.models.items() if model.status != SKIPPED
    ]
    return (
        create_literal_df(
            spark,
            statuses,
            "model string, status string, checks_failed bigint, checks_skipped bigint",
        )
        .join(measure(warehouse, built_models, result.view_rows), "model", "left")
        .select("model", "status", "row_count", "checks_failed", "checks_skipped")
    )


def build_with_quarantine(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build every model from its valid rows, quarantine the invalid rows, and summarize both.

    All checks then run on the published data; any error raises ``ChecksFailed``.
    """
    warehouse = quarantine.build_from_valid_rows(
        open_warehouse(spark, source_dir, target), CHECKS
    )
    outcomes = run_checks(warehouse, CHECKS)
    record_outcomes(warehouse, outcomes)
    raise_on_errors(outcomes)
    return quarantine.summarize_quarantine(warehouse)


def publish_warehouse_catalog(
    spark: SparkSession, source_dir: str, target: str | None = None, builds: int = 2
) -> DataFrame:
    """Publish the warehouse for external readers, with a catalog table of every model and column.

    The warehouse is first built ``builds`` times. Two builds show that a rebuild neither relocates a table nor
    duplicates its rows; 0 catalogs the existing warehouse.
    """
    warehouse = open_warehouse(spark, source_dir, target)
    for _ in range(builds):
        build(warehouse)
    return warehouse.save("catalog", "columns", build_catalog(warehouse))


def compare_builds(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    old: str = "",
    new: str = "",
) -> DataFrame:
    """Diff the builds in ``old`` and ``new``, and save the added, removed and changed keys to ``target``."""
    if not old or not new:
        raise ValueError("Name the folders of both builds, as old and new")
    warehouses = (open_warehouse(spark, source_dir, path) for path in (old, new))
    with scratch_scope():
        diff_df = diff_builds(*warehouses)
        return open_warehouse(spark, source_dir, target).save(
            "quality", "build_differences", diff_df
        )


def resume_stopped_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    stop_before: str = "facts",
) -> DataFrame:
    """Test recovery: stop a build before a layer, resume it, and report which tables were reused or built."""
    initial_warehouse = open_warehouse(spark, source_dir, target)
    build(initial_warehouse, stop_before=lambda layer: layer == stop_before)

    resumed_warehouse = open_warehouse(spark, source_dir, initial_warehouse.target)
    result = build(resumed_warehouse, resume=True)
    actions = [(name, result.models[name].action) for name in TABLES]
    return create_literal_df(spark, actions, "model string, action string").join(
        measure(resumed_warehouse, TABLES), "model"
    )


def reload_rates_and_rebuild(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the latest exchange rates from the feed and rebuild only the affected models.

    An incomplete warehouse is built first, using the rate sheet. Later builds keep a reloaded rate until that
    currency's entry in the sheet is edited.
    """
    warehouse = open_warehouse(spark, source_dir, target)
    if not all(warehouse.table(name).exists() for name in TABLES):
        build(warehouse)
    previous_versions = {name: warehouse.table(name).version() for name in TABLES}
    affected_models = select_models(["dim_currency_rate"], downstream=True)
    before_df = materialize(
        measure(warehouse, affected_models).selectExpr(
            "model", "revenue_usd AS revenue_before_usd"
        )
    )

    rates_df = get_latest_rates(
        warehouse["currency_rates"], warehouse["currency_rate_history"]
    )
    warehouse.revisions("dim_currency_rate").replace(rates_df)
    build(warehouse, affected_models)

    rebuilt_flags = [
        (name, warehouse.table(name).version() > previous_versions[name])
        for name in TABLES
    ]
    return (
        create_literal_df(spark, rebuilt_flags, "model string, rebuilt boolean")
        .join(measure(warehouse, TABLES), "model")
        .join(before_df, "model", "left")
        .selectExpr(
            "model",
            "rebuilt",
            "row_count",
            "revenue_before_usd",
            "revenue_usd AS revenue_after_usd",
        )
    )


def weekly_maintenance_run(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all models, run and record all checks, and return a one-row health summary of the mart."""
    warehouse = open_warehouse(spark, source_dir, target)
    build(warehouse)
    check_summary_df = record_outcomes(warehouse, run_checks(warehouse, CHECKS)).agg(
        count_status(PASS).alias("checks_passed"),
        count_status(WARN).alias("checks_warned"),
        count_status(ERROR).alias("checks_errored"),
        (count_status(ERROR) == 0).alias("healthy"),
    )
    mart_df = warehouse.mart()
    mart_stats_df = mart_df.agg(
        F.count("*").alias("mart_rows"), F.max("event_ts").alias("last_transaction")
    )
    unknown_products_df = monitors.summarize_unknown_products(mart_df).selectExpr(
        "orders_with_unknown_products AS unknown_product_orders",
        "pct_of_total_orders AS unknown_product_pct",
    )
    return cross_join_all(check_summary_df, mart_stats_df, unknown_products_df)
