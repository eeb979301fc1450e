"""Job entry points for data quality checks and audits.

Each job reads the warehouse published in ``target``, or else builds the models from the raw tables in ``source_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import staging
from tillhouse.models.registry import LAYERS
from tillhouse.plans.warehouse import open_models, open_warehouse
from tillhouse.quality import fact_audits, impact, monitors, source_audits
from tillhouse.quality.checks import CHECK_TYPES, RELATIONSHIPS
from tillhouse.quality.outcomes import (
    raise_on_errors,
    record_outcomes,
    summarize_outcomes,
)
from tillhouse.quality.runner import get_failing_rows_as_json, run_checks
from tillhouse.quality.suite import select_checks


def quality_suite_summary(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    select: Sequence[str] = LAYERS,
    check_types: Sequence[str] = CHECK_TYPES,
    raise_on_error: bool = False,
) -> DataFrame:
    """Run and record checks for the selected models or layers, and summarize the outcomes by layer and check type.

    Errors are counted in the ``errored`` column, or raise ``ChecksFailed`` if ``raise_on_error`` is set.
    """
    outcomes = run_checks(
        open_models(spark, source_dir, target), select_checks(select, check_types)
    )
    outcomes_df = record_outcomes(open_warehouse(spark, source_dir, target), outcomes)
    if raise_on_error:
        raise_on_errors(outcomes)
    return summarize_outcomes(outcomes_df)


def _run_layer_checks(
    spark: SparkSession, source_dir: str, target: str | None, layer: str
) -> DataFrame:
    outcomes = run_checks(
        open_models(spark, source_dir, target), select_checks([layer])
    )
    return record_outcomes(open_warehouse(spark, source_dir, target), outcomes).drop(
        "layer"
    )


def staging_quality_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Run the staging checks and return their outcomes. See :func:`failed_check_rows` for the failing rows."""
    return _run_layer_checks(spark, source_dir, target, "staging")


def dimension_quality_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Run the dimension checks and return their outcomes. See :func:`failed_check_rows` for the failing rows."""
    return _run_layer_checks(spark, source_dir, target, "dimensions")


def fact_quality_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Run the fact table checks and return their outcomes. See :func:`failed_check_rows` for the failing rows."""
    return _run_layer_checks(spark, source_dir, target, "facts")


def failed_check_rows(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    select: Sequence[str] = LAYERS,
    check_types: Sequence[str] = CHECK_TYPES,
) -> DataFrame:
    """Save the rows that fail any of the selected checks for later investigation."""
    models = open_models(spark, source_dir, target)
    outcomes = run_checks(models, select_checks(select, check_types))
    failing_rows = get_failing_rows_as_json(
        models, [outcome.check for outcome in outcomes if outcome.failures]
    )
    return open_warehouse(spark, source_dir, target).save(
        "quality", "failed_rows", failing_rows
    )


def source_completeness(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count null and empty values per column in the three raw sources to catch gaps before they break a build."""
    models = open_models(spark, source_dir, target)
    table_names = ("raw_events", "raw_ip_locations", "raw_products")
    return source_audits.profile_completeness(
        {name: models[name] for name in table_names}
    )


def parse_cart_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return each distinct raw price string with its format, parsed value and frequency."""
    models = open_models(spark, source_dir, target)
    return source_audits.profile_raw_prices(models["raw_events"], models.options.prices)


def zero_price_profile(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Profile the raw price strings of zero-priced items."""
    models = open_models(spark, source_dir, target)
    return source_audits.profile_zero_prices(
        models["raw_events"], models.options.prices
    )


def currency_label_audit(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report how each currency label is mapped and which labels silently default to USD."""
    models = open_models(spark, source_dir, target)
    tables = (
        models[name] for name in ("raw_events", "currency_labels", "currency_rates")
    )
    return source_audits.currency_labels(*tables, models.options)


def rejected_order_lines(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the cart items rejected in staging, with a reason for each, so that no sale is silently dropped."""
    warehouse = open_warehouse(spark, source_dir, target)
    rejected = staging.get_rejected_items(
        warehouse["raw_events"], warehouse.options.prices
    )
    return warehouse.save("quarantine", "rejected_order_lines", rejected)


def dedupe_ip_locations(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate to one location per IP address, with counts of duplicate and conflicting lookup entries."""
    return staging.deduplicate_locations(
        open_models(spark, source_dir, target)["stg_ip_locations"]
    )


def orphaned_order_lines(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Find ordered products missing from the scraped catalog, with the affected orders and lines."""
    models = open_models(spark, source_dir, target)
    return fact_audits.find_orphaned_lines(
        models["stg_sales_orders"], models["stg_products"]
    )


def fact_broken_references(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Find foreign key values with no matching dimension row, with the affected rows and revenue."""
    models = open_models(spark, source_dir, target)
    checks = select_checks(["facts"], [RELATIONSHIPS])
    models.share_order_lines(name for check in checks for name in check.tables)
    parent_tables = {check.column: models[check.parent] for check in checks}
    return fact_audits.find_broken_references(models["fact_sales_order"], parent_tables)


def duplicate_fact_keys(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Find duplicate (event, product) fact keys and attribute them to duplicate events, cart items or IP addresses."""
    models = open_models(spark, source_dir, target)
    return fact_audits.find_duplicate_keys(
        models["raw_events"], models["stg_ip_locations"], models.options.prices
    )


def revenue_reconciliation(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile monthly item counts and revenue across the raw carts, staging, the fact table and the mart."""
    models = open_models(spark, source_dir, target)
    models.share_order_lines(["stg_sales_orders", "fact_sales_order", "mart_sales"])
    return fact_audits.reconcile_layers(models)


def revenue_overstatement(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report monthly revenue net of checkout reloads, redelivered events and duplicate IPs, and the impact of each."""
    return impact.measure_overstatement(open_models(spark, source_dir, target))


def cleaning_repair_impact(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Preview how enabling each optional cleaning repair would change the fact table's row count and revenue."""
    return impact.measure_repair_impact(open_models(spark, source_dir, target).sources)


def unknown_product_monitor(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report the order count and revenue for products missing from the catalog."""
    return monitors.summarize_unknown_products(
        open_models(spark, source_dir, target).mart()
    )


def unknown_product_drift(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    expected_pct: float = 3.3,
    alert_pct: float = 5.0,
) -> DataFrame:
    """Compare the weekly share of orders with unknown products to its baseline, and count new unknown products."""
    models = open_models(spark, source_dir, target)
    models.share_order_lines(["stg_sales_orders", "fact_sales_order"])
    return monitors.summarize_unknown_products_by_week(
        models["fact_sales_order"], models.unknown_lines(), expected_pct, alert_pct
    )


def data_freshness(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest sale timestamp, overall and per store."""
    return monitors.measure_freshness(open_models(spark, source_dir, target).mart())


def price_range_outliers(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    factor: float = 10.0,
) -> DataFrame:
    """Find selling prices far outside the catalog range, which suggest parsing errors or incorrect currencies."""
    models = open_models(spark, source_dir, target)
    return monitors.find_price_outliers(
        models.mart("dim_product"), models["dim_currency_rate"], factor
    )
