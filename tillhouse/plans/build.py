"""Build the warehouse layer by layer.

Models in the same layer are independent and are built concurrently. Each build labels the tables it publishes
with its build ID. Publishing a table and marking it complete are therefore a single step, and an interrupted
build can resume from the state of the target.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.models.registry import LAYERS, MODELS, select_models
from tillhouse.models.staging import URL_COLUMNS
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans.journal import BuildRequest, BuildJournal
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.checks import ERROR, PASS, SKIPPED, WARN, Check
from tillhouse.quality.outcomes import CheckOutcome, raise_on_errors, record_outcomes
from tillhouse.quality.runner import run_checks
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import COMPRESSION

BUILT, KEPT = "built", "kept"


@dataclass(frozen=True)
class ModelResult:
    """A model's build action (``built``, ``kept`` or ``skipped``) and its check outcomes."""

    action: str
    outcomes: list[CheckOutcome]

    def count(self, *statuses: str) -> int:
        """Count the check outcomes with any of the given statuses."""
        return sum(outcome.status in statuses for outcome in self.outcomes)

    @property
    def status(self) -> str:
        if self.action == SKIPPED:
            return SKIPPED
        return next((status for status in (ERROR, WARN) if self.count(status)), PASS)


@dataclass(frozen=True)
class BuildResult:
    models: dict[str, ModelResult]
    finished: bool
    """False if ``stop_before`` ended the build early."""
    view_rows: dict[str, int]
    """Row count of each view that the build materialized."""

    @property
    def outcomes(self) -> list[CheckOutcome]:
        return [
            outcome for result in self.models.values() for outcome in result.outcomes
        ]

    def raise_if_failed(self) -> None:
        raise_on_errors(self.outcomes)


def build(
    warehouse: Warehouse,
    models: Iterable[str] = MODELS,
    *,
    gate: Sequence[Check] = (),
    resume: bool = False,
    stop_before: Callable[[str], bool] = lambda layer: False,
) -> BuildResult:
    """Publish the given models or layers, reading any other upstream tables from the warehouse.

    ``gate`` lists the checks to run on each model before its dependents are built. An error skips the downstream
    models and leaves their previous versions in place; warnings are non-blocking. All outcomes are recorded in
    the ``quality/check_outcomes`` table.

    With ``resume``, tables completed by the last build are reused. ``stop_before`` is called before each layer
    and can end the build early, for example to stay within a maintenance window.
    """
    model_names = select_models(models)
    warehouse.sources.verify(_get_required_sources(model_names))
    journal = BuildJournal(warehouse.spark, warehouse.target)
    request = BuildRequest(warehouse.sources.folder, warehouse.options, model_names)
    build_id = journal.resume(request) if resume else journal.start(request)
    completed = {
        name
        for name in model_names
        if resume and build_id in warehouse.table(name).labels()
    }
    results: dict[str, ModelResult] = {}

    def build_model(name: str) -> ModelResult:
        checks = [check for check in gate if check.model == name]
        if any(
            results[dep].status in (ERROR, SKIPPED)
            for dep in MODELS[name].needs
            if dep in results
        ):
            return ModelResult(SKIPPED, [CheckOutcome(check, None) for check in checks])
        if MODELS[name].is_view:
            cached_warehouse.publish(name, warehouse[name], build_id)
        elif name not in completed:
            cached_warehouse.rebuild(name, build_id)
        return ModelResult(
            KEPT if name in completed else BUILT, run_checks(cached_warehouse, checks)
        )

    with scratch_scope():
        views = _materialize_order_lines(warehouse, set(model_names) - completed, gate)
        cached_warehouse = warehouse.showing(**views)
        view_row_counts = {name: df.count() for name, df in views.items()}
        for layer in LAYERS:
            if stop_before(layer):
                break
            layer_models = [name for name in model_names if MODELS[name].layer == layer]
            results.update(
                zip(
                    layer_models,
                    run_concurrently(warehouse.spark, build_model, layer_models),
                    strict=True,
                )
            )

    result = BuildResult(results, len(results) == len(model_names), view_row_counts)
    if gate:
        record_outcomes(warehouse, result.outcomes)
    return result


def measure(
    warehouse: Warehouse,
    models: Iterable[str],
    view_row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each published model's row count and revenue, if any. Counts in ``view_row_counts`` are reused."""

    def compute_metrics(name: str) -> DataFrame:
        if name in (view_row_counts or {}):
            return create_literal_df(
                warehouse.spark,
                [(name, view_row_counts[name])],
                "model string, row_count bigint",
            )
        df = warehouse[name]
        revenue = (
            F.sum("line_total_usd")
            if "line_total_usd" in df.columns
            else F.lit(None).cast(MONEY_TYPE)
        )
        return df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue_usd"),
        )

    return union_all(map(compute_metrics, models))


def _get_required_sources(model_names: list[str]) -> set[str]:
    """Return the raw sources that these models read, directly or through a staging view."""
    views = [
        dep for name in model_names for dep in MODELS[name].needs if MODELS[dep].is_view
    ]
    return {
        input_name
        for name in model_names + views
        for input_name in MODELS[name].inputs
        if input_name not in MODELS
    }


def _materialize_order_lines(
    warehouse: Warehouse, model_names: set[str], gate: Sequence[Check]
) -> dict[str, DataFrame]:
    """Flatten and parse the events once for all models and checks, dropping long URL columns that no check uses."""
    if not any("stg_sales_orders" in MODELS[name].inputs for name in model_names):
        return {}
    unused_cols = set(URL_COLUMNS) - {check.column for check in gate}
    return {
        "stg_sales_orders": materialize(
            warehouse["stg_sales_orders"].drop(*unused_cols), compression=COMPRESSION
        )
    }
