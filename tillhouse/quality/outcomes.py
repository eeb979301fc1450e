"""Record and summarize data quality check outcomes."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.registry import MODELS
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.checks import ERROR, PASS, SKIPPED, WARN, Check

CHECK_SCHEMA = (
    "layer string, model string, column_name string, check_type string, severity string"
)


class ChecksFailed(Exception):
    """Raised when a check with severity ``error`` fails."""


@dataclass(frozen=True)
class CheckOutcome:
    check: Check
    failures: int | None
    """The failure count, or ``None`` if the check was skipped."""

    @property
    def status(self) -> str:
        if self.failures is None:
            return SKIPPED
        return self.check.severity if self.failures else PASS

    def __str__(self) -> str:
        summary = f"{self.status:8}{self.check.check_type} on {self.check.model}.{self.check.column}"
        return f"{summary}: {self.failures} failing" if self.failures else summary


def describe_check(check: Check) -> tuple[str, ...]:
    """Return the column values that identify a check, in :data:`CHECK_SCHEMA` order."""
    layer = MODELS[check.model].layer if check.model in MODELS else "sources"
    return layer, check.model, check.column, check.check_type, check.severity


def record_outcomes(
    warehouse: Warehouse, outcomes: Iterable[CheckOutcome]
) -> DataFrame:
    """Append one row per outcome to ``quality/check_outcomes`` under a new ``run_id``, and return the outcomes."""
    rows = [
        (*describe_check(outcome.check), outcome.failures, outcome.status)
        for outcome in outcomes
    ]
    outcomes_df = create_literal_df(
        warehouse.spark, rows, f"{CHECK_SCHEMA}, failures bigint, status string"
    )
    table = warehouse.table("check_outcomes", "quality")
    table.append(
        outcomes_df.withColumns(
            {"run_id": F.lit(table.version() + 1), "checked_at": F.current_timestamp()}
        )
    )
    return outcomes_df


def raise_on_errors(outcomes: Iterable[CheckOutcome]) -> None:
    """Raise :class:`ChecksFailed` if any outcome has status ``error``. Warnings do not fail the run."""
    if failed_models := {
        outcome.check.model for outcome in outcomes if outcome.status == ERROR
    }:
        raise ChecksFailed(f"Checks failed on {', '.join(sorted(failed_models))}")


def summarize_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Count recorded outcomes by status for each layer and check type."""
    return outcomes_df.groupBy("layer", "check_type").agg(
        F.count("*").alias("checks"),
        count_status(PASS).alias("passed"),
        count_status(WARN).alias("warned"),
        count_status(ERROR).alias("errored"),
        F.sum("failures").alias("failures"),
    )


def count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)
