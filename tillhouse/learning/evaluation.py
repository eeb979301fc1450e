"""Logging and storage of metrics that compare a model with its baseline."""

import logging
from typing import NamedTuple

from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.warehouse import Warehouse

LAYER = "learning"

_log = logging.getLogger(__name__)


class MetricComparison(NamedTuple):
    """A metric's value for the model and for its baseline; ``None`` when there was nothing to evaluate."""

    metric: str
    model: float | None
    baseline: float | None


def report_metrics(
    warehouse: Warehouse, model_name: str, *comparisons: MetricComparison
) -> None:
    """Log the comparisons and store them in the table ``<model_name>_quality``."""
    for comparison in comparisons:
        _log.info("%s: %s is %s, against %s for the baseline", model_name, *comparison)
    metrics_df = create_literal_df(
        warehouse.spark, comparisons, "metric string, model double, baseline double"
    )
    warehouse.save(LAYER, f"{model_name}_quality", metrics_df)
