"""Model registry: the layer, dependencies and build function of each model, by name."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.models import dimensions, fact, mart, rates, staging
from tillhouse.models.options import ModelOptions
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.sources.raw import Sources
from tillhouse.storage.scratch import materialize

LAYERS = ("staging", "dimensions", "facts", "marts")


def _dimensions_by_name(tables: Iterable[DataFrame]) -> dict[str, DataFrame]:
    return dict(zip(mart.DIMENSIONS, tables, strict=True))
