"""Generalized linear models, fitted with Spark ML and stored as a table of weights that can be queried with SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.table import Table

Family = Literal["binomial", "poisson", "gaussian"]

_INTERCEPT = "(intercept)"
_RIDGE_PENALTY = 1e-4
# Task completion order affects a weight's last digits, so weights are rounded to make runs reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    family: Family
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        family: Family,
        label_col: str,
        feature_cols: Sequence[str],
        offset: str | None = None,
    ) -> "LinearModel":
        """Fit by iteratively reweighted least squares in a few passes. The ``offset`` column has a fixed weight of 1.

        If ``examples`` is empty, training is skipped and all other weights are 0.
        """
        fixed_weights = {offset: 1.0} if offset else {}
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        train_df = assembled.select(
            "features", F.col(label_col).cast("double").alias("label"), *fixed_weights
        ).cache()
        try:
            row_count = train_df.count()
            if not row_count:
                return cls(family, 0.0, fixed_weights)
            # Regularize small training sets more strongly, as their weights could otherwise diverge.
            regression = GeneralizedLinearRegression(
                family=family, regParam=_RIDGE_PENALTY + 1 / row_count, tol=1e-4
            )
            model = (regression.setOffsetCol(offset) if offset else regression).fit(
                train_df
            )
        finally:
            train_df.unpersist()
        weights = {
            name: round(float(w), _WEIGHT_DECIMALS)
            for name, w in zip(feature_cols, model.coefficients, strict=True)
        }
        return cls(
            family, round(model.intercept, _WEIGHT_DECIMALS), weights | fixed_weights
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        rows = table.read().collect()
        weights = {row.feature: row.weight for row in rows}
        return cls(rows[0].family, weights.pop(_INTERCEPT), weights)

    def save(self, table: Table) -> None:
        table.replace(self.as_rows(table.spark))

    def as_rows(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.family, *term)
            for term in {_INTERCEPT: self.intercept, **self.weights}.items()
        ]
        return create_literal_df(
            spark, rows, "family string, feature string, weight double"
        )

    def prediction(self) -> Column:
        """Return an expression that computes the expected label from the feature columns."""
        linear_predictor = sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )
        if self.family == "binomial":
            return 1 / (1 + F.exp(-linear_predictor))
        return F.exp(linear_predictor) if self.family == "poisson" else linear_predictor
