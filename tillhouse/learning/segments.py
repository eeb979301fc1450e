"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.table import Table

RFM_COLUMNS = ("recency_days", "orders", "revenue_usd")

_DECIMAL_PLACES = 10

Point = Sequence[float]


@dataclass(frozen=True)
class KMeansGrid:
    """Settings for running k-means on grid cells weighted by customer count. Assignment still uses exact features.

    Binning bounds the cost of an iteration and makes initialization independent of row order and partitioning.
    """

    cells_per_deviation: int = 50
    partitions: int = 8


@dataclass(frozen=True)
class Segmentation:
    """A segmentation model over log RFM features, standardized with ``means`` and ``deviations``.

    Customers are assigned to the nearest k-means centroid in ``anchors``, while ``centres`` holds the mean features
    of each segment's members. Both are in segment order, which is by ascending mean revenue.
    """

    means: Point
    deviations: Point
    anchors: Sequence[Point]
    centres: Sequence[Point]

    @classmethod
    def fit(
        cls, customers: DataFrame, segments: int, grid: KMeansGrid = KMeansGrid()
    ) -> "Segmentation":
        feature_stats = [
            F.array(*(_round_statistic(agg_fn(value)) for value in _log_features()))
            for agg_fn in (F.avg, F.stddev_pop)
        ]
        customer_count, means, stddevs = customers.agg(
            F.count("*"), *feature_stats
        ).first()
        if not customer_count:
            return cls(means, stddevs, [means], [means])

        features = _standardize_features(means, stddevs)
        centroids = _cluster_grid(customers, features, segments, grid)
        clusters = (
            customers.groupBy(
                _nearest_point_index(features, centroids).alias("cluster")
            )
            .agg(
                F.avg("revenue_usd").alias("revenue"),
                F.array(*(_round_statistic(F.avg(x)) for x in features)).alias(
                    "centre"
                ),
            )
            .collect()
        )
        clusters.sort(key=lambda row: (row.revenue or 0, row.centre))
        return cls(
            means,
            stddevs,
            [centroids[row.cluster] for row in clusters],
            [row.centre for row in clusters],
        )

    @classmethod
    def load(cls, table: Table) -> "Segmentation":
        return cls(*table.read().first())

    def save(self, table: Table) -> None:
        point_type = "array<double>"
        schema = f"means {point_type}, deviations {point_type}, anchors array<{point_type}>, centres array<{point_type}>"
        table.replace(
            create_literal_df(
                table.spark,
                [(self.means, self.deviations, self.anchors, self.centres)],
                schema,
            )
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add each customer's 1-based ``segment`` and their Euclidean ``distance`` from its centre."""
        features = _standardize_features(self.means, self.deviations)
        centre = F.element_at(F.lit(list(self.centres)), F.col("segment"))
        assigned = customers.withColumn(
            "segment", _nearest_point_index(features, self.anchors) + 1
        )
        return assigned.withColumn(
            "distance", F.sqrt(_squared_distance(features, centre))
        )


def _round_statistic(statistic: Column) -> Column:
    """Round off the last digits, which depend on task completion order, and replace null with 0."""
    return F.zeroifnull(F.round(statistic, _DECIMAL_PLACES))


def _log_features() -> list[Column]:
    return [F.expr(f"log1p(greatest(double({name}), 0))") for name in RFM_COLUMNS]


def _standardize_features(means: Point, stddevs: Point) -> list[Column]:
    features_with_stats = zip(_log_features(), means, stddevs, strict=True)
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in features_with_stats
    ]


def _squared_distance(point: list[Column], other: Point | Column) -> Column:
    return sum((value - other[axis]) ** 2 for axis, value in enumerate(point))


def _nearest_point_index(point: list[Column], centroids: Sequence[Point]) -> Column:
    candidates = [
        F.struct(_squared_distance(point, centroid).alias("gap"), F.lit(i).alias("n"))
        for i, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))["n"]


def _cluster_grid(
    customers: DataFrame, features: list[Column], num_clusters: int, grid: KMeansGrid
) -> list[Point]:
    cell = F.array(
        *(F.rint(value * grid.cells_per_deviation) for value in features)
    ).alias("cell")
    cell_counts = (
        customers.groupBy(cell)
        .count()
        .repartition(grid.partitions, "cell")
        .sortWithinPartitions("cell")
    )
    train_df = cell_counts.select(
        array_to_vector(F.col("cell")).alias("features"), "count"
    ).cache()
    try:
        if train_df.count() <= num_clusters:
            centroids = [row.features.toArray() for row in train_df.collect()]
        else:
            centroids = (
                KMeans(k=num_clusters, weightCol="count", maxIter=100, tol=0.05, seed=1)
                .fit(train_df)
                .clusterCenters()
            )
    finally:
        train_df.unpersist()
    return [(centroid / grid.cells_per_deviation).tolist() for centroid in centroids]
