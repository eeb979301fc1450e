"""Product recommendations based on clusters of customers with similar purchases.

Customers are clustered by purchase history, using a mixture of multinomials fitted by expectation-maximization. The
full catalog is then ranked per cluster, and each customer is recommended their cluster's top products that they have
not bought. Unlike scoring every customer-product pair, the cost scales only with the number of purchases.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning.evaluation import MetricComparison
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ordered import with_window_columns
from tillhouse.reports.measures import get_top_n
from tillhouse.storage.scratch import materialize_and_cleanup, materialize, release

_PURCHASE_KEYS = ["user_id", "product_id"]

_NUM_GROUPS = 12
_NUM_ITERATIONS = 3
# Additive smoothing: a pseudo-count of buyers per cluster and product, which limits the influence of rare products.
_PRIOR_BUYERS = 2
# Weights and log-likelihoods are summed as fixed-point integers, which keeps sums independent of row order.
_FIXED_POINT_SCALE = 1_000_000
_RANKS_PER_ROW = 1_000
_ALL_CUSTOMERS_KEY = -1


def distinct_purchases(order_lines: DataFrame) -> DataFrame:
    """Return the distinct products that each customer paid for."""
    paid_lines = order_lines.filter("price_original > 0 AND user_id IS NOT NULL")
    return materialize(paid_lines.select(_PURCHASE_KEYS).distinct())


class Recommender:
    """Trains on a ``history`` of :func:`distinct_purchases`, capping customer weights at ``full_weight_products``."""

    def __init__(self, history: DataFrame, full_weight_products: int):
        self._history = history
        self._full_weight_products = full_weight_products
        self._buyers = materialize(
            history.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        self._customers = self._group_customers()
        self._rankings = self._rank_products()

    def offers(self, top_k: int) -> DataFrame:
        """Return the ``top_k`` products in the history that each customer has not bought, with rank and score."""
        return self._offers(self._customers, top_k)

    def judge(
        self, recommendations: DataFrame, holdout: DataFrame, top_k: int
    ) -> MetricComparison:
        """Compute the hit rate among customers with a ``holdout`` purchase that could have been recommended.

        The baseline recommends the overall best sellers that each customer has not bought.
        """
        eligible_purchases = (
            holdout.join(self._customers, "user_id", "left_semi")
            .join(self._buyers, "product_id", "left_semi")
            .join(self._history, _PURCHASE_KEYS, "left_anti")
        )
        eligible_customers = semi_join(self._customers, eligible_purchases, "user_id")
        best_sellers = self._offers(
            eligible_customers.withColumn("taste", F.lit(_ALL_CUSTOMERS_KEY)), top_k
        )
        hits = (
            eligible_purchases.join(
                recommendations.selectExpr(*_PURCHASE_KEYS, "1 AS model"),
                _PURCHASE_KEYS,
                "left",
            )
            .join(
                best_sellers.selectExpr(*_PURCHASE_KEYS, "1 AS baseline"),
                _PURCHASE_KEYS,
                "left",
            )
            .groupBy("user_id")
            .agg(
                *(
                    F.zeroifnull(F.max(name)).alias(name)
                    for name in ("model", "baseline")
                )
            )
        )
        return MetricComparison(
            "hit_rate", *hits.agg(F.avg("model"), F.avg("baseline")).first()
        )

    def _group_customers(self) -> DataFrame:
        """Return each customer's cluster (``taste``) and number of ``products``.

        Each cluster is seeded with the buyers of one best seller.
        """
        seeds = [
            row.product_id
            for row in get_top_n(
                self._buyers, _NUM_GROUPS, "buyers", "product_id"
            ).collect()
        ]
        if not seeds:
            return create_literal_df(
                self._history.sparkSession,
                [],
                "user_id string, products bigint, taste int",
            )
        odds = F.array(*(F.count_if(F.col("product_id") == seed) for seed in seeds))
        customers = self._history.groupBy("user_id").agg(
            F.count("*").alias("products"), odds.alias("odds")
        )
        memberships = materialize(
            _with_membership_weights(customers, self._full_weight_products)
        )
        for _ in range(_NUM_ITERATIONS):
            memberships = self._regroup(memberships, len(seeds))
        return memberships.selectExpr(
            "user_id",
            "products",
            "int(array_position(weights, array_max(weights))) AS taste",
        )

    def _regroup(self, memberships: DataFrame, num_clusters: int) -> DataFrame:
        updated = materialize_and_cleanup(
            lambda: _with_membership_weights(
                self._odds(memberships, num_clusters), self._full_weight_products
            )
        )
        release(memberships)
        return updated

    def _odds(self, memberships: DataFrame, num_clusters: int) -> DataFrame:
        """Compute each customer's relative odds of belonging to each cluster, using leave-one-out buyer counts."""
        weighted_purchases = self._history.join(memberships, "user_id")
        demand = materialize(
            weighted_purchases.groupBy("product_id").agg(
                _sum_per_group("weights", num_clusters).alias("demand")
            )
        )
        sizes = [
            size + 1
            for size in demand.agg(_sum_per_group("demand", num_clusters)).first()[0]
        ]
        log_likelihoods = F.array(
            *(
                _log_likelihood(cluster, size / sum(sizes))
                for cluster, size in enumerate(sizes)
            )
        )
        # Join the memberships last, so that purchases stay partitioned by customer for the aggregation.
        return (
            self._history.join(demand, "product_id")
            .join(memberships, "user_id")
            .groupBy("user_id", "products")
            .agg(log_likelihoods.alias("evidence"))
            .selectExpr(
                "user_id",
                "products",
                "transform(evidence, e -> exp(e - array_max(evidence))) AS odds",
            )
        )

    def _rank_products(self) -> DataFrame:
        """Rank all products per cluster by in-cluster buyer count, breaking ties by overall buyer count."""
        cluster_ids = F.explode(F.lit([_ALL_CUSTOMERS_KEY, *range(1, _NUM_GROUPS + 1)]))
        cluster_buyers = (
            self._history.join(self._customers, "user_id")
            .groupBy("taste", "product_id")
            .count()
        )
        scores = (
            self._buyers.withColumn("taste", cluster_ids)
            .join(cluster_buyers, ["taste", "product_id"], "left")
            .selectExpr(
                "taste",
                "product_id",
                "zeroifnull(count) + buyers / (buyers + 1) AS score",
            )
        )
        order_by = [-F.col("score"), "product_id"]
        return materialize(
            with_window_columns(scores, ["taste"], order_by, totals={"place": F.lit(1)})
        )

    def _offers(self, customers: DataFrame, top_k: int) -> DataFrame:
        """Build recommendations. A customer with n products needs only their cluster's first n + ``top_k`` ranks."""
        fits_in_row = F.col("products") + top_k <= _RANKS_PER_ROW
        recommendations = self._offers_near_the_top(
            customers.filter(fits_in_row), top_k
        )
        heavy_buyers = materialize(customers.filter(~fits_in_row))
        return (
            recommendations
            if heavy_buyers.isEmpty()
            else recommendations.unionByName(self._offers_far_down(heavy_buyers, top_k))
        )

    def _offers_near_the_top(self, customers: DataFrame, top_k: int) -> DataFrame:
        """Broadcast every cluster's top products and select each customer's unpurchased ones within a single row."""
        top_products = F.broadcast(
            self._rankings.filter(F.col("place") <= _RANKS_PER_ROW)
        )
        unpurchased_ranks = f"slice(array_except(sequence(1L, products + {top_k}), taken), 1, {max(top_k, 0)})"
        return (
            customers.join(self._history, "user_id")
            .join(top_products, ["taste", "product_id"], "left")
            .groupBy("user_id", "taste", "products")
            .agg(F.collect_list("place").alias("taken"))
            .selectExpr(
                "user_id", "taste", f"posexplode({unpurchased_ranks}) AS (index, place)"
            )
            .join(top_products, ["taste", "place"])
            .selectExpr("user_id", "index + 1 AS rank", "product_id", "score")
        )

    def _offers_far_down(self, customers: DataFrame, top_k: int) -> DataFrame:
        max_rank = f"products + {top_k}"
        # Heavy buyers such as resellers need many candidate ranks, so repartition these in blocks to avoid skew.
        blocks = customers.selectExpr(
            "*", f"explode(sequence(1L, {max_rank}, {_RANKS_PER_ROW})) AS block"
        )
        candidate_ranks = blocks.repartition("user_id", "block").selectExpr(
            "user_id",
            "taste",
            f"explode(sequence(block, least(block + {_RANKS_PER_ROW - 1}, {max_rank}))) AS place",
        )
        purchased = self._history.join(customers, "user_id", "left_semi")
        unpurchased = candidate_ranks.join(self._rankings, ["taste", "place"]).join(
            purchased, _PURCHASE_KEYS, "left_anti"
        )
        # Spark also applies the rank limit before the shuffle (window group limit).
        rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
        return unpurchased.select(
            "user_id", rank.alias("rank"), "product_id", "score"
        ).filter(F.col("rank") <= top_k)


def _sum_per_group(array_col: str, num_clusters: int) -> Column:
    return F.array(
        *(F.expr(f"sum({array_col}[{cluster}])") for cluster in range(num_clusters))
    )


def _log_likelihood(cluster: int, purchase_share: float) -> Column:
    """Return the log-likelihood of a customer's products in a cluster with ``purchase_share`` of all purchases.

    A term common to all clusters is omitted.
    """
    other_buyers = (
        F.expr(f"demand[{cluster}] - weights[{cluster}]") / _FIXED_POINT_SCALE
    )
    product_log_likelihood = F.log(other_buyers / purchase_share + _PRIOR_BUYERS)
    return F.sum(
        F.floor(product_log_likelihood * _FIXED_POINT_SCALE)
    ) / _FIXED_POINT_SCALE + math.log(purchase_share)


def _with_membership_weights(
    customers: DataFrame, full_weight_products: int
) -> DataFrame:
    """Normalize each customer's ``odds`` into the per-cluster ``weights`` applied to their purchases."""
    total_weight = f"{_FIXED_POINT_SCALE} * least(1, {full_weight_products} / products)"
    scaled = customers.selectExpr(
        "*",
        f"{total_weight} / greatest(aggregate(odds, 0D, (a, b) -> a + b), 1) AS scale",
    )
    return scaled.selectExpr(
        "user_id", "products", "transform(odds, o -> ceil(o * scale)) AS weights"
    )
