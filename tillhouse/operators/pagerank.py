"""PageRank on an undirected, weighted graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.storage.scratch import materialize, release

# Iterations in one plan reuse the same edge shuffle; materializing the scores periodically truncates the lineage.
_ITERATIONS_PER_PLAN = 5


def pagerank(
    edges: DataFrame, cliques: DataFrame | None, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with the ``total_weight`` of its edges and its PageRank ``score``. Scores sum to 1.

    ``edges`` lists each edge once, as two nodes and a weight. ``cliques`` has rows of clique, member and clique
    size, and represents an implicit edge of weight 1 between every two members without enumerating them.
    """
    directed_edges = edges.toDF("a", "b", "weight").selectExpr(
        "inline(array(struct(a AS node, b AS target), struct(b AS node, a AS target)))",
        "weight",
    )
    weights = directed_edges.select("node", "weight")
    if cliques is not None:
        cliques = cliques.toDF("clique", "node", "size")
        weights = weights.union(cliques.selectExpr("node", "size - 1"))
    nodes = materialize(
        weights.groupBy("node").agg(F.sum("weight").alias("total_weight"))
    )
    transitions = materialize(
        directed_edges.join(nodes, "node").selectExpr(
            "node", "target", "weight / total_weight AS share"
        )
    )
    clique_members = (
        None if cliques is None else materialize(cliques.join(nodes, "node"))
    )

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    new_score = ((1 - damping) * uniform_score + damping * F.sum("inflow")).alias(
        "score"
    )
    materialized = []
    for iteration in range(1, iterations + 1):
        inflows = transitions.join(scores, "node").selectExpr(
            "target AS node", "share * score AS inflow"
        )
        if clique_members is not None:
            inflows = inflows.union(_compute_clique_inflows(clique_members, scores))
        scores = inflows.groupBy("node").agg(new_score)
        if clique_members is not None or iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
            release(*materialized)
            materialized = [scores]
        else:
            scores = prepare_for_skew_join(scores)
    return nodes.join(scores, "node")


def _compute_clique_inflows(clique_members: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each member's inflow as the sum of its clique's per-edge contributions, minus its own."""
    contributions = clique_members.join(scores, "node").selectExpr(
        "clique", "node", "score / total_weight AS sent"
    )
    clique_totals = contributions.groupBy("clique").agg(F.sum("sent").alias("pool"))
    return contributions.join(
        prepare_for_skew_join(clique_totals), "clique"
    ).selectExpr("node", "pool - sent AS inflow")
