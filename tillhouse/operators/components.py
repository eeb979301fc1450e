"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize_and_cleanup, materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with its ``component``, identified by one of its member nodes.

    Nodes with only self-loops are omitted. Each iteration merges every node into a leader chosen from the node
    and its neighbours. The graph shrinks by a constant factor per iteration, so even a long chain converges in a
    logarithmic number of iterations.
    """
    return materialize_and_cleanup(
        lambda: _contract_graph(_normalize_edges(edges.toDF("a", "b")))
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    leader_mappings = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, len(leader_mappings))
        leader_mappings.append(leaders)
        edges_with_leaders = edges.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        contracted = _normalize_edges(
            edges_with_leaders.select("leader_a", "leader_b").toDF("a", "b")
        )
        release(edges)
        edges = contracted

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.toDF("leader", "component")
        labels = leaders.join(leader_labels, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose leaders by lowest ID on even iterations, to collapse stars, and by hash on odd ones, to shorten chains."""
    candidates = edges.selectExpr("explode(array(a, b)) AS node", "a", "b").selectExpr(
        "node", "explode(array(a, b)) AS candidate"
    )
    priority = F.xxhash64(F.lit(iteration), "candidate") if iteration % 2 else F.lit(0)
    return materialize(
        candidates.groupBy("node").agg(
            F.min(F.struct(priority, "candidate")).candidate.alias("leader")
        )
    )
