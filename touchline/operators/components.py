"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.workspace import CheckpointedResult, pin_pass


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the id of one member node.

    `edges` must have `node` and `neighbour` columns and list every edge in both directions. Each
    iteration merges a node into its leader: the node with the lowest hash among itself and its
    neighbours. Reseeding the hash per iteration shrinks any graph, including long chains, by a
    constant fraction on average, giving O(log n) iterations. Minimums are pre-aggregated, which
    limits skew from high-degree nodes.
    """
    leader_mappings: list[CheckpointedResult] = []
    while True:
        leaders = pin_pass(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted_edges = pin_pass(_contract_edges(edges, leaders.for_join()))
        if contracted_edges.count == 0:
            break
        edges = contracted_edges.rows

    # Propagate labels back from the smallest graph: each node inherits its leader's final label.
    labels = leader_mappings.pop()
    while leader_mappings:
        leader_labels = labels.for_join().selectExpr(
            "node AS leader", "leader AS final"
        )
        joined = leader_mappings.pop().rows.join(leader_labels, "leader", "left")
        labels = pin_pass(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels.rows.withColumnRenamed("leader", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "node", "explode(array(node, neighbour)) AS candidate"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partially_relabelled = edges.join(leaders, "node").selectExpr(
        "neighbour AS node", "leader AS neighbour"
    )
    relabelled = partially_relabelled.join(leaders, "node").selectExpr(
        "leader AS node", "neighbour"
    )
    return relabelled.where("node <> neighbour").distinct()
