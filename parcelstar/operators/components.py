"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash. This shrinks any graph, including long
chains, by a constant factor, so the number of iterations is logarithmic. Only aggregations and many-to-one joins are
used, and the joins salt high-degree nodes so that their neighbours are never collected in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.salting import find_hot_keys, lookup_with_hot_keys
from parcelstar.scratch import (
    checkpointed,
    removing_scratch_tables,
    materialize_as_parquet,
)


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component by a representative node.

    ``edges`` must have two non-NULL columns of the same type as ``node_col``. Self-loops, duplicate edges and edge
    direction are ignored.
    """
    with removing_scratch_tables():
        labels = checkpointed(_label_nodes(edges.toDF("a", "b").where("a != b")))
    labelled = lookup_join(nodes, labels.toDF(node_col, "component"), [node_col])
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _label_nodes(edges: DataFrame) -> DataFrame:
    steps: list[tuple[DataFrame, DataFrame | None]] = []
    while not steps or not edges.isEmpty():
        # Unlike checkpointing, writing to Parquet also resets Spark's size estimate, which every join inflates.
        assignments = materialize_as_parquet(_choose_leaders(edges, step=len(steps)))
        leaders = assignments.drop("degree")
        hot_keys = find_hot_keys(assignments, ["node"], "degree")
        steps.append((leaders, hot_keys))
        edges = materialize_as_parquet(_contract_edges(edges, leaders, hot_keys))
    labels, _ = steps.pop()
    for leaders, hot_keys in reversed(steps):
        joined_df = lookup_with_hot_keys(
            leaders, labels.toDF("leader", "label"), ["leader"], hot_keys, "node"
        )
        labels = joined_df.select("node", F.coalesce("label", "leader").alias("leader"))
    return labels


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's ``degree`` and ``leader``, the node with the smallest hash among itself and its neighbours.

    Step 0 compares node ids instead of hashes, so a star centred on its smallest node contracts in one iteration.
    """

    def priority_sql(node_col: str) -> str:
        return f"xxhash64({node_col}, {step})" if step else node_col

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({priority_sql('a')} < {priority_sql('b')}, a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        *alias_columns(
            leader=f"min_by(offer, {priority_sql('offer')})", degree="count(*)"
        )
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = lookup_with_hot_keys(
            edges,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            hot_keys,
            other_endpoint,
        )
    leader_edges = edges.where("leader_a != leader_b")
    return leader_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
