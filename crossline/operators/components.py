"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

In each iteration, every node picks as its leader the lowest-hash node among itself and its neighbours,
and the edges are remapped to those leaders. The hash is reseeded each iteration, so the graph is expected
to shrink by a constant factor each time, even if it is one long chain. The first iteration orders by
node ID instead, which immediately resolves cliques and stars centred on their smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.sources.workspace import compact_partitions, stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in ``edge_list``, whose two columns are the edge endpoints.

    The component ID is an arbitrary member node. All joins are between materialized tables,
    which lets adaptive query execution split the skewed partitions of high-degree nodes.
    """
    edges = _materialize(edge_list.toDF("a", "b"), "edges")
    leader_mappings = [_materialize(_choose_leaders(edges, 0), "leaders")]
    while not (
        edges := _materialize(_contract(edges, leader_mappings[-1]), "edges")
    ).isEmpty():
        leader_mappings.append(
            _materialize(_choose_leaders(edges, len(leader_mappings)), "leaders")
        )

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "root"), "leader", "left"
        ).select("node", F.coalesce("root", "leader"))
    return components.toDF("node", "component")


def _materialize(df: DataFrame, label: str) -> DataFrame:
    return stage(compact_partitions(df), label)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in "ab"
    }
    min_endpoint = F.least(
        *[
            F.struct(hashes[endpoint].alias("lot"), F.col(endpoint).alias("id"))
            for endpoint in "ab"
        ]
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min("candidate")["id"].alias("leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "from"), "a")
        .join(leaders.toDF("b", "to"), "b")
        .where(F.col("from") != F.col("to"))
        .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
        .distinct()
    )
