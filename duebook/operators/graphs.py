"""Find connected components and hierarchy roots in O(log n) iterations.

``scope`` lists the columns, such as the ledger, within which node ids are unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from duebook.operators.frames import pin, pin_as_table, union_by_name


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` in the edge columns ``a`` and ``b`` with its ``component``.

    The label is one of the component's nodes. Each iteration contracts nodes into a nearby leader
    and keeps only the edges between leaders, so the graph shrinks geometrically even for one long
    chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    node_key = [*scope, "node"]
    leaders_by_iteration: list[DataFrame] = []
    edges = edges.select(*scope, "a", "b")
    while not leaders_by_iteration or not edges.isEmpty():
        leaders = _select_leaders(edges, scope, seed=len(leaders_by_iteration))
        leaders_by_iteration.append(leaders)
        for endpoint in ("a", "b"):
            endpoint_leaders = leaders.withColumnsRenamed(
                {"node": endpoint, "component": f"leader_{endpoint}"}
            )
            edges = edges.join(endpoint_leaders, [*scope, endpoint])
        edges = pin_as_table(
            edges.filter("leader_a != leader_b")
            .selectExpr(
                *scope, "least(leader_a, leader_b) a", "greatest(leader_a, leader_b) b"
            )
            .distinct()
        )

    labels = leaders_by_iteration.pop()
    for leaders in reversed(leaders_by_iteration):
        merged_labels = labels.withColumnsRenamed(
            {"component": "merged_into", "node": "component"}
        )
        labels = leaders.join(merged_labels, [*scope, "component"], "left").select(
            *node_key, coalesce("merged_into", "component").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Assign each node a leader for one round of graph contraction.

    A node's candidate is the node with the lowest hash among itself and its neighbours. Its leader
    is that node's own candidate. A leaf uses its only neighbour's candidate instead, so that a
    star of any size contracts in a single iteration.
    """
    neighbour_hash = xxhash64("other", lit(seed))
    has_lowest_hash = xxhash64("node", lit(seed)) < neighbour_hash
    candidates = (
        edges.selectExpr(*scope, "stack(2, a, b, b, a) AS (node, other)")
        .groupBy(*scope, "node")
        .agg(
            min_by("other", neighbour_hash).alias("other"),
            (F.min(neighbour_hash) == F.max(neighbour_hash)).alias("is_leaf"),
        )
        .withColumn("pick", when(has_lowest_hash, col("node")).otherwise(col("other")))
    )
    candidates = pin(
        candidates.selectExpr(
            *scope, "node", "pick", "if(is_leaf, other, pick) AS followed"
        )
    )
    candidate_lookup = candidates.selectExpr(
        *scope, "node AS followed", "pick AS component"
    )
    leaders = candidates.join(candidate_lookup, [*scope, "followed"])
    return pin_as_table(leaders.select(*scope, "node", "component"))


def find_hierarchy_roots(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``root`` of each ``node`` by following ``parent`` to any depth.

    A path ends at a null or unknown parent. If it reaches a cycle, the root is the cycle's lowest
    node. Each iteration doubles the path length covered per node (pointer jumping). A cycle is
    detected when two consecutive path segments have the same lowest node.
    """
    valid_parents = nodes.selectExpr(*scope, "node AS parent")
    null_root = lit(None).cast(nodes.schema["node"].dataType)
    unresolved = (
        nodes.join(valid_parents, [*scope, "parent"], "left_semi")
        .selectExpr(*scope, "node", "parent AS ancestor", "node AS lowest")
        .withColumn("root", null_root)
    )
    resolved: list[DataFrame] = []
    while not resolved or not unresolved.isEmpty():
        ancestors = union_by_name([unresolved, *resolved]).selectExpr(
            *scope, "node AS ancestor", "struct(ancestor, lowest, root) AS above"
        )
        updated = pin_as_table(
            unresolved.join(ancestors, [*scope, "ancestor"], "left").selectExpr(
                *scope,
                "node",
                "above.ancestor",
                "least(lowest, above.lowest) AS lowest",
                """CASE WHEN above IS NULL THEN ancestor
                        WHEN above.root IS NOT NULL THEN above.root
                        WHEN above.lowest = lowest THEN lowest END AS root""",
            )
        )
        resolved.append(updated.filter("root IS NOT NULL"))
        unresolved = updated.filter("root IS NULL")
    return nodes.join(union_by_name(resolved), [*scope, "node"], "left").select(
        *scope, "node", coalesce("root", "node").alias("root")
    )
