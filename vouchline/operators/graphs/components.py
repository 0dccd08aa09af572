"""Connected and strongly connected components."""

from itertools import count

from pyspark.sql import DataFrame

from vouchline.operators.collapse import aggregate
from vouchline.operators.graphs import STEPS_PER_PASS
from vouchline.operators.graphs.forests import trace_ancestry
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.sources.scratch import (
    materialize,
    release_materialized,
    materialize_and_release,
)

_ITERATIONS_PER_HASH = 3

# Build two disjoint copies of the graph, the second reversed, so that one job searches in both directions.
_BIDIRECTIONAL_EDGES_EXPR = """stack(2,
    struct(true AS forward, src AS id), struct(true AS forward, dst AS id),
    struct(false AS forward, dst AS id), struct(false AS forward, src AS id)
) AS (src, dst)"""


def _join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a per-``node`` column onto both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        edges = salted_lookup_join(
            edges,
            nodes.selectExpr(f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            endpoint,
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of an undirected graph a ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    node merges into the node with the smallest hash among itself and its neighbours. Each new hash seed shrinks
    the graph by a constant factor regardless of its shape, so the number of iterations is logarithmic.
    """
    mappings, edges = [], edges.select("src", "dst")
    for iteration in count():
        # Reuse the seed: a merged node has a low hash under it, so it absorbs all its neighbours in one iteration.
        seed = iteration // _ITERATIONS_PER_HASH
        neighbours = edges.selectExpr(
            "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, neighbour)"
        )
        mappings.append(
            materialize(
                aggregate(
                    neighbours,
                    ["node"],
                    component=f"min_by(neighbour, xxhash64({seed}, neighbour))",
                )
            )
        )
        contracted = _join_node_attribute(edges, mappings[-1], "component").selectExpr(
            "least(src_component, dst_component) AS src",
            "greatest(src_component, dst_component) AS dst",
        )
        edges = materialize_and_release(
            edges, contracted.where("src <> dst").distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = salted_lookup_join(mapping, next_mapping, "component").selectExpr(
            "node", "nvl(merged_into, component) AS component"
        )
    return components


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` on a cycle of two or more nodes a ``component``, identified by one of its member nodes.

    After dead ends are pruned, each node gets two labels: the minimum-hash node that reaches it and the
    minimum-hash node it reaches. If they match, that is its component. Otherwise it can only share a component
    with nodes that have the same label pair, so all other edges are dropped and the search repeats on the rest.
    """
    edges = edges.where("src <> dst")
    assignments = [edges.limit(0).selectExpr("src AS node", "src AS component")]
    edges = _filter_interior_edges(edges)
    for seed in count():
        edges = _prune_dead_ends(edges)
        if edges.isEmpty():
            break
        labels = _propagate_min_labels(
            edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR), seed
        )
        label_pairs = materialize(
            aggregate(
                labels.selectExpr(
                    "node.id AS node", "node.forward", "label.id AS label"
                ),
                ["node"],
                ends="struct(max(if(forward, label, NULL)) AS above, max(if(forward, NULL, label)) AS below)",
            )
        )
        release_materialized(labels)
        assignments.append(
            label_pairs.where("ends.above = ends.below").selectExpr(
                "node", "ends.above AS component"
            )
        )
        same_label_edges = _join_node_attribute(edges, label_pairs, "ends").where(
            "src_ends = dst_ends"
        )
        edges = materialize_and_release(
            edges,
            same_label_edges.where("src_ends.above <> src_ends.below").select(
                "src", "dst"
            ),
        )
        if edges.isEmpty():
            break
    members = union_all(assignments)
    # Exclude singleton components, whose node is not on a cycle.
    multi_node_components = (
        members.where("node <> component").select("component").distinct()
    )
    return salted_lookup_join(members, multi_node_components, "component", "inner")


def _filter_interior_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges whose endpoints both have in- and out-edges. Tree-like graphs have few of these."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_exit)")
    interior_nodes = aggregate(
        endpoints, ["node"], is_inner="any(is_exit) AND any(NOT is_exit)"
    ).where("is_inner")
    interior_edges = _join_node_attribute(edges, interior_nodes, "is_inner").where(
        "src_is_inner AND dst_is_inner"
    )
    return materialize(interior_edges.select("src", "dst").distinct())


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop every node whose only incoming, or only outgoing, path leads to a dead end at any distance."""
    predecessors = edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR).selectExpr(
        "stack(2, dst, src, src, NULL) AS (node, way_in)"
    )
    # Make a node with multiple predecessors its own parent, so that neither it nor its descendants have a root.
    parents = aggregate(
        predecessors, ["node"], parent="if(count(way_in) > 1, node, min(way_in))"
    )
    dead_ends = (
        trace_ancestry(parents)
        .nodes.where("root IS NOT NULL")
        .selectExpr("node.id AS node", "true AS is_dead")
    )
    remaining_edges = _join_node_attribute(
        edges, dead_ends.distinct(), "is_dead"
    ).where("src_is_dead IS NULL AND dst_is_dead IS NULL")
    return materialize_and_release(edges, remaining_edges.select("src", "dst"))


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Set each ``node``'s ``label`` to the minimum-hash node among itself and all nodes that reach it.

    Each node receives labels from its predecessors and from the node that is its current label. This pointer
    jumping propagates a label along a long path in far fewer iterations than the path has edges.
    """
    labels = (
        edges.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .selectExpr("node", "node AS label")
    )
    while True:
        previous_labels = labels
        propagation_edges = union_all(
            [
                edges,
                labels.selectExpr("stack(2, node, node, label, node) AS (src, dst)"),
            ]
        )
        for _ in range(STEPS_PER_PASS):
            messages = salted_lookup_join(
                propagation_edges,
                labels.selectExpr("node AS src", "label"),
                "src",
                "inner",
            )
            labels = aggregate(
                messages.withColumnRenamed("dst", "node"),
                ["node"],
                label=f"min(struct(xxhash64({seed}, label.id), label)).label",
                previous="max(if(src = node, label, NULL))",
            )
        labels = materialize_and_release(previous_labels, labels)
        if labels.where("label <> previous").isEmpty():
            return labels
