"""Multi-source shortest path distances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from vouchline.operators.collapse import aggregate
from vouchline.operators.graphs import STEPS_PER_PASS
from vouchline.operators.graphs.forests import trace_ancestry
from vouchline.operators.joins import salted_lookup_join, bloom_prefilter, union_all
from vouchline.operators.ranking import top_per_group
from vouchline.sources.scratch import (
    materialize,
    release_materialized,
    materialize_and_release,
)

LEVELS_BEFORE_SHORTCUTS = 12


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and nearest ``source`` for each ``node`` reachable from ``sources``.

    Edges are undirected, and ties go to the smallest source. Each breadth-first search (BFS) pass advances several
    levels in one job and then drops the arcs into visited nodes, so later passes process less data. After many
    levels only long chains remain, and these are resolved with shortcut arcs.

    Every pass reshuffles its nodes, so the search only covers junctions: sources and nodes with multiple edges.
    These are encoded as order-preserving numeric IDs. No path runs through a leaf node, so leaves are added last.
    """
    node_dfs = [
        edges.selectExpr("explode(array(src, dst)) AS node"),
        sources.selectExpr("node", "true AS given"),
    ]
    nodes = aggregate(
        union_all(node_dfs), ["node"], is_source="any(given)", degree="count(*)"
    )
    junctions = nodes.where("is_source OR degree > 1").orderBy("node")
    node_ids = materialize(
        junctions.selectExpr(
            "node AS name", "monotonically_increasing_id() AS number", "is_source"
        )
    )
    name_to_id = node_ids.select("name", "number")
    id_to_name = node_ids.select("number", "name")
    junction_names = node_ids.select("name")
    source_names = node_ids.where("is_source").select("number", "name")
    candidate_edges = edges.select("src", "dst")
    for endpoint in candidate_edges.columns:
        candidate_edges = bloom_prefilter(
            candidate_edges, junction_names.toDF(endpoint), [endpoint]
        )
    encoded_edges = _remap_column(
        _remap_column(candidate_edges, "dst", name_to_id), "src", name_to_id
    )
    distances = _run_bfs(encoded_edges, source_names.selectExpr("number AS node"))
    distances = _remap_column(
        _remap_column(distances, "source", source_names), "node", id_to_name
    )
    return union_all([distances, _resolve_leaf_nodes(edges, junction_names, distances)])


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of ``column`` using a two-column (old, new) ``mapping``, dropping unmatched rows."""
    matched = salted_lookup_join(
        df, mapping.toDF(column, "translated").hint("merge"), column, "inner"
    )
    return matched.withColumn(column, col("translated")).drop("translated")


def _resolve_leaf_nodes(
    edges: DataFrame, junctions: DataFrame, distances: DataFrame
) -> DataFrame:
    """Compute the distances of leaf nodes whose only edge connects to a junction in ``distances``."""
    arcs = bloom_prefilter(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (node, dst)"),
        distances,
        ["node"],
    )
    leaf_arcs = salted_lookup_join(
        arcs, junctions.toDF("dst").hint("merge"), "dst", "left_anti"
    )
    return salted_lookup_join(
        leaf_arcs, distances.hint("merge"), "node", "inner"
    ).selectExpr("dst AS node", "hops + 1 AS hops", "source")


def _run_bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run the BFS. Forces sort-merge joins, as materialized numeric IDs look far smaller than their broadcast size."""
    # A zero-length self-loop preserves each node's result through the remaining steps of a pass.
    arcs = edges.selectExpr(
        """stack(4, src, dst, 1L, true, dst, src, 1L, false, src, src, 0L, false, dst, dst, 0L, false)
        AS (node, dst, length, is_forward)"""
    ).distinct()
    visited = [
        materialize(
            sources.select("node")
            .distinct()
            .selectExpr("node", "0L AS hops", "node AS source")
        )
    ]
    level = 0
    while not (frontier := visited[-1].where(f"hops = {level}")).isEmpty():
        arcs = materialize_and_release(
            arcs,
            salted_lookup_join(
                arcs,
                visited[-1].selectExpr("node AS dst").hint("merge"),
                "dst",
                "left_anti",
            ),
        )
        if level >= LEVELS_BEFORE_SHORTCUTS:
            walks = trace_ancestry(
                union_all([_upstream_steps(arcs), _non_backtracking_steps(arcs)])
            )
            arcs = materialize_and_release(arcs, _with_shortcuts(arcs, walks.jumps))
            release_materialized(*walks.tables)
            visited.append(_relax_until_converged(arcs, frontier))
            break
        for frontier_level in range(level, level + STEPS_PER_PASS):
            frontier = _relax_arcs(
                arcs, frontier, f"length = 0 OR hops = {frontier_level}"
            )
        visited.append(materialize(frontier))
        level += STEPS_PER_PASS
    release_materialized(arcs)
    return union_all(visited)


def _select_nearest_per_node(candidates: DataFrame) -> DataFrame:
    return aggregate(candidates, ["node"], best="min(struct(hops, source))").select(
        "node", "best.*"
    )


def _relax_arcs(
    arcs: DataFrame, frontier: DataFrame, condition: str = "true"
) -> DataFrame:
    """Propagate the frontier's distances along its arcs and keep the nearest source for each destination."""
    # Spark infers this filter for every step of a pass except the last. Making it explicit lets all reuse one shuffle.
    candidates = salted_lookup_join(
        arcs.where("dst IS NOT NULL"), frontier.hint("merge"), "node", "inner"
    ).where(condition)
    return _select_nearest_per_node(
        candidates.selectExpr("dst AS node", "hops + length AS hops", "source")
    )


def _with_shortcuts(arcs: DataFrame, jumps: Sequence[DataFrame]) -> DataFrame:
    """Add shortcut arcs spanning 2, 4, 8, ... edges of a chain. Each is a real walk, so distances are preserved."""
    shortcuts = [
        jump.selectExpr(
            "stack(2, node.at, ancestor.at, ancestor.at, node.at) AS (node, dst)",
            f"{2**power}L AS length",
        )
        for power, jump in enumerate(jumps[1:], 1)
    ]
    shortest_arcs = aggregate(
        union_all([arcs, *shortcuts]), ["node", "dst"], length="min(length)"
    )
    return salted_lookup_join(
        shortest_arcs, arcs.where("length = 0").select("dst"), "dst", "left_semi"
    )


def _upstream_steps(arcs: DataFrame) -> DataFrame:
    """Build parent pointers that follow edges in reverse, traversing a deep tree regardless of its branching."""
    predecessors = arcs.selectExpr(
        "stack(2, dst, if(is_forward, node, NULL), node, NULL) AS (at, way_in)"
    )
    return aggregate(predecessors, ["at"], up="min(way_in)").selectExpr(
        "struct(at AS came_from, at) AS node",
        "if(up IS NULL, NULL, struct(up AS came_from, up AS at)) AS parent",
    )


def _non_backtracking_steps(arcs: DataFrame) -> DataFrame:
    """Build parent pointers for a non-backtracking walk that prefers high-degree neighbours and ignores direction."""
    unit_arcs = arcs.where("length = 1").select("node", "dst").distinct()
    degrees = aggregate(unit_arcs, ["node"], degree="count(*)").withColumnRenamed(
        "node", "dst"
    )
    ranked = top_per_group(
        salted_lookup_join(unit_arcs, degrees, "dst"),
        ["node"],
        [desc("degree"), "dst"],
        2,
        "place",
    )
    top_neighbours = aggregate(
        ranked, ["node"], best="min_by(dst, place)", other="max_by(dst, place)"
    )
    next_hop_expr = (
        "coalesce(nullif(best, came_from), nullif(other, came_from)) AS onward"
    )
    return (
        salted_lookup_join(
            unit_arcs.toDF("came_from", "at"),
            top_neighbours.withColumnRenamed("node", "at"),
            "at",
        )
        .selectExpr("*", next_hop_expr)
        .selectExpr(
            "struct(came_from, at) AS node",
            "if(onward IS NULL, NULL, struct(at AS came_from, onward AS at)) AS parent",
        )
    )


def _relax_until_converged(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run Bellman-Ford, as weighted arcs can improve an earlier result. Only improved results are propagated."""
    improvements = []
    while not frontier.isEmpty():
        for _ in range(STEPS_PER_PASS):
            frontier = _relax_arcs(arcs, frontier)
        if improvements:
            known_distances = union_all(improvements).selectExpr(
                "node AS known_node", "struct(hops, source) AS known"
            )
            frontier = frontier.join(
                known_distances,
                expr("node = known_node AND known <= struct(hops, source)"),
                "left_anti",
            )
        improvements.append(frontier := materialize(frontier))
    distances = materialize(_select_nearest_per_node(union_all(improvements)))
    release_materialized(*improvements)
    return distances
