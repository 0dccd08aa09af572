"""PageRank with a fixed number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from vouchline.functions.literals import array_literal
from vouchline.operators.collapse import aggregate
from vouchline.operators.graphs import STEPS_PER_PASS
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.sources.scratch import (
    materialize,
    release_materialized,
    materialize_and_release,
)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s ``in_degree`` and its ``rank`` after exactly ``iterations`` updates from a uniform start.

    Edges are deduplicated, and a dangling node (one with no out-edges) distributes its rank over all nodes.

    The update is linear, so the result is a weighted sum of walks: the distribution of one unit of mass per node
    after 0, 1, 2, ... steps. Walks terminate quickly on a tree-like graph, so each step joins fewer edges than
    the last, whereas updating the ranks directly would join every edge in every iteration.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_exit)")
    nodes = materialize(
        aggregate(
            endpoints,
            ["node"],
            out_degree="count_if(is_exit)",
            in_degree="count_if(NOT is_exit)",
        )
    )
    initial_mass = nodes.selectExpr("node", "0 AS step", "1D AS mass", "in_degree")
    arcs = salted_lookup_join(
        edges.withColumnRenamed("src", "node"), nodes.drop("in_degree"), "node", "inner"
    )
    walks = union_all([initial_mass, *_propagate_mass(initial_mass, arcs, iterations)])
    release_materialized(edges)

    mass_by_step = dict(walks.groupBy("step").sum("mass").collect())
    weights = (
        _walk_weights(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)], damping
        )
        if mass_by_step
        else []
    )
    weighted = walks.withColumn(
        "share", col("mass") * get(array_literal(weights, "double"), "step")
    )
    return aggregate(weighted, ["node"], rank="sum(share)", in_degree="max(in_degree)")


def _propagate_mass(
    mass: DataFrame, arcs: DataFrame, num_steps: int
) -> list[DataFrame]:
    """Compute the ``mass`` on each ``node`` after each ``step``, materializing several steps per pass."""
    pass_results = []
    for completed_steps in range(0, num_steps, STEPS_PER_PASS):
        active_arcs = arcs
        if pass_results:
            mass = pass_results[-1].where(f"step = {completed_steps}")
            if mass.isEmpty():
                break
            # If no walk of this length reaches a node, no longer walk does either, so its arcs can be pruned.
            active_arcs = salted_lookup_join(
                arcs, mass.select("node"), "node", "left_semi"
            )
        arcs = materialize_and_release(arcs, active_arcs)
        step_results = []
        for step in range(
            completed_steps + 1, min(completed_steps + STEPS_PER_PASS, num_steps) + 1
        ):
            contributions = salted_lookup_join(
                arcs, mass.select("node", "mass"), "node", "inner"
            )
            mass = aggregate(
                contributions, [col("dst").alias("node")], mass="sum(mass / out_degree)"
            )
            step_results.append(mass.selectExpr("*", f"{step} AS step"))
        pass_results.append(materialize(union_all(step_results)))
    release_materialized(arcs)
    return pass_results


def _walk_weights(total_mass: Sequence[float], damping: float) -> list[float]:
    """Compute the weight of each walk length in the final ranks, given the total mass remaining after each step."""
    node_count = total_mass[0]
    weights = [1 / node_count]
    for _ in total_mass[1:]:
        damped_weights = [damping * weight for weight in weights]
        # Ranks sum to 1, so any rank not propagated along an edge is redistributed uniformly.
        propagated_rank = sum(
            weight * mass
            for weight, mass in zip(damped_weights, total_mass[1:], strict=False)
        )
        weights = [(1 - propagated_rank) / node_count, *damped_weights]
    return weights
