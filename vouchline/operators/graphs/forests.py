"""Graphs in which each node has at most one parent: roots, depths and descendant counts by pointer doubling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.sources.scratch import materialize


@dataclass(frozen=True)
class Ancestry:
    """``nodes`` has ``node``, ``parent``, ``root`` and ``depth``; the last two are null in or below a cycle.

    ``jumps[k]`` maps each ``node`` that has one to its ``ancestor`` exactly 2**k steps up. Both read the stored
    ``tables``, which a caller that is done with them may release.
    """

    nodes: DataFrame
    jumps: Sequence[DataFrame]
    tables: Sequence[DataFrame]


def trace_ancestry(parents: DataFrame) -> Ancestry:
    """Follow ``parent`` from every ``node`` to its root. A root has a row too, with a null parent.

    In each iteration a climbing node adopts its ancestor's ancestor, so depth d takes log2(d) iterations.
    """
    state = materialize(
        parents.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS ancestor",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS at_root",
        )
    )
    arrived = [state.where("at_root")]
    jumps = []
    tables = [state]
    while True:
        climbing = state.where("NOT at_root")
        jumps.append(climbing.select("node", "ancestor"))
        everyone = union_all([*arrived, climbing])
        onward = everyone.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, at_root) AS up"
        )
        climbed = salted_lookup_join(climbing, onward, "ancestor", "inner").selectExpr(
            "node", "parent", "up.ancestor", "depth + up.depth AS depth", "up.at_root"
        )
        # Once few nodes climb, they are broadcast, and would be written as one tiny file per file scanned.
        state = materialize(climbed.hint("rebalance", "node"))
        tables.append(state)
        arrived.append(state.where("at_root"))
        # Depths have no gaps: if no node has the greatest depth within reach, all still climbing are in cycles.
        if state.where(f"at_root AND depth = {2 ** len(jumps) - 1}").isEmpty():
            break
    rooted = union_all(arrived).selectExpr(
        "node", "parent", "ancestor AS root", "depth"
    )
    return Ancestry(
        union_all([rooted, state.where("NOT at_root").select("node", "parent")]),
        jumps,
        tables,
    )


def count_descendants(ancestry: Ancestry) -> DataFrame:
    """The ``children``, ``descendants`` and ``generations`` below each rooted ``node`` that has any.

    Every distance is a sum of distinct powers of two. Passing the totals up once along each size of jump
    therefore counts every descendant exactly once, without listing pairs of nodes and ancestors.
    """
    totals = ancestry.nodes.limit(0).selectExpr(
        "node", "0L AS children", "0L AS descendants", "0L AS generations"
    )
    for power, jump in reversed(list(enumerate(ancestry.jumps))):
        kept_and_passed = f"""stack(2,
            node, children, descendants, generations,
            ancestor, {int(power == 0)}L, nvl(descendants, 0) + 1, nvl(generations, 0) + {2**power}
        ) AS (node, children, descendants, generations)"""
        moved = jump.join(totals, "node", "full").selectExpr(kept_and_passed)
        totals = aggregate(
            moved.where("node IS NOT NULL AND descendants IS NOT NULL"),
            ["node"],
            children="sum(children)",
            descendants="sum(descendants)",
            generations="max(generations)",
        )
    return totals.join(
        ancestry.nodes.where("root IS NULL").select("node"), "node", "left_anti"
    )
