"""Measure each member's reach in the referral graph: chains, downline and influence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from vouchline.functions.times import asc_time_key
from vouchline.operators.collapse import aggregate
from vouchline.operators.graphs.forests import (
    Ancestry,
    count_descendants,
    trace_ancestry,
)
from vouchline.operators.graphs.pagerank import page_rank
from vouchline.plans.cleaning import clean_referrals

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85


def filter_referral_links(referrals: DataFrame) -> DataFrame:
    """Keep cleaned referrals, of any status, whose referrer and referee are non-null and different."""
    return referrals.where("referrer_id <> referee_id")


def trace_sponsors(referrals: DataFrame) -> Ancestry:
    """Trace the ancestry of everyone in the referral graph. A person's parent is their sponsor (earliest referrer)."""
    parent_candidates = (
        filter_referral_links(referrals)
        .withColumn("earliness", struct(asc_time_key("referral_at"), "row_pos"))
        .selectExpr(
            "stack(2, referee_id, referrer_id, earliness, referrer_id, NULL, NULL) AS (node, candidate, priority)"
        )
    )
    return trace_ancestry(
        aggregate(parent_candidates, ["node"], parent="min_by(candidate, priority)")
    )


def score_influence(referrals: DataFrame) -> DataFrame:
    """Run PageRank over the distinct edges directed from each referee to their referrers."""
    edges = filter_referral_links(referrals).selectExpr(
        "referee_id AS src", "referrer_id AS dst"
    )
    ranks = page_rank(edges, INFLUENCE_ITERATIONS, INFLUENCE_DAMPING)
    return ranks.selectExpr(
        "node AS person_id", "rank AS influence", "in_degree AS referees"
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's sponsor, chain root and depth. Root and depth are null if the chain reaches a cycle."""
    nodes = trace_sponsors(clean_referrals(spark, data_dir)).nodes
    return nodes.selectExpr(
        "node AS person_id", "parent AS sponsor_id", "root AS root_id", "depth"
    )


def referral_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sponsor's direct referees and total descendants across all generations."""
    sponsors = count_descendants(trace_sponsors(clean_referrals(spark, data_dir)))
    return sponsors.selectExpr(
        "node AS person_id",
        "children AS direct_referees",
        "descendants AS downline",
        "generations",
    )


def referrer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's influence, giving credit for referees who go on to refer others."""
    return score_influence(clean_referrals(spark, data_dir))
