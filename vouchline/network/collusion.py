"""Detect groups of colluding accounts."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.text import is_present
from vouchline.network.reach import filter_referral_links
from vouchline.operators.collapse import aggregate
from vouchline.operators.graphs.components import (
    connected_components,
    strongly_connected_components,
)
from vouchline.operators.graphs.distances import find_nearest_sources
from vouchline.operators.joins import salted_lookup_join, bloom_prefilter, union_all
from vouchline.plans.cleaning import clean_members, clean_referrals
from vouchline.sources.catalog import read_reviews
from vouchline.sources.scratch import materialize


def _referral_edges(referrals: DataFrame) -> DataFrame:
    return filter_referral_links(referrals).selectExpr(
        "referrer_id AS src", "referee_id AS dst"
    )


def find_rings(referrals: DataFrame) -> DataFrame:
    """Return every person in a ring, defined as a strongly connected component of the referral graph."""
    edges = _referral_edges(referrals)
    ring_members = materialize(strongly_connected_components(edges))
    outgoing_edges = salted_lookup_join(
        edges, ring_members.withColumnRenamed("node", "src"), "src", "inner"
    )
    internal_edges = salted_lookup_join(
        outgoing_edges,
        ring_members.withColumnRenamed("node", "dst"),
        ["dst", "component"],
        "inner",
    )
    ring_stats = aggregate(
        union_all([ring_members, internal_edges]),
        ["component"],
        ring_id="min(node)",
        ring_size="count(node)",
        ring_referrals="count(src)",
    )
    return salted_lookup_join(ring_members, ring_stats, "component").selectExpr(
        "node AS person_id", "ring_id", "ring_size", "ring_referrals"
    )


def group_linked_referrers(referrals: DataFrame, members: DataFrame) -> DataFrame:
    """Group referrers into connected components linked by shared phone numbers or payments.

    Each referrer is linked only to the smallest referrer ID that shares the identifier. This yields the same
    components as linking all pairs, with one edge per referrer however common the identifier is.
    """
    referrals = referrals.where("referrer_id IS NOT NULL")
    referrers = materialize(aggregate(referrals, ["referrer_id"], referrals="count(*)"))
    member_phones = members.selectExpr(
        "user_id AS referrer_id", "'phone' AS kind", "phone_number AS value"
    )
    unpivot_expr = (
        "stack(2, 'phone', referee_phone, 'payment', transaction_id) AS (kind, value)"
    )
    identifiers = union_all(
        [
            referrals.selectExpr("referrer_id", unpivot_expr),
            salted_lookup_join(member_phones, referrers, "referrer_id", "left_semi"),
        ]
    ).where(is_present("value"))
    referrer_id_bounds = aggregate(
        identifiers, ["kind", "value"], dst="min(referrer_id)", last="max(referrer_id)"
    )
    shared_identifiers = referrer_id_bounds.where("dst <> last")
    edges = salted_lookup_join(
        identifiers, shared_identifiers, ["kind", "value"], "inner"
    ).selectExpr("referrer_id AS src", "dst")

    components = connected_components(materialize(edges.where("src <> dst").distinct()))
    group_members = materialize(
        salted_lookup_join(
            referrers,
            components.withColumnRenamed("node", "referrer_id"),
            "referrer_id",
        ).selectExpr(
            "referrer_id", "referrals", "nvl(component, referrer_id) AS component"
        )
    )
    group_stats = aggregate(
        group_members,
        ["component"],
        group_id="min(referrer_id)",
        group_size="count(*)",
        group_referrals="sum(referrals)",
    )
    return salted_lookup_join(group_members, group_stats, "component").select(
        "referrer_id", "group_id", "group_size", "group_referrals"
    )


def compute_fraud_distance(referrals: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each person's shortest undirected distance, in hops, to a referrer with a confirmed fraudulent referral."""
    fraud_reviews = reviews.where("is_fraud")
    fraud_referrals = bloom_prefilter(referrals, fraud_reviews, ["referral_id"]).join(
        fraud_reviews, "referral_id", "left_semi"
    )
    fraud_referrers = fraud_referrals.where("referrer_id IS NOT NULL").selectExpr(
        "referrer_id AS node"
    )
    distances = find_nearest_sources(_referral_edges(referrals), fraud_referrers)
    return distances.selectExpr(
        "node AS person_id", "hops", "source AS nearest_culprit"
    )


def referral_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of members who refer each other, directly or indirectly, to collect rewards."""
    return find_rings(clean_referrals(spark, data_dir))


def linked_referrer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each referrer to a group of accounts linked by shared phone numbers or payments."""
    return group_linked_referrers(
        clean_referrals(spark, data_dir), clean_members(spark, data_dir)
    )


def distance_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's nearest referrer with confirmed fraud and the number of hops between them."""
    return compute_fraud_distance(
        clean_referrals(spark, data_dir), read_reviews(spark, data_dir)
    )
