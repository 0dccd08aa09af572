"""Test SimHash fingerprints against a bit-counting reference and connected components against all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    lower_ascii,
    make_edge_case_rows,
    generate_random_words,
    read_rows,
    split_words,
    table,
    with_conflicting_columns,
)
from vouchline.llm import queries
from vouchline.llm.simhash import (
    cluster_near_duplicates,
    drop_near_duplicates,
    build_similarity_edges,
)


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_reference_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_reference_components(
        distinct_fingerprints, find_reference_pairs(distinct_fingerprints, 3)
    )
    docs_by_id_desc = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {
        components[fingerprint]: doc_id for doc_id, fingerprint in docs_by_id_desc
    }
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    """Return a chain of texts shifted one word at a time, exact duplicates (a third of rows), a very long text and edge cases."""
    rng = random.Random(10)
    texts = [generate_random_words(rng, 900)]
    for _ in range(40):
        texts.append([*texts[-1][1:], *generate_random_words(rng, 1)])
    texts += [generate_random_words(rng, 30)] * 30 + [
        generate_random_words(rng, 30_000),
        ["a", "b", "c", "d"],
    ]
    rng.shuffle(texts)
    return [
        *((doc_id, " ".join(words)) for doc_id, words in enumerate(texts)),
        *make_edge_case_rows(),
        (7_000, "two\nwords"),
    ]


def test_components_match_brute_force(spark, rows):
    assert_same_rows(
        collect_sorted_rows(
            cluster_near_duplicates(with_conflicting_columns(table(spark, rows)))
        ),
        brute_force_dedup(rows),
    )


def test_dedup_keeps_one_row_per_component(spark, rows):
    deduped_df = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in brute_force_dedup(rows)
        if doc_id == component_id
    }
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id"), [(doc_id,) for doc_id, _ in expected]
    )
    assert_columns_preserved(deduped_df, replaced=[])


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (6, 3), (1, 1)])
def test_skewed_buckets_preserve_connectivity_with_fewer_edges(
    spark, distance, segments
):
    rng = random.Random(distance)
    dense_cluster = {
        sum(
            1 << bit
            for bit in rng.sample([0, 1, 2, 3, 4, 31, 32, 40, 62], rng.randrange(9))
        )
        for _ in range(600)
    }
    random_walk = [rng.getrandbits(64)]
    for _ in range(300):
        random_walk.append(
            random_walk[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = [
        fingerprint - 2**63 for fingerprint in dense_cluster.union(random_walk)
    ]
    edges = collect_sorted_rows(
        build_similarity_edges(
            table(spark, zip(fingerprints), "fingerprint bigint"),
            distance,
            segments,
            tile_size=8,
        )
    )
    pairs = find_reference_pairs(fingerprints, distance)
    assert find_reference_components(fingerprints, edges) == find_reference_components(
        fingerprints, pairs
    ) and len(edges) < len(pairs)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(read_rows(small_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        collect_sorted_rows(queries.simhash_components(spark, small_dir)), expected
    )


def test_dedup_does_not_broadcast_probes_or_texts(spark, rows, stage_plans):
    deduped_df = drop_near_duplicates(table(spark, rows))
    deduped_df.collect()
    assert not re.search(
        r"BroadcastHashJoin .* Inner",
        "\n".join([*stage_plans, get_physical_plan(deduped_df)]),
    )


def test_clustering_does_not_broadcast_per_document_tables(spark, rows):
    clusters_df = cluster_near_duplicates(table(spark, rows))
    clusters_df.collect()
    assert "Broadcast" not in get_physical_plan(clusters_df)
