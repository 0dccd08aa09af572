"""The network queries against brute-force searches in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.programme import make_referrals, write_source_tables
from vouchline import queries
from vouchline.functions.literals import create_literal_df
from vouchline.operators.graphs.components import (
    connected_components,
    strongly_connected_components,
)
from vouchline.operators.graphs.distances import find_nearest_sources
from vouchline.operators.graphs.forests import count_descendants, trace_ancestry
from vouchline.plans.sql import CLEAN_MEMBERS_SQL, CLEAN_REFERRALS_SQL
from vouchline.sources.scratch import get_checkpoint_root


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """A made-up network: a long chain, rings joined by a bridge or a person, a tail, and a random tangle."""
    rng = random.Random(3)
    paths = [
        [f"c{n}" for n in range(26)],
        "abca",
        "cdec",
        "exyf",
        "xzy",
        "fgf",
        "ghi",
        "ss",
        "ab",
    ]
    pairs = [pair for path in paths for pair in pairwise(path)]
    pairs += [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(60)]
    return write_source_tables(
        tmp_path_factory.mktemp("tangled"),
        user_referrals=make_referrals(
            *({"referrer_id": a, "referee_id": b, "referee_phone": b} for a, b in pairs)
        ),
        user_logs=[
            {"id": n, "user_id": f"c{n}", "phone_number": f"c{n}"} for n in range(26)
        ],
        referral_reviews=[
            {"referral_id": f"r{number}", "is_fraud": True}
            for number, (referrer, _) in enumerate(pairs)
            if referrer in ("c0", "c20", "s", "n1", "n2")
        ],
    )


def query_records(sql: str, data_dir: str) -> list[SimpleNamespace]:
    columns, rows = run_sql(sql, data_dir)
    return [SimpleNamespace(**dict(zip(columns, row, strict=True))) for row in rows]


def load_edges(data_dir: str) -> list[tuple[str, str]]:
    """Referrer and referee of each link, earliest first."""
    rows = query_records(
        f"SELECT * FROM ({CLEAN_REFERRALS_SQL}) WHERE referrer_id <> referee_id",
        data_dir,
    )
    rows.sort(key=lambda row: (row.referral_at is None, row.referral_at, row.row_pos))
    return [(row.referrer_id, row.referee_id) for row in rows]


def compute_bfs_distances(start, edges) -> dict:
    """The fewest steps from ``start`` to everything that it reaches."""
    steps, queue = {start: 0}, [start]
    for node in queue:
        for source, target in edges:
            if source == node and target not in steps:
                steps[target] = steps[node] + 1
                queue.append(target)
    return steps


def compute_sponsor_paths(data_dir: str) -> tuple[dict, dict]:
    """Each person's sponsor, and their line from themselves to its root, or None if it never ends."""
    edges = load_edges(data_dir)
    sponsors = {referee: referrer for referrer, referee in reversed(edges)}
    lines = {
        person: list(compute_bfs_distances(person, sponsors.items()))
        for edge in edges
        for person in edge
    }
    return sponsors, {
        person: None if line[-1] in sponsors else line for person, line in lines.items()
    }


def expected_chains(data_dir: str) -> list[tuple]:
    sponsors, lines = compute_sponsor_paths(data_dir)
    return [
        (p, sponsors.get(p), line and line[-1], line and len(line) - 1)
        for p, line in lines.items()
    ]


def expected_downline(data_dir: str) -> list[tuple]:
    below = defaultdict(list)
    for line in filter(None, compute_sponsor_paths(data_dir)[1].values()):
        for distance, sponsor in enumerate(line[1:], 1):
            below[sponsor].append(distance)
    return [
        (person, found.count(1), len(found), max(found))
        for person, found in below.items()
    ]


def expected_cycles(data_dir: str) -> list[tuple]:
    edges = load_edges(data_dir)
    reach = {
        person: compute_bfs_distances(person, edges)
        for person in {person for edge in edges for person in edge}
    }
    rings = {
        person: {other for other in reach[person] if person in reach[other]}
        for person in reach
    }
    return [
        (person, min(ring), len(ring), sum(set(edge) <= ring for edge in edges))
        for person, ring in rings.items()
        if len(ring) > 1
    ]


def expected_linked_groups(data_dir: str) -> list[tuple]:
    rows = [
        row
        for row in query_records(CLEAN_REFERRALS_SQL, data_dir)
        if row.referrer_id is not None
    ]
    volume = Counter(row.referrer_id for row in rows)
    held = {(row.referrer_id, ("phone", row.referee_phone)) for row in rows}
    held |= {(row.referrer_id, ("payment", row.transaction_id)) for row in rows}
    held |= {
        (row.user_id, ("phone", row.phone_number))
        for row in query_records(CLEAN_MEMBERS_SQL, data_dir)
    }
    edges = [
        (who, what)
        for who, what in held
        if who in volume and (what[1] or "").strip() not in ("", "nan")
    ]
    edges += [edge[::-1] for edge in edges]
    groups = {
        referrer: volume.keys() & compute_bfs_distances(referrer, edges)
        for referrer in volume
    }
    return [
        (who, min(group), len(group), sum(map(volume.get, group)))
        for who, group in groups.items()
    ]


def expected_influence(data_dir: str) -> list[tuple]:
    edges = set(load_edges(data_dir))
    persons = {person for edge in edges for person in edge}
    heirs = {
        person: [a for a, b in edges if b == person] or persons for person in persons
    }
    scores = {person: 1 / len(persons) for person in persons}
    for _ in range(20):
        received = Counter()
        for person, score in scores.items():
            received.update(dict.fromkeys(heirs[person], score / len(heirs[person])))
        scores = {
            person: 0.15 / len(persons) + 0.85 * received[person] for person in persons
        }
    return [
        (person, score, sum(a == person for a, _ in edges))
        for person, score in scores.items()
    ]


def expected_distance_from_fraud(data_dir: str) -> list[tuple]:
    edges = load_edges(data_dir)
    edges += [edge[::-1] for edge in edges]
    confirmed = f"SELECT * FROM ({CLEAN_REFERRALS_SQL}) JOIN referral_reviews USING (referral_id) WHERE is_fraud"
    options = defaultdict(list)
    for culprit in {row.referrer_id for row in query_records(confirmed, data_dir)} - {
        None
    }:
        for person, hops in compute_bfs_distances(culprit, edges).items():
            options[person].append((hops, culprit))
    return [(person, *min(found)) for person, found in options.items()]


REFERENCE_IMPLEMENTATIONS = {
    queries.referral_chains: expected_chains,
    queries.referral_downline: expected_downline,
    queries.referral_cycles: expected_cycles,
    queries.linked_referrer_groups: expected_linked_groups,
    queries.referrer_influence: expected_influence,
    queries.distance_from_fraud: expected_distance_from_fraud,
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_brute_force(
    spark, on_each, small_dir, tangled_dir, awkward_dir, empty_dir, query
):
    def check(data_dir):
        assert_same_rows(
            collect_sorted_rows(query(spark, data_dir)),
            REFERENCE_IMPLEMENTATIONS[query](data_dir),
        )

    on_each([small_dir, tangled_dir, awkward_dir, empty_dir], check)


def test_a_deep_chain_takes_few_iterations(spark):
    length = 1_000
    ancestry = trace_ancestry(
        spark.range(length).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    )
    assert len(ancestry.jumps) == 10
    assert collect_sorted_rows(ancestry.nodes, "node", "root", "depth") == [
        (node, 0, node) for node in range(length)
    ]
    below = [
        (node, 1, length - 1 - node, length - 1 - node) for node in range(length - 1)
    ]
    assert collect_sorted_rows(count_descendants(ancestry)) == below


def test_distances_along_a_long_chain_are_exact_despite_shortcuts(spark):
    # The two sources tie in the middle, and a bypass makes the shortcuts across it too long.
    edges = [*pairwise(range(601)), (100, 140), (460, 500)]
    found = find_nearest_sources(
        create_literal_df(spark, edges, "src int, dst int"),
        spark.sql("VALUES 0, 600 AS t(node)"),
    )
    steps = {
        source: compute_bfs_distances(source, [*edges, *(edge[::-1] for edge in edges)])
        for source in (0, 600)
    }
    assert collect_sorted_rows(found) == [
        (node, *min((steps[source][node], source) for source in steps))
        for node in range(601)
    ]


def test_a_long_ring_is_found_without_its_long_tail(spark):
    edges = spark.range(300).selectExpr("id AS src", "if(id = 299, 260, id + 1) AS dst")
    ring = collect_sorted_rows(strongly_connected_components(edges))
    assert ring == [(node, ring[0][1]) for node in range(260, 300)]
    whole = collect_sorted_rows(connected_components(edges))
    assert whole == [(node, whole[0][1]) for node in range(300)]


def test_a_long_zigzag_takes_few_passes_and_leaves_only_its_results(spark, stage_plans):
    length = 1_000
    edges = spark.range(length).selectExpr(
        "id + id % 2 AS src", "id + 1 - id % 2 AS dst"
    )
    scratch = Path(urlparse(get_checkpoint_root(spark)).path)
    before = set(scratch.iterdir())
    found = find_nearest_sources(edges, spark.range(1).toDF("node"))
    assert collect_sorted_rows(found) == [(node, node, 0) for node in range(length + 1)]
    assert len(stage_plans) <= 3 * length.bit_length()
    assert set(scratch.iterdir()) - before == {
        Path(urlparse(file).path).parents[1] for file in found.inputFiles()
    }


def test_text_nodes_are_stored_once_and_ties_still_go_by_code_point(spark, monkeypatch):
    stored, write = [], DataFrameWriter.parquet

    def recorded(writer, *arguments, **options):
        stored.append(writer._df.schema.simpleString())
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    edges = create_literal_df(
        spark,
        list(pairwise(["é", "x", "a", "y", "Z", "m", "n"])),
        "src string, dst string",
    )
    found = find_nearest_sources(
        edges, spark.sql("VALUES 'é', 'a', 'a', 'Z', 'alone' AS t(node)")
    )
    reached = [("x", 1, "a"), ("y", 1, "Z"), ("m", 1, "Z"), ("n", 2, "Z")]
    assert_same_rows(
        collect_sorted_rows(found),
        [*reached, *((node, 0, node) for node in ["é", "a", "Z", "alone"])],
    )
    assert sum("string" in schema for schema in stored) == 1


def test_dead_ends_get_exact_distances_without_being_stored(spark, monkeypatch):
    stored, write = [], DataFrameWriter.parquet

    def counted(writer, path, **options):
        write(writer, path, **options)
        stored.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    # Besides the fans: sources with one edge, a repeated edge, an edge in both directions, a loop and a lone pair.
    edges = [
        *pairwise("sabct"),
        *map(tuple, ["cd", "cd", "ae", "ea", "bf", "ff", "uv", "xy"]),
    ]
    edges += [
        (hub, f"{hub}{n}") if n % 2 else (f"{hub}{n}", hub)
        for hub in "abcz"
        for n in range(100)
    ]
    found = find_nearest_sources(
        create_literal_df(spark, edges, "src string, dst string"),
        spark.sql("VALUES 't', 's', 'v' AS t(node)"),
    )
    options = defaultdict(list)
    for source in "tsv":
        for node, hops in compute_bfs_distances(
            source, [*edges, *(edge[::-1] for edge in edges)]
        ).items():
            options[node].append((hops, source))
    assert_same_rows(
        collect_sorted_rows(found),
        [(node, *min(offers)) for node, offers in options.items()],
    )
    assert sum(stored) < len(edges) / 4
