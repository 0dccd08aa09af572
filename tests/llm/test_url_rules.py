"""Test URL verdicts against hand-computed cases and brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import assert_columns_preserved, table, with_conflicting_columns
from vouchline.llm import queries
from vouchline.llm.__main__ import main
from vouchline.llm.sql import URL_VERDICTS_SQL
from vouchline.llm.url_rules import filter_urls

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"

CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/de/#y",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?a/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/x", "example.net:80", "/x", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "ftp://a.b.example.com/de/x://org/fr/",
        "a.b.example.com",
        "/de/x://org/fr/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("://É.ORG/fr/\né", "É.org", "/fr/\né", "org/fr/", "allow"),
    (
        "http://" + "a." * 9_000 + "net" + "/x" * 9_000,
        "a." * 9_000 + "net",
        "/x" * 9_000,
        "net/",
        "block",
    ),
    ("example.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts_match_hand_computed_cases(spark):
    pages_df = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in CASES * 2], PAGES_SCHEMA)
    )
    verdicts_df = filter_urls(pages_df, table(spark, queries.URL_RULES, RULES_SCHEMA))
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "url", "host", "path", "rule", "verdict"),
        CASES * 2,
    )
    assert_columns_preserved(verdicts_df, replaced=["host"])


@pytest.mark.parametrize("prefix_bytes", [1, 8])
def test_rules_with_colliding_prefixes_match_brute_force(
    spark, configure, prefix_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(12)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rules += [("c", "", "allow"), ("a", "b", "allow")]
    invalid_rules = [
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("a", "/", "perhaps"),
        ("a", "/", None),
        ("c", None, "allow"),
    ]
    urls = [generate_host_and_path() for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (h, p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
            default=None,
        )
        expected.append(
            (page_id, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (page_id, None, "block")
        )
    pages_df = table(
        spark, enumerate(f"http://{host}{path}" for host, path in urls), PAGES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df,
        table(spark, rules + invalid_rules, RULES_SCHEMA),
        "block",
        prefix_bytes,
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == expected


def test_empty_pages_return_no_rows_and_empty_rules_use_default_verdict(spark):
    assert filter_urls(
        table(spark, [], PAGES_SCHEMA), table(spark, queries.URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    verdicts_df = filter_urls(
        table(spark, [(1, "http://net/")], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_sql_using_equi_joins_and_no_python_udfs(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not any(
        name in get_physical_plan(verdicts_df)
        for name in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert_matches_sql(verdicts_df, URL_VERDICTS_SQL, medium_dir)


def test_cli_writes_query_output(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "url_verdicts.parquet")),
        URL_VERDICTS_SQL,
        small_dir,
    )
