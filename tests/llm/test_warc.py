"""Round-trip tests for WARC archives. All pages and file corruption are synthetic."""

import gzip
import hashlib
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_random_words, table, with_conflicting_columns
from vouchline.llm import queries, shard_files
from vouchline.llm.sql import ARCHIVED_PAGES_SQL
from vouchline.llm.warc import WarcOptions, read_warc, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
OPTIONS = WarcOptions(max_file_bytes=4_000)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    duplicate_html = " ".join(generate_random_words(rng, 200))
    pages = [
        (
            duplicate_html
            if n % 3 == 0
            else " ".join(generate_random_words(rng, rng.randrange(300)))
        )
        for n in range(90)
    ]
    pages += [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n\x00",
    ]
    pages.append(" ".join(generate_random_words(rng, 30_000)))
    rows = [
        (page_id * 7 % 101 - 9, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    edge_case_rows = [
        (None, None, duplicate_html),
        (None, "", "y" * 100),
        (500, "http://é/a b\r\nPage-ID: 1", "z"),
    ]
    return [*rows, rows[0], rows[3], *edge_case_rows]


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(shard_files, "MIN_SHARD_BYTES", 40_000)


def read_archives(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def split_gzip_members(archive: bytes) -> list[bytes]:
    members = []
    while archive:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(archive))
        archive = decompressor.unused_data
    return members


def test_payloads_round_trip_directly_or_via_revisit_records(spark, rows, tmp_path):
    write_warc(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)),
        str(tmp_path / "a b"),
        OPTIONS,
    )
    records = read_warc(spark, str(tmp_path / "a b")).collect()
    responses = {
        record.page_id: record.html
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (row.page_id, responses[row.refers_to] if row.html is None else row.html)
        for row in records
    ]
    assert sorted(restored, key=repr) == sorted(
        ((page_id, html or "") for page_id, _, html in rows), key=repr
    )
    assert len({record.record_id for record in records}) == len(rows)
    urls = {record.page_id: record.url for record in records}
    assert (urls[None], urls[500]) == (
        "about:invalid",
        "http://%C3%A9/a%20b%0D%0APage-ID:%201",
    )


def test_files_are_sorted_rolled_by_size_listed_in_manifest_and_deterministic(
    spark, rows, tmp_path, configure
):
    manifest_df = write_warc(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "first"), OPTIONS
    )
    configure({"spark.sql.shuffle.partitions": 7})
    write_warc(
        table(spark, rows[::-1], PAGES_SCHEMA).repartition(5),
        str(tmp_path / "second"),
        OPTIONS,
    )
    files = read_archives(tmp_path / "first")
    assert (
        files == read_archives(tmp_path / "second")
        and len({name[:11] for name in files}) > 2
    )
    expected_manifest = [
        (
            name,
            len(data),
            hashlib.sha256(data).hexdigest(),
            len(split_gzip_members(data)) - 1,
        )
        for name, data in files.items()
    ]
    assert_same_rows(collect_sorted_rows(manifest_df), expected_manifest)
    assert all(
        size <= OPTIONS.max_file_bytes or record_count == 1
        for _, size, _, record_count in expected_manifest
    )
    assert sorted(path.name for path in (tmp_path / "first").iterdir()) == [
        shard_files.MANIFEST_FILE,
        *files,
    ]

    raw_headers = [
        member.partition(b"\r\n\r\n")[0].decode()
        for data in files.values()
        for member in split_gzip_members(data)
    ]
    parsed_headers = [
        dict(re.findall(r"\n([\w-]+): ([^\r]*)", header)) for header in raw_headers
    ]
    page_ids = [
        int(record["Page-ID"]) for record in parsed_headers if "Page-ID" in record
    ]
    assert page_ids == sorted(page_ids)
    responses = {
        record["WARC-Record-ID"]: record
        for record in parsed_headers
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in parsed_headers if record["WARC-Type"] == "revisit"]
    assert {
        responses[record["WARC-Refers-To"]]["Page-ID"] == record["Refers-To-Page-ID"]
        for record in revisits
    } == {True}


def test_read_detects_modified_archive_and_ignores_files_not_in_manifest(
    spark, tmp_path
):
    write_warc(
        table(spark, [(1, "http://example.org/", "genuine")], PAGES_SCHEMA),
        str(tmp_path),
    )
    ((name, data),) = read_archives(tmp_path).items()
    (tmp_path / "pages-99999-000000.warc.gz").write_bytes(data)
    assert read_warc(spark, str(tmp_path)).count() == 1
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"genuine", b"altered"))
    )
    with pytest.raises(PythonException, match="cut short or altered"):
        read_warc(spark, str(tmp_path)).count()


def test_empty_input_commits_and_existing_output_is_rejected(spark, tmp_path):
    assert (
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_commits_only_files_from_the_successful_task_attempt(spark, tmp_path):
    def write_partition(directory, _):
        for content in (b"lost with its executor", b"kept"):
            file = shard_files.StagedFile(directory, "part.bin")
            file.write(content)
            entry = file.close(n_records=1)
        yield entry

    manifest_df = shard_files.write_files(
        spark.range(1, numPartitions=1),
        str(tmp_path),
        write_partition,
        "n_records bigint",
    )
    assert (
        collect_sorted_rows(manifest_df, "name", "n_bytes") == [("part.bin", 4)]
        and (tmp_path / "part.bin").read_bytes() == b"kept"
    )


def test_query_matches_sql(spark, rows, small_dir, tmp_path):
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (small_dir, str(tmp_path)):
        assert_matches_sql(
            queries.archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir
        )
