"""A deterministic, sharded WARC writer with payload deduplication, and a reader that verifies archive integrity.

The same input rows produce byte-identical files, regardless of partitioning or cluster size.
"""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.literals import MAX_BIGINT
from vouchline.llm.frames import pack_extra_columns, stage
from vouchline.llm.shard_files import (
    StagedFile,
    repartition_manifest,
    repartition_by_shard,
    open_file,
    compute_shard_boundaries,
    read_manifest,
    write_files,
)
from vouchline.llm.tasks import SLICE_BYTES, arrow_schema, ship_package, slice_batches
from vouchline.llm.warc_records import (
    REVISIT_PROFILE,
    CorruptArchiveError,
    WarcRecord,
    compress_record,
    format_digest,
    build_http_header,
    read_header_fields,
    read_records,
    record_id,
    encode_target_uri,
)
from vouchline.operators.collapse import aggregate
from vouchline.operators.joins import salted_lookup_join, union_all
from vouchline.sources.folders import as_uri

# Approximate size of a record's headers.
_HEADER_BYTES = 512
_PAGE_SCHEMA = """page_id bigint, url string, record_type string, record_id string, payload_bytes bigint,
    payload_digest string, refers_to bigint, html binary, file string"""


@dataclass(frozen=True)
class WarcOptions:
    """Options for writing WARC archives. Pages have no capture timestamp, so every record uses the same ``date``."""

    max_file_bytes: int = 1 << 30
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, path: str, options: WarcOptions | None = None
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, sorted by id, and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: pages with the smallest id become ``response`` records, and the rest become ``revisit`` records
    that refer to that id. Null ids sort last, a null URL is written as ``about:invalid``, and duplicate rows each get
    their own record. The writer rolls over to a new file before a record would push the compressed size past
    ``max_file_bytes``, but every file holds at least one page record. Other columns are not written, and empty input
    produces an empty manifest.
    """
    options = options or WarcOptions()
    sort_keys = ["position", "tie"]
    keyed_df = pack_extra_columns(
        pages, page_id="bigint", url="binary", html="binary"
    ).selectExpr(
        "page_id",
        "url",
        "nvl(html, X'') AS payload",
        "unhex(sha2(payload, 256)) AS digest",
        f"nvl(page_id, {MAX_BIGINT}) AS position",
        "xxhash64(digest) AS tie",
    )
    metadata_df = stage(
        keyed_df.selectExpr(
            "* EXCEPT (payload)", f"octet_length(payload) + {_HEADER_BYTES} AS size"
        )
    )
    # Each revisit marker row sorts immediately before its page, which avoids shuffling the payloads for a join.
    combined_df = union_all(
        [keyed_df, _find_revisit_originals(metadata_df, options.min_revisit_bytes)]
    )
    sorted_df = repartition_by_shard(
        combined_df, sort_keys, compute_shard_boundaries(metadata_df, sort_keys)
    ).sortWithinPartitions(
        *sort_keys, "page_id", "digest", combined_df["original"].isNull(), "url"
    )
    return write_files(
        sorted_df.drop(*sort_keys),
        path,
        partial(_write_shards, options),
        "n_records bigint",
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives committed by :func:`write_warc` as one row per page record, verifying all digests.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload. For revisit records, ``html`` is
    null and ``refers_to`` is the id of the page that stores the payload.
    """
    ship_package(spark)
    read_fn = partial(_read_files, as_uri(spark, path), arrow_schema(_PAGE_SCHEMA))
    pages = repartition_manifest(read_manifest(spark, path)).mapInArrow(
        read_fn, _PAGE_SCHEMA
    )
    return pages.withColumn("html", pages["html"].cast("string"))


def _find_revisit_originals(
    metadata_df: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return a marker row for each page that duplicates an earlier payload, with the ``original`` page's id and URL."""
    candidates = metadata_df.where(f"size >= {min_revisit_bytes + _HEADER_BYTES}")
    originals = aggregate(
        candidates,
        ["digest"],
        original="min(if(page_id IS NULL, NULL, struct(page_id, url)))",
        copies="count(*)",
    ).where("copies > 1 AND original IS NOT NULL")
    revisits = salted_lookup_join(candidates, originals, "digest", "inner").where(
        "NOT page_id <=> original.page_id"
    )
    return revisits.select("page_id", "digest", "position", "tie", "original")


def _write_shards(
    options: WarcOptions, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    for shard, shard_rows in groupby(rows, key=itemgetter("shard")):
        file_names = (
            f"pages-{shard:05d}-{file_number:06d}.warc.gz" for file_number in count()
        )
        file = _create_warc_file(folder, next(file_names), options)
        n_records = 0
        for record in _build_page_records(shard_rows, options):
            if n_records and file.size + len(record) > options.max_file_bytes:
                yield file.close(n_records=n_records)
                file = _create_warc_file(folder, next(file_names), options)
                n_records = 0
            file.write(record)
            n_records += 1
        yield file.close(n_records=n_records)


def _create_warc_file(folder: str, file_name: str, options: WarcOptions) -> StagedFile:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, options.date),
        "WARC-Date": options.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    file = StagedFile(folder, file_name)
    warcinfo_block = b"software: vouchline\r\nformat: WARC File Format 1.1\r\n"
    file.write(compress_record(fields, warcinfo_block, options.compression_level))
    return file


def _build_page_records(rows: Iterable[dict], options: WarcOptions) -> Iterator[bytes]:
    for (page_id, digest), page_rows in groupby(
        rows, key=itemgetter("page_id", "digest")
    ):
        original, copy_counter = None, count()
        for row in page_rows:
            if row["original"]:
                original = row["original"]
                continue
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": record_id(
                    page_id, digest, next(copy_counter), options.date
                ),
                "WARC-Date": options.date,
                "WARC-Target-URI": encode_target_uri(row["url"]),
                "WARC-Payload-Digest": f"sha256:{digest.hex()}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            block = build_http_header(len(row["payload"]))
            if original:
                fields |= {
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": record_id(
                        original["page_id"], digest, 0, options.date
                    ),
                    "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
                    "WARC-Refers-To-Date": options.date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            else:
                block += row["payload"]
            yield compress_record(fields, block, options.compression_level)


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        pages, buffered_bytes, n_records = [], 0, 0
        with pa.CompressedInputStream(
            open_file(folder, file["name"]), "gzip"
        ) as stream:
            for record in read_records(io.BufferedReader(stream, SLICE_BYTES)):
                if record.fields["warc-type"] != "warcinfo":
                    pages.append(_parse_page_record(record) | {"file": file["name"]})
                    buffered_bytes, n_records = (
                        buffered_bytes + len(record.block) + _HEADER_BYTES,
                        n_records + 1,
                    )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if n_records != file["n_records"]:
            raise CorruptArchiveError(
                f"{file['name']} has {n_records} of its {file['n_records']} records"
            )
        yield pa.RecordBatch.from_pylist(pages, schema)


def _parse_page_record(record: WarcRecord) -> dict:
    fields = record.fields
    block = io.BytesIO(record.block)
    content_length = int(read_header_fields(block)["content-length"])
    payload = block.read()
    is_response = fields["warc-type"] == "response"
    if is_response and (content_length, fields["warc-payload-digest"]) != (
        len(payload),
        format_digest(payload),
    ):
        raise CorruptArchiveError(
            f"The payload of {fields['warc-record-id']} does not match its length or digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "payload_bytes": content_length,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "refers_to": refers_to,
        "html": payload if is_response else None,
    }
