"""Read and write token ids as length-delimited binary records, with an offset index for shuffled reads.

All integers are little-endian. A ``.records`` file is a sequence of frames::

    u64 length | u32 masked CRC of the length | payload | u32 masked CRC of the payload

A payload is ``i64 doc_id | u8 has_id flag | u8 bytes per token id (2 or 4) | token ids``. Checksums use zlib's
CRC-32, masked with a rotation and an addition so that data with embedded checksums can itself be checksummed safely.

Each file has an ``.index`` sidecar with one entry per record: ``u64 offset | u64 frame size | u64 preceding tokens``.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, lit, xxhash64

from vouchline.functions.literals import MAX_BIGINT
from vouchline.llm.encoders import load_encoder, pack_ids, broadcast_tokenizer
from vouchline.llm.frames import pack_document_extras, stage
from vouchline.llm.shard_files import (
    StagedFile,
    repartition_manifest,
    repartition_by_shard,
    open_file,
    compute_shard_boundaries,
    read_manifest,
    write_files,
)
from vouchline.llm.tasks import (
    SLICE_BYTES,
    arrow_schema,
    sizes_to_offsets,
    ship_package,
    slice_batches,
    to_record_batch,
)
from vouchline.sources.folders import as_uri

MAX_FILE_BYTES = 256 << 20

_FRAME_HEADER = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")
_INDEX_ENTRY = struct.Struct("<QQQ")
_MASK_DELTA = 0xA282EAD8
_LOCATION_SCHEMA = "file string, offset bigint, size bigint, start bigint"


class CorruptRecordError(ValueError):
    """Raised when a frame or index is truncated, or a frame fails checksum validation."""


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write one record per row, and return the manifest.

    Records are sorted by ascending ``doc_id`` across files in file name order. Null ids sort last, and ties are broken
    by a hash of the text. A null or empty text produces only the end id. The writer rolls over to a new file on
    reaching ``max_file_bytes`` and never splits a record. Other columns are not written, and empty input produces an
    empty manifest.
    """
    sort_keys = ["position", "tie"]
    keyed_df = pack_document_extras(docs).selectExpr(
        "doc_id",
        "text",
        f"nvl(doc_id, {MAX_BIGINT}) AS position",
        "xxhash64(text) AS tie",
    )
    boundaries = compute_shard_boundaries(
        stage(
            keyed_df.selectExpr(
                *sort_keys, f"nvl(octet_length(text), 0) + {_INDEX_ENTRY.size} AS size"
            )
        ),
        sort_keys,
    )
    sorted_df = (
        repartition_by_shard(keyed_df, sort_keys, boundaries)
        .sortWithinPartitions(*sort_keys, asc_nulls_last("doc_id"))
        .drop(*sort_keys)
    )
    write_fn = partial(
        _write_shards,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        max_file_bytes,
    )
    return write_files(sorted_df, path, write_fn, "n_records bigint, n_tokens bigint")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file``, ``offset``, ``size`` and ``start`` (the token count of all preceding records)."""
    # The unpartitioned window is safe: it has one row per file, not per record.
    preceding_files = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    files = read_manifest(spark, path).where("endswith(name, '.records')")
    files = files.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    )
    ship_package(spark)
    read_fn = partial(
        _read_indexes, as_uri(spark, path), arrow_schema(_LOCATION_SCHEMA)
    )
    return repartition_manifest(files).mapInArrow(read_fn, _LOCATION_SCHEMA)


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read every record as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, verifying its checksums.

    If ``shuffle_seed`` is set, records are returned in a seeded random order, within and across partitions. Only the
    index is shuffled; each record is then fetched by offset. If ``packed`` is true, the ids are returned as a binary
    column of unsigned 32-bit integers.
    """
    locations = stage(read_token_index(spark, path))
    total_bytes = locations.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        total_bytes // MAX_FILE_BYTES,
        min(total_bytes // SLICE_BYTES, 2 * spark.sparkContext.defaultParallelism),
        1,
    )
    sort_cols = (
        ["file", "offset"]
        if shuffle_seed is None
        else [xxhash64(lit(shuffle_seed), "file", "offset")]
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    fetch_fn = partial(
        _fetch_records, as_uri(spark, path), packed, arrow_schema(schema)
    )
    return (
        locations.repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(fetch_fn, schema)
    )


def masked_crc(data: bytes) -> int:
    """Return the CRC-32 of ``data``, masked by rotating right 15 bits and adding a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame_record(payload: bytes) -> bytes:
    """Wrap a payload in a frame with a length header and a trailing checksum."""
    header = _FRAME_HEADER.pack(
        len(payload), masked_crc(len(payload).to_bytes(8, "little"))
    )
    return b"".join([header, payload, _CHECKSUM.pack(masked_crc(payload))])


def unframe_record(frame: bytes) -> bytes:
    """Validate a frame's length and checksums and return its payload. This is the inverse of :func:`frame_record`."""
    payload = frame[_FRAME_HEADER.size : -_CHECKSUM.size]
    if frame != frame_record(payload):
        raise CorruptRecordError("The record's length or checksums are wrong")
    return payload


def _write_shards(
    tokenizer: Broadcast,
    end_id: int | None,
    max_file_bytes: int,
    folder: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict]:
    for shard, records in groupby(
        _serialize_records(tokenizer, end_id, batches), key=itemgetter(0)
    ):
        stems = (f"tokens-{shard:05d}-{file_number:06d}" for file_number in count())
        record = next(records)
        while record:
            stem, n_records, n_tokens = next(stems), 0, 0
            data_file, index_file = StagedFile(folder, f"{stem}.records"), StagedFile(
                folder, f"{stem}.index"
            )
            while record and data_file.size < max_file_bytes:
                _, frame, token_count = record
                index_file.write(
                    _INDEX_ENTRY.pack(data_file.size, len(frame), n_tokens)
                )
                data_file.write(frame)
                n_records, n_tokens, record = (
                    n_records + 1,
                    n_tokens + token_count,
                    next(records, None),
                )
            yield from (
                file.close(n_records=n_records, n_tokens=n_tokens)
                for file in (data_file, index_file)
            )


def _serialize_records(
    tokenizer: Broadcast, end_id: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, bytes, int]]:
    """Tokenize each row and yield its shard, serialized frame and token count."""
    encoder = load_encoder(tokenizer.value)
    id_dtype = np.dtype("<u2" if max(encoder.max_id, end_id or 0) < 1 << 16 else "<u4")
    end_ids = np.array([] if end_id is None else [end_id], id_dtype)
    for batch in slice_batches(batches):
        token_lists = encoder.encode(batch["text"])
        sequences = np.split(
            token_lists.flatten().to_numpy().astype(id_dtype),
            token_lists.offsets.to_numpy()[1:-1],
        )
        for shard, doc_id, ids in zip(
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            sequences,
            strict=True,
        ):
            header = _PAYLOAD_HEADER.pack(
                doc_id or 0, doc_id is not None, id_dtype.itemsize
            )
            yield shard, frame_record(b"".join([header, ids, end_ids])), len(ids) + len(
                end_ids
            )


def _read_indexes(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            with open_file(
                folder, file["name"].removesuffix(".records") + ".index"
            ) as index_file:
                content = index_file.read()
            if len(content) != file["n_records"] * _INDEX_ENTRY.size:
                raise CorruptRecordError(
                    f"The index of {file['name']} does not list {file['n_records']} records"
                )
            offsets, sizes, starts = np.frombuffer(content, "<i8").reshape(-1, 3).T
            names = pa.repeat(file["name"], len(offsets))
            yield to_record_batch(
                {
                    "file": names,
                    "offset": offsets,
                    "size": sizes,
                    "start": starts + file["start"],
                },
                schema,
            )


def _fetch_records(
    folder: str, packed: bool, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for locations in slice_batches(batches, "size"):
        doc_ids, sequences = [], []
        for payload in _read_payloads(folder, locations.to_pylist()):
            doc_id, has_id, bytes_per_id = _PAYLOAD_HEADER.unpack_from(payload)
            doc_ids.append(doc_id if has_id else None)
            sequences.append(
                np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEADER.size)
            )
        lengths = [len(sequence) for sequence in sequences]
        flat_ids = np.concatenate(sequences).astype(np.int32)
        token_ids = pa.ListArray.from_arrays(
            sizes_to_offsets(lengths).astype(np.int32), flat_ids
        )
        columns = {"doc_id": doc_ids, "start": locations["start"], "n_tokens": lengths}
        yield to_record_batch(
            columns | {"token_ids": pack_ids(token_ids) if packed else token_ids},
            schema,
        )


def _read_payloads(folder: str, locations: list[dict]) -> Iterator[bytes]:
    """Yield the verified payload at each location, coalescing contiguous records in a file into a single read."""
    offset_deltas = [loc["offset"] for loc in locations] - sizes_to_offsets(
        [loc["size"] for loc in locations]
    )[:-1]
    for (name, _), group in groupby(
        zip(locations, offset_deltas, strict=True),
        key=lambda pair: (pair[0]["file"], pair[1]),
    ):
        group_locs = [loc for loc, _ in group]
        with open_file(folder, name) as file:
            reader = pa.BufferReader(
                file.read_at(
                    sum(loc["size"] for loc in group_locs), group_locs[0]["offset"]
                )
            )
        for loc in group_locs:
            try:
                yield unframe_record(reader.read(loc["size"]))
            except CorruptRecordError as error:
                raise CorruptRecordError(
                    f"{error}: {name}, offset {loc['offset']}"
                ) from None
