"""Round-trip tests for token record files. All file corruption is synthetic."""

import random
import struct
import zlib
from array import array
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_random_words,
    read_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from vouchline.llm import queries, shard_files
from vouchline.llm.token_records import (
    CorruptRecordError,
    frame_record,
    masked_crc,
    read_token_records,
    unframe_record,
    write_token_records,
)


def encode_with_reference_tokenizer(rows: list[tuple], *suffix_ids: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    return [
        (doc_id, " ".join(generate_random_words(rng, size)))
        for doc_id, size in enumerate([*range(80, 0, -1), 9_000])
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("records")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shard_files, "MIN_SHARD_BYTES", 8_000)
        docs_df = with_conflicting_columns(table(spark, rows))
        write_token_records(
            docs_df, str(path), get_tokenizer_path(), 2, max_file_bytes=2_000
        )
    return path


def test_frame_matches_documented_layout_and_detects_every_bit_flip():
    # The CRC-32 of these nine digits is 0xCBF43926.
    assert masked_crc(b"123456789") == (0x724D97E8 + 0xA282EAD8) % 2**32
    frame = frame_record(b"abc")
    assert struct.unpack("<QI3sI", frame) == (
        3,
        masked_crc(frame[:8]),
        b"abc",
        masked_crc(b"abc"),
    )
    assert unframe_record(frame) == b"abc"
    bit_flipped_frames = [
        (int.from_bytes(frame) ^ 1 << bit).to_bytes(len(frame))
        for bit in range(8 * len(frame))
    ]
    for corrupt_frame in [*bit_flipped_frames, frame[:-1], b""]:
        with pytest.raises(CorruptRecordError):
            unframe_record(corrupt_frame)


def test_rows_round_trip_in_id_order_with_start_offsets(spark, rows, folder):
    records_df = read_token_records(spark, str(folder))
    assert_same_rows(
        collect_sorted_rows(records_df, "doc_id", "token_ids"),
        encode_with_reference_tokenizer(rows, 2),
    )
    starts, doc_ids, token_counts = zip(
        *collect_sorted_rows(records_df, "start", "doc_id", "n_tokens"), strict=True
    )
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert list(starts) == [0, *accumulate(token_counts[:-1])]


def test_index_entries_match_length_prefixed_frames(folder):
    files = sorted(folder.glob("*.records"))
    assert len(files) > len({path.name[:12] for path in files}) > 1
    for path in files:
        data, offset = path.read_bytes(), 0
        for indexed_offset, size, _ in struct.iter_unpack(
            "<QQQ", path.with_suffix(".index").read_bytes()
        ):
            assert (indexed_offset, size) == (
                offset,
                struct.unpack_from("<Q", data, offset)[0] + 16,
            ) and offset < 2_000
            offset += size
        assert offset == len(data)


def test_seeded_shuffle_is_a_deterministic_permutation(spark, folder):
    def read_records(seed: int | None) -> list[tuple]:
        return [
            (row.start, row.token_ids)
            for row in read_token_records(spark, str(folder), seed).collect()
        ]

    ordered = read_records(None)
    shuffled = read_records(1)
    assert sorted(shuffled) == ordered != shuffled == read_records(1) != read_records(2)


def test_ids_over_16_bits_round_trip_and_corruption_reports_file_and_offset(
    spark, tmp_path
):
    write_token_records(
        table(spark, [(1, "one")]), str(tmp_path), get_tokenizer_path(), end_id=70_000
    )
    records_df = read_token_records(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(records_df, "doc_id", "token_ids"),
        encode_with_reference_tokenizer([(1, "one")], 70_000),
    )
    (path,) = tmp_path.glob("*.records")
    path.write_bytes(path.read_bytes()[:-2])
    with pytest.raises(PythonException, match=f"{path.name}, offset 0"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_record_files(spark, tmp_path):
    assert write_token_records(
        table(spark, []), str(tmp_path), get_tokenizer_path()
    ).isEmpty()
    assert read_token_records(spark, str(tmp_path)).isEmpty()


def test_query_summary_matches_reference_tokenizer(spark, small_dir):
    sequences = encode_with_reference_tokenizer(
        sorted(read_rows(small_dir, "documents", "doc_id", "text")), 2
    )
    starts = accumulate((len(ids) for _, ids in sequences), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), zlib.crc32(array("I", ids)))
        for doc_id, ids in sequences
    ]
    assert collect_sorted_rows(queries.token_records(spark, small_dir)) == expected
