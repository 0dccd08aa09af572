"""Test chunked BPE encoding and tree merging against ``tokenizers`` on whole texts. Edge-case texts are synthetic."""

import hashlib
import json
import random
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    assert_columns_preserved,
    make_edge_case_rows,
    generate_random_words,
    read_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from vouchline.llm import queries
from vouchline.llm.bpe import (
    EncodedText,
    concatenate,
    decode_documents,
    encode_documents,
)
from vouchline.llm.encoders import Encoder

FRAGMENTS = [
    *"ab .,'!1\n\t\x00\x1c\x85\xa0\u1680\u2003\u205f\u3000ΣİßÀ友🎉\u0301\u0323\u0f73\u1100\u1161\u11a8",
    *("'s", "'ll", "the", "ing", "<|endoftext|>", "<|", "|>", "\r\n"),
]
texts = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40, 301])),
    max_size=25,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoder(request):
    return Encoder(Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8"))


def encode_with_reference_tokenizer(path: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(texts, max_size=3))
def test_cached_encoding_matches_whole_text_encoding(encoder, batch):
    expected = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_texts(batch)
    ]
    assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts, st.floats(0, 1))
def test_concatenate_matches_whole_text_encoding_at_any_split(
    encoder, text, split_fraction
):
    split_index = int(len(text) * split_fraction)
    parts = [text[:split_index], text[split_index:], text]
    ids = [np.frombuffer(packed, "<i4") for packed in encoder.encode_texts(parts)]
    left, right, expected = map(EncodedText, parts, ids)
    assert concatenate(encoder, left, right).ids.tolist() == expected.ids.tolist()


def test_concatenate_reencodes_only_small_window_without_word_boundaries(
    encoder, monkeypatch
):
    halves = [
        "".join(generate_random_words(random.Random(seed), 4_000)) for seed in (1, 2)
    ]
    left, right = (
        EncodedText(half, np.frombuffer(encoder.encode_texts([half])[0], "<i4"))
        for half in halves
    )
    expected = encoder.encode_texts(["".join(halves)])[0]
    original_encode = encoder.encode_texts
    text_lengths = []
    monkeypatch.setattr(
        encoder,
        "encode_texts",
        lambda batch: text_lengths.extend(map(len, batch)) or original_encode(batch),
    )
    assert (
        concatenate(encoder, left, right).ids.tobytes() == expected
        and max(text_lengths) <= 1_024
    )


@pytest.mark.parametrize(
    ("name", "leaf_chars"),
    [(WORD_TOKENIZER, 7), (WORD_TOKENIZER, 32_768), (BYTE_TOKENIZER, 900)],
)
def test_encode_and_decode_match_reference_at_any_tree_depth(spark, name, leaf_chars):
    rng = random.Random(7)
    size = min(leaf_chars * 40, 30_000)
    long_texts = [
        " ".join(generate_random_words(rng, size)),
        "".join(generate_random_words(rng, size)),
        "".join(rng.choices(FRAGMENTS, k=size)),
    ]
    rows = [
        *enumerate(long_texts),
        (0, long_texts[0]),
        (None, long_texts[1]),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    path = get_tokenizer_path(name)
    encoded_df = encode_documents(docs, path, decode=True, leaf_chars=leaf_chars)
    assert_same_rows(
        collect_sorted_rows(encoded_df, "doc_id", "n_tokens", "token_ids", "decoded"),
        encode_with_reference_tokenizer(path, rows),
    )
    assert_columns_preserved(encoded_df, replaced=["token_ids"])


def test_unsplittable_tokenizer_encodes_whole_texts_without_truncation(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_config["truncation"] = {
        "direction": "Right",
        "max_length": 5,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    rows = [
        (1, "One,two.\nthree"),
        (2, ".\n".join(generate_random_words(random.Random(8), 400))),
    ]
    encoded_df = encode_documents(
        table(spark, rows), str(path), decode=True, leaf_chars=500
    )
    assert_same_rows(
        collect_sorted_rows(encoded_df),
        encode_with_reference_tokenizer(str(path), rows),
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_tokenizer_round_trips(spark, packed):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = decode_documents(
        encode_documents(
            table(spark, make_edge_case_rows()), path, packed, leaf_chars=100
        ),
        path,
    )
    assert_same_rows(
        collect_sorted_rows(decoded_df, "doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )


def test_decode_ignores_null_arrays_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [320, None, -4, 10**6, 49_407])]
    token_ids_df = table(spark, rows, "doc_id bigint, token_ids array<int>")
    decoded_df = decode_documents(token_ids_df, get_tokenizer_path())
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "a</w> <|endoftext|>"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert decode_documents(
        encode_documents(table(spark, []), get_tokenizer_path()), get_tokenizer_path()
    ).isEmpty()


def test_query_hashes_match_reference_tokenizer(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_tokens,
            hashlib.sha256(array("I", ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, n_tokens, ids, text in encode_with_reference_tokenizer(
            get_tokenizer_path(), rows
        )
    ]
    assert_same_rows(
        collect_sorted_rows(queries.bpe_tokens(spark, small_dir)), expected
    )
