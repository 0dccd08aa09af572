"""BPE encoding and decoding, with tree concatenation for long texts.

A long text is recursively split in half, at any character, until the leaves are short enough. The leaves are
distributed across the cluster and encoded in parallel, then siblings are concatenated bottom-up. Tokens near a
boundary may be wrong, so a window around it is re-encoded and doubled in size until its tokens match those on both
sides. A token sequence is the BPE encoding of its text if and only if each adjacent pair is, so splicing within the
matching overlaps gives the same ids as encoding the whole text.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vouchline.llm.encoders import (
    Encoder,
    unpack_ids,
    load_encoder,
    pack_ids,
    broadcast_tokenizer,
)
from vouchline.llm.frames import (
    pack_extra_columns,
    pack_document_extras,
    unpack_extra_columns,
)
from vouchline.llm.tasks import Columns, add_columns, flatten_binary, map_slices
from vouchline.operators.joins import salted_lookup_join

LEAF_CHARS = 32_768
INITIAL_WINDOW_CHARS = 128
# Exceeds the character length of a special token, and far exceeds the lookahead of a split pattern.
MIN_MATCHING_TOKENS = 24


class EncodedText(NamedTuple):
    """A node of the concatenation tree: a text and its token ids."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    decode: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``n_tokens`` and ``token_ids``. Null or empty text has no tokens.

    The ids match those of the ``tokenizers`` library for the JSON file at ``tokenizer_path``, with no special tokens
    added and no truncation or padding. They are returned as an array, or if ``packed`` as little-endian unsigned
    32-bit integers. With ``decode``, the same pass adds the ``decoded`` text. Every row is encoded regardless of its
    id, and duplicate long texts are encoded only once.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    input_df = pack_document_extras(docs_df)
    is_long = (
        f"nvl(octet_length(text), 0) > {leaf_chars} AND length(text) > {leaf_chars}"
    )
    long_docs_df = input_df.where(is_long).selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest"
    )

    split_texts = partial(_split_into_leaves, leaf_chars)
    leaves_df = map_slices(
        long_docs_df.select("digest", "text"),
        split_texts,
        "digest binary, leaf int, text string",
    )
    encode_leaves = partial(_encode, tokenizer, packed=True, decode=False)
    grouped_leaves = add_columns(
        leaves_df.distinct(), encode_leaves, "token_ids binary"
    ).groupBy("digest")
    merged_df = grouped_leaves.applyInArrow(
        lambda leaves: _merge_leaves(tokenizer, leaves),
        "digest binary, token_ids binary",
    )
    long_docs_df = salted_lookup_join(
        long_docs_df.drop("text"), merged_df, "digest"
    ).drop("digest")

    schema = (
        f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * decode
    )
    encode_batch = partial(_encode, tokenizer, packed=packed, decode=decode)
    short_encoded_df = add_columns(
        input_df.where(f"NOT ({is_long})"), encode_batch, schema, drop=["text"]
    )
    return unpack_extra_columns(
        short_encoded_df.union(
            add_columns(long_docs_df, encode_batch, schema, sized_by="token_ids")
        )
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column from packed or unpacked ``token_ids``, matching ``tokenizers`` with special tokens kept.

    Null and empty lists decode to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(rows: pa.RecordBatch) -> Columns:
        return {
            "decoded": load_encoder(tokenizer.value).decode(
                _to_id_lists(rows["token_ids"])
            )
        }

    input_df = pack_extra_columns(
        encoded_df,
        token_ids=(
            "binary"
            if dict(encoded_df.dtypes).get("token_ids") == "binary"
            else "array<int>"
        ),
    )
    return unpack_extra_columns(
        add_columns(input_df, decode_batch, "decoded string", sized_by="token_ids")
    )


def _to_id_lists(ids: pa.Array) -> pa.ListArray:
    return ids if pa.types.is_list(ids.type) else unpack_ids(*flatten_binary(ids))


def _encode(
    tokenizer: Broadcast, rows: pa.RecordBatch, packed: bool, decode: bool
) -> Columns:
    """Build the output columns for rows that hold either text or, after tree concatenation, token ids."""
    encoder = load_encoder(tokenizer.value)
    ids = (
        encoder.encode(rows["text"])
        if "text" in rows.schema.names
        else _to_id_lists(rows["token_ids"])
    )
    columns = {
        "n_tokens": pc.list_value_length(ids),
        "token_ids": pack_ids(ids) if packed else ids,
    }
    return columns | {"decoded": encoder.decode(ids)} if decode else columns


def _split_into_leaves(leaf_chars: int, rows: pa.RecordBatch) -> Columns:
    def split_text(text: str) -> Iterator[str]:
        if len(text) <= leaf_chars:
            yield text
        else:
            yield from split_text(text[: len(text) // 2])
            yield from split_text(text[len(text) // 2 :])

    texts = zip(
        rows["digest"].to_pylist(),
        rows["text"].cast(pa.binary()).to_pylist(),
        strict=True,
    )
    leaf_rows = [
        (digest, *leaf)
        for digest, text in texts
        for leaf in enumerate(split_text(text.decode(errors="replace")))
    ]
    return dict(
        zip(("digest", "leaf", "text"), zip(*leaf_rows, strict=True), strict=True)
    )


def _merge_leaves(tokenizer: Broadcast, leaves: pa.Table) -> pa.Table:
    """Concatenate the encoded leaves of one text. Together they are no larger than that text's row."""
    encoder = load_encoder(tokenizer.value)

    def merge_nodes(nodes: Sequence[EncodedText]) -> EncodedText:
        middle = len(nodes) // 2
        return (
            concatenate(
                encoder, merge_nodes(nodes[:middle]), merge_nodes(nodes[middle:])
            )
            if middle
            else nodes[0]
        )

    sorted_leaves = leaves.sort_by("leaf").to_pylist()
    root = merge_nodes(
        [
            EncodedText(leaf["text"], np.frombuffer(leaf["token_ids"], "<i4"))
            for leaf in sorted_leaves
        ]
    )
    return pa.table({"digest": leaves["digest"][:1], "token_ids": [root.ids.tobytes()]})


def concatenate(encoder: Encoder, left: EncodedText, right: EncodedText) -> EncodedText:
    """Concatenate two encoded texts. In the worst case the window grows until both are re-encoded in full."""
    radius = INITIAL_WINDOW_CHARS
    while True:
        tail = left.text[-radius:]
        head = right.text[:radius]
        encoded = encoder.encode_texts([tail, head, tail + head])
        tail_ids, head_ids, window_ids = (np.frombuffer(ids, "<i4") for ids in encoded)
        # Count the tokens at each end of the window that the concatenation leaves unchanged.
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(head_ids[::-1], window_ids[::-1])
        suffix_len = min(suffix_len, len(window_ids) - prefix_len)
        is_left_stable = radius >= len(left.text) or _has_stable_overlap(
            tail, tail_ids[::-1], left.ids[::-1], prefix_len
        )
        is_right_stable = radius >= len(right.text) or _has_stable_overlap(
            head, head_ids, right.ids, suffix_len
        )
        if is_left_stable and is_right_stable:
            left_prefix_ids = left.ids[: len(left.ids) - len(tail_ids) + prefix_len]
            ids = np.concatenate(
                [
                    left_prefix_ids,
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right.ids[len(head_ids) - suffix_len :],
                ]
            )
            return EncodedText(left.text + right.text, ids)
        radius *= 2


def _has_stable_overlap(
    half_text: str, half_ids: np.ndarray, side_ids: np.ndarray, num_unchanged: int
) -> bool:
    """Check that half a window has enough tokens unaffected by both the boundary and the window's outer edge.

    The ids are ordered outwards from the boundary. Unicode normalisation can reorder a combining mark past any number
    of others, so text made only of combining marks is never considered stable.
    """
    overlap_len = (
        _common_prefix_length(half_ids, side_ids) + num_unchanged - len(half_ids)
    )
    return overlap_len >= MIN_MATCHING_TOKENS and not all(
        map(unicodedata.combining, unicodedata.normalize("NFD", half_text))
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:size] != second[:size])
    return int(mismatches[0]) if len(mismatches) else size
