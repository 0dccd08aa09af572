"""Executor-side BPE tokenization with the ``tokenizers`` library, cached to avoid re-encoding repeated words."""

import json
import os
from array import array
from collections.abc import Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vouchline.llm.tasks import to_binary_array, flatten_binary

ID_BYTES = 4
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 64

_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_CHUNKS = 64
_PIECES_PER_CALL = 256
_PUNCTUATION = ".,;:!?"

# Tokenizer steps for which splitting a text at :func:`_find_piece_offsets` does not change its token ids.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LOCAL_PRE_TOKENIZERS = (
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file from the driver. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that matches ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_splitting(json.loads(definition))
        self._cache = _CACHE_SCHEMA.empty_table()
        self.max_id = max(self._tokenizer.get_vocab().values())

    def encode_texts(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text to token ids packed as little-endian uint32, bypassing the cache."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        data, text_offsets = flatten_binary(texts)
        split_offsets = (
            _find_piece_offsets(data, text_offsets)
            if self._by_piece
            else np.unique(text_offsets)
        )
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        packed, piece_offsets = flatten_binary(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return unpack_ids(
            packed, piece_offsets[np.searchsorted(split_offsets, text_offsets)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens and skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        tokens = self._tokens.take(
            np.minimum(
                flat_ids.fill_null(-1).to_numpy().view(np.uint32), self.max_id + 1
            )
        )
        if self._tokenizer.decoder is not None or tokens.null_count or ids.null_count:
            valid_ids = [
                [
                    token_id
                    for token_id in row or ()
                    if token_id in range(self.max_id + 1)
                ]
                for row in ids.to_pylist()
            ]
            return pa.array(
                self._tokenizer.decode_batch(valid_ids, skip_special_tokens=False),
                pa.string(),
            )
        # A tokenizer without a decoder joins its tokens with spaces.
        return pc.binary_join(
            pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens),
            " ",
        )

    @cached_property
    def _tokens(self) -> pa.StringArray:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self.max_id + 2)), pa.string()
        )

    def _look_up(self, pieces: pa.BinaryArray) -> pa.ChunkedArray:
        """Return the packed token ids of distinct pieces, encoding only the cache misses."""
        piece_indices = pc.index_in(self._cache["piece"], pieces)
        hit_indices = piece_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        texts = [
            piece.decode(errors="replace")
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[start : start + _PIECES_PER_CALL]
            for start in range(0, len(texts), _PIECES_PER_CALL)
        )
        new_entries = pa.table(
            [
                new_pieces,
                [ids for batch in batches for ids in self.encode_texts(batch)],
            ],
            schema=_CACHE_SCHEMA,
        )
        packed_ids = pa.chunked_array(
            self._cache["ids"].filter(piece_indices.is_valid()).chunks
            + new_entries["ids"].chunks,
            pa.binary(),
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(new_pieces), MAX_CACHED_PIECE_BYTES)
            )
        )
        return packed_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._cache, new_entries])
        # Frequent words tend to be cached first, so evict the newer half when the cache overflows.
        if len(cache) > MAX_CACHED_PIECES:
            cache = cache.slice(0, MAX_CACHED_PIECES // 2)
        self._cache = (
            cache.combine_chunks()
            if cache["ids"].num_chunks > _MAX_CACHE_CHUNKS
            else cache
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the worker's single-threaded encoder for a tokenizer. Its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def unpack_ids(packed: np.ndarray, byte_offsets: np.ndarray) -> pa.ListArray:
    """Unpack a byte buffer of 32-bit integers into lists of token ids."""
    return pa.ListArray.from_arrays(
        (byte_offsets // ID_BYTES).astype(np.int32), packed.view("<i4")
    )


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian uint32."""
    offsets = ids.offsets.to_numpy()
    return to_binary_array(ids.flatten().to_numpy(), (offsets - offsets[0]) * ID_BYTES)


def _supports_splitting(definition: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_split_safe(token: dict) -> bool:
        has_delimiter = any(
            char in _PUNCTUATION or char.isspace() for char in token["content"]
        )
        return not (
            has_delimiter or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and get_steps(definition["pre_tokenizer"], "pretokenizers")
        in _LOCAL_PRE_TOKENIZERS
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets: between texts, before whitespace runs, and between a-z and following punctuation."""

    def byte_mask(values: Sequence[int]) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in values for byte in range(256))), bool
        )

    raw_bytes = data.tobytes()
    may_end_space = data <= ord(" ")
    may_end_space[1:] |= byte_mask(_UNICODE_SPACE_BYTES)[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_mask(b" \t\r\n")[1:] & ~may_end_space[:-1]
    is_boundary[1:-1] |= (
        byte_mask(_PUNCTUATION.encode())[1:]
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
