"""Vectorized tokenization of a batch of texts into flat arrays, avoiding per-token Python overhead."""

from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from vouchline.llm.tasks import to_binary_array, flatten_binary, sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
# Matches the seed used by Spark's xxhash64 function.
XXHASH_SEED = 42

_SPACE = ord(" ")
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_MULTIPLIER = 0x9E3779B97F4A7C15


def build_translation_table(
    separators: bytes = WHITESPACE, lower: bool = False
) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


CASE_PRESERVING_TABLE = build_translation_table()


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * np.uint64(_MULTIPLIER)
    return values ^ (values >> 29)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values twice, which is strong enough for hashes used without a collision check."""
    return _mix_hash(_mix_hash(values))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedBatch:
    """A batch of texts split into tokens on the bytes that ``table`` maps to spaces. Null texts have no tokens.

    Tokens are indexed across the whole batch: text ``i`` covers ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    ``original`` holds each text followed by one space; ``starts`` and ``ends`` are token byte offsets into it.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, table: bytes = CASE_PRESERVING_TABLE
    ):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.original, self.text_offsets = flatten_binary(padded_texts)
        self._bytes = np.frombuffer(
            self.original.tobytes().translate(table) + b" " * 8, np.uint8
        )
        self._in_word = self._bytes != _SPACE
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each token."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def stream(self) -> bytes:
        """All normalized tokens concatenated, each followed by one space."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        return self._bytes[keep_mask].tobytes()

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each token in :attr:`stream`, followed by the stream's length."""
        return sizes_to_offsets(self.ends - self.starts + 1)

    def passages(self, start_tokens: np.ndarray, end_tokens: np.ndarray) -> list[bytes]:
        """Slice :attr:`stream` for each token range from ``start_tokens`` to ``end_tokens`` (exclusive)."""
        stream = self.stream
        starts = self.offsets[start_tokens].tolist()
        ends = self.offsets[end_tokens].tolist()
        return [stream[start:end] for start, end in zip(starts, ends, strict=True)]

    def numbered(self) -> pa.DictionaryArray:
        """Dictionary-encode the tokens, each including its trailing space."""
        return to_binary_array(self.stream, self.offsets).dictionary_encode()

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the tokens that start a full window of ``size`` tokens within one text."""
        return np.arange(size, len(self) + size) <= np.repeat(
            self.bounds[1:], self.counts
        )

    def window_hashes(self, size: int) -> np.ndarray:
        """Compute a 64-bit rolling hash of the ``size``-token window at each token. Equal windows hash equally."""
        prefix_sums = np.zeros(len(self) + size, np.uint64)
        np.cumsum(
            self.hashes() * _powers(_MULTIPLIER, len(self)),
            out=prefix_sums[1 : len(self) + 1],
        )
        return _mix_hash(
            (prefix_sums[size:] - prefix_sums[:-size])
            * _powers(pow(_MULTIPLIER, -1, 1 << 64), len(self))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each maximal run of true ``mask`` values within one text."""
        indices = np.flatnonzero(mask)
        breaks = np.flatnonzero(
            (np.diff(indices) > 1) | (np.diff(self.rows[indices]) > 0)
        )
        return (
            np.concatenate([indices[:1], indices[breaks + 1]]),
            np.concatenate([indices[breaks], indices[-1:]]) + 1,
        )

    def per_text(
        self, positions: np.ndarray, fields: Mapping[str, np.ndarray]
    ) -> pa.ListArray:
        """Group records into one list per text. ``positions`` holds their token indices and must be ascending."""
        records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, self.bounds).astype(np.int32), records
        )

    def character_offsets(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in :attr:`original` to code point offsets within the texts given by ``rows``."""
        continuations = np.flatnonzero(self.original & 0xC0 == 0x80)
        text_starts = self.text_offsets[rows]
        return (
            positions
            - text_starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, text_starts)
            )
        )

    def tags(self) -> np.ndarray:
        """Compute a cheap 8-bit hash of each token from its length and its first, middle and last bytes."""
        tags = (self.ends - self.starts).astype(np.uint8)
        for positions in (self.starts, (self.starts + self.ends) >> 1, self.ends - 1):
            tags = (tags ^ tags >> 4 ^ self._bytes.take(positions)) * 167
        return tags

    def hashes(
        self, mix_fn: Callable = _mix_hash, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Compute a 64-bit hash of each selected token."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        lengths = ends - starts
        lanes = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        hashes = mix_fn(
            lanes[starts] & _LANE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = (
                lanes[starts[pending] + offset] & _LANE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix_fn(hashes[pending] ^ lane)
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxh64_intdigest(self._bytes[starts[index] : ends[index]])
            for index in pending
        ]
        return hashes
