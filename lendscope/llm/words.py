"""Words of whole texts as arrays: byte spans and 64-bit hashes, many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256)
# Bytes inside words. UTF-8 keeps every byte of a non-ASCII character above 0x7F.
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
LETTER_OR_DIGIT = (BYTES >= 0x80) | np.isin(BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TAIL = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)


class Words(NamedTuple):
    """``first[r]`` to ``first[r + 1]`` are the words of row r, ``bounds[r]`` to ``bounds[r + 1]`` its bytes."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def mix(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Fold another 64-bit value into each hash; the order of folding counts."""
    state = (state ^ value) * _MULTIPLIER
    return (state ^ (state >> np.uint64(29))) * _MULTIPLIER


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, taking eight bytes at a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    result = mix(length.astype(np.uint64), np.uint64(1))
    todo = np.flatnonzero(length > 0)
    at = start[todo]
    while len(todo):
        left = end[todo] - at
        result[todo] = mix(result[todo], eight[at] & _TAIL[np.minimum(left, 8)])
        more = left > 8
        todo, at = todo[more], at[more] + 8
    return result ^ (result >> np.uint64(32))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, cut where a text ends."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """The runs of ``word_bytes`` in each text, with A-Z lower-cased if asked."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    start, end = spans(word_bytes[data], offsets)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[r]:first[r + 1]]`` for each row r."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    row = words.row()[kept]
    start, end = words.start[kept], words.end[kept]
    last = np.append(row[1:] != row[:-1], True) if len(row) else kept[:0]
    length = end - start + ~last  # a space after all but the last
    stop = np.cumsum(length)
    from_byte = np.repeat(start - stop + length, length) + np.arange(length.sum())
    data = np.append(words.data, np.uint8(0x20))[from_byte]
    data[stop[~last] - 1] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, length, len(words.first) - 1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words.first) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
