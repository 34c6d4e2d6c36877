"""Repetition inside a document, from a suffix array over its words.

The suffix array of a text lists its positions in the order of what follows
them. Positions that start the same longest repeated passage are neighbours
there, and the length they share is the passage's length.

Many texts are sorted together: the text's number is part of the first word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import map_slices
from lendscope.llm.words import BYTES, Words, hash_spans, mix, row_sums, spans, split_words

REPEAT_WORDS = 5
SYMBOLS = np.isin(BYTES, list(b"#*$%&|<>"))
# A natural text may quote itself, but not at length.
LONGEST_REPEAT = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def _rank(keys: np.ndarray) -> np.ndarray:
    """How many keys are smaller than each one, as equal keys share a rank."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return ranks


def repeated_lengths(words: np.ndarray, row: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text also has elsewhere.

    ``row`` is the text of each word, ``stop`` the end of that text. Ranks are
    those of the next 1, 2, 4, ... words, until no two positions share one.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    levels = [_rank(mix(words, row.astype(np.uint64)))]
    while True:
        rank = levels[-1]
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            break
        after = tied + (1 << len(levels) - 1)
        follows = np.where(after < stop[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        within = _rank(rank[tied] * (n + 1) + follows)
        group = _rank(rank[tied])
        rank = rank.copy()
        rank[tied] += within - group
        levels.append(rank)
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    shared = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(levels))):
        a, b = left + shared, right + shared
        inside = np.flatnonzero((a < stop[left]) & (b < stop[right]))
        same = inside[levels[k][a[inside]] == levels[k][b[inside]]]
        shared[same] += 1 << k
    longest[left] = shared
    np.maximum.at(longest, right, shared)
    return longest


def repetition_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, symbols and repeats in each whole text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in passages of five words or more that the text has
    twice) and ``longest_repeat`` (words in the longest such passage). All are 0
    for a null text. Columns of ``docs`` with these names are replaced.
    """

    def measure(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], lower=False)
        data, first = words.data, words.first
        stop = np.repeat(first[1:], words.counts())
        longest = repeated_lengths(words.hash, words.row(), stop)
        begin = np.flatnonzero(longest >= REPEAT_WORDS)
        edges = np.zeros(len(longest) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + longest[begin], -1)
        most = np.zeros(len(batch), np.int64)
        np.maximum.at(most, words.row()[begin], longest[begin])
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return {
            "n_words": words.counts(),
            "word_chars": row_sums(chars[words.end] - chars[words.start], first),
            "n_symbols": row_sums(SYMBOLS[data], words.bounds),
            "n_dup_lines": _repeated_lines(words),
            "n_repeat_words": row_sums(np.cumsum(edges[:-1]) > 0, first),
            "longest_repeat": most,
        }

    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return map_slices(docs, "text", schema, measure)


def _repeated_lines(words: Words) -> np.ndarray:
    start, end = spans(words.data != ord("\n"), words.bounds)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(words.bounds, start, "right") - 1
    _, first_seen = np.unique(mix(hash_spans(words.data, start, end), row.astype(np.uint64)), return_index=True)
    rows = len(words.bounds) - 1
    return np.bincount(row, minlength=rows) - np.bincount(row[first_seen], minlength=rows)


def too_short_or_repetitive() -> F.Column:
    """True below ten words, or if repeated passages cover over a fifth of the words."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def repeats_at_length() -> F.Column:
    """True if one repeated passage is longer than natural self-quotation."""
    return F.col("longest_repeat") > LONGEST_REPEAT
