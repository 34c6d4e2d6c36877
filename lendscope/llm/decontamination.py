"""Finding benchmark text in training documents, by multi-pattern search over words.

Every run of 13 benchmark words is a pattern. The search looks at the last two
words of a position. A shift table tells how far the next possible end of a
pattern lies from there, which is mostly the pattern's whole length. Where the
shift is 0, patterns with the same last and first two words are looked up and
compared word by word.

Documents are scanned in place. The benchmark is read in blocks of bounded size,
one scan after the other, so it may be of any size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import map_slices
from lendscope.llm.words import LETTER_OR_DIGIT, Words, mix, row_sums, split_words

WINDOW = 13
# Benchmark text searched for in one scan; its tables take some 20 times as much memory.
BLOCK_CHARS = 8 << 20
SHIFT_BITS = 20
# Positions that one of the parallel searches through a slice covers.
LANE = 512


class Patterns(NamedTuple):
    """Patterns of ``words.shape[1]`` words, ordered by the hash of their ends."""

    words: np.ndarray
    item: np.ndarray
    ends: np.ndarray
    shift: np.ndarray


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the last two words up to each position, or of the word alone if patterns have only one."""
    return mix(np.roll(words, 1, -1), words) if size > 1 else words


def _slots(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def build_patterns(texts: list[str | None]) -> list[Patterns]:
    """Search tables for the windows of all texts, one for each window length."""
    words = split_words(pa.array(texts, pa.string()), LETTER_OR_DIGIT)
    counts = words.counts()
    tables = []
    for size in np.unique(np.minimum(counts[counts > 0], WINDOW)).tolist():
        rows = np.flatnonzero(np.minimum(counts, WINDOW) == size)
        windows = counts[rows] - size + 1
        item = np.repeat(rows, windows)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        pattern = words.hash[(words.first[item] + nth)[:, None] + np.arange(size)]
        blocks = _blocks(pattern, size)
        shift = np.full(1 << SHIFT_BITS, max(size - 1, 1), np.int64)
        for at in range(min(1, size - 1), size):  # a later block leaves less to skip
            np.minimum.at(shift, _slots(blocks[:, at]), size - 1 - at)
        ends = mix(blocks[:, -1], blocks[:, min(1, size - 1)])
        order = np.argsort(ends, kind="stable")
        tables.append(Patterns(pattern[order], item[order], ends[order], shift))
    return tables


def find(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and item of every occurrence of a pattern."""
    size = patterns.words.shape[1]
    blocks = _blocks(words.hash, size)
    slots = _slots(blocks)
    first, last = words.first[:-1] + size - 1, words.first[1:]
    lanes = np.maximum(last - first + LANE - 1, 0) // LANE
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = np.repeat(first, lanes) + nth * LANE
    stop = np.minimum(at + LANE, np.repeat(last, lanes))
    hits = [np.zeros(0, np.int64)]
    while len(at):
        shift = patterns.shift[slots[at]]
        hits.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    begin = np.concatenate(hits) - size + 1
    ends = mix(blocks[begin + size - 1], blocks[begin + min(1, size - 1)])
    low, high = (np.searchsorted(patterns.ends, ends, side) for side in ("left", "right"))
    begin = np.repeat(begin, high - low)
    tried = np.arange(len(begin)) - np.repeat(np.cumsum(high - low) - high, high - low)
    same = (words.hash[begin[:, None] + np.arange(size)] == patterns.words[tried]).all(1)
    return begin[same], patterns.item[tried[same]]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark words found in each whole text.

    Words are runs of letters and digits with A-Z in lower case. A benchmark
    item of fewer than 13 words is one window. Adds

    - ``n_words`` and ``n_hit``: words, and those inside any occurrence;
    - ``hit_spans``: the occurrences' unions as first word, end, first word, ...;
    - ``hit_items``: ids of the items found, as sorted distinct strings. Words of
      an item without an id count as hit, but it isn't listed.

    Null texts and items have no words. An empty benchmark finds nothing. Columns
    of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = docs.drop("n_words", "n_hit", "hit_spans", "hit_items").withColumns(
        {"hit_spans": F.array().cast("array<long>"), "hit_items": F.array().cast("array<string>")}
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        tables = spark.sparkContext.broadcast(([r["item_id"] for r in rows], build_patterns([r["text"] for r in rows])))

        def scan(batch: pa.RecordBatch, tables=tables) -> dict:
            names, patterns = tables.value
            words = split_words(batch["text"], LETTER_OR_DIGIT)
            edges = np.zeros(len(words.hash) + 1, np.int64)
            hit_items = [set(x) for x in batch["hit_items"].to_pylist()]
            for row, spans in enumerate(batch["hit_spans"].to_pylist()):  # of earlier blocks
                if spans:
                    np.add.at(edges, np.array(spans[::2]) + words.first[row], 1)
                    np.add.at(edges, np.array(spans[1::2]) + words.first[row], -1)
            for table in patterns:
                begin, item = find(words, table)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + table.words.shape[1], -1)
                row = np.searchsorted(words.first, begin, "right") - 1
                for r, i in set(zip(row.tolist(), item.tolist())):
                    hit_items[r].add(names[i])
            hit = np.cumsum(edges[:-1]) > 0
            n_hit = row_sums(hit, words.first)
            return {
                "n_words": words.counts(),
                "n_hit": n_hit,
                "hit_spans": [
                    _runs(hit[low:high]) if n else []
                    for n, low, high in zip(n_hit.tolist(), words.first.tolist(), words.first[1:].tolist())
                ],
                "hit_items": [sorted(x - {None}) for x in hit_items],
            }

        found = map_slices(
            found, "text", "n_words long, n_hit long, hit_spans array<long>, hit_items array<string>", scan
        )
    return found


def _runs(hit: np.ndarray) -> list[int]:
    """Start and end of each run of true values, one after the other."""
    return np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()


def contaminated() -> F.Column:
    """True for documents with at least a twentieth of their words in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
