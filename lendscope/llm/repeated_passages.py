"""Removing passages that occurred earlier in the corpus.

Every window of 20 words gets a Rabin-Karp hash. All windows are counted: each
slice of texts sends its distinct hashes, with the earliest place of each, to the
parts of the hash range that they fall into, as packed arrays. A part knows which
place is the earliest of all and answers each slice with the places that come
later. Windows that a slice repeats itself are found before anything is moved, so
a passage found in a third of all texts costs one entry for each slice.

The words of a document that repeated windows cover form maximal removal
intervals. Only these meet the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import map_slices, slices
from lendscope.llm.packed import dense, read_dense, split_dense
from lendscope.llm.words import Words, joined, mix, row_sums, split_words

# Text per slice. The larger it is, the more repeats are found before anything is moved.
SLICE_TEXT = 8 << 20
# The hash range has 2^10 parts, or more so that none gets much over 8 MB of text.
PART_BITS, PART_TEXT = 10, 8 << 20
# Odd factors of the two hashes: one is the key, the other chooses the part. Windows are
# taken for equal if both agree. The key's last byte isn't used, as it would make up a
# tenth of what is moved: that leaves 66 bits, and more where there are more parts, so
# about one window in 10^11 is taken for another at any size.
KEY, PART = 0x9E6C63D0876A9A6B, 0xD1342543DE82EF95
USED = ~np.uint64(0xFF)


def window_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A rolling hash of every ``size`` consecutive word hashes, from running sums of words times powers of ``factor``."""
    count = len(words) - size + 1
    powers = lambda base: np.insert(np.multiply.accumulate(np.full(len(words) - 1, base, np.uint64)), 0, 1)
    sums = np.insert(np.cumsum(words * powers(factor), dtype=np.uint64), 0, 0)
    return mix((sums[size:] - sums[:count]) * powers(pow(factor, -1, 1 << 64))[:count], np.uint64(size))


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows that lie within one text start, and the row of that text."""
    row = words.row()
    at = np.flatnonzero(row[: max(len(row) - size + 1, 0)] == row[size - 1 :])
    return at, row[at]


def first_places(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """``slice, part, keys, docs, starts``: each slice's distinct windows with the earliest place of each.

    Rows without ``keys`` name places that come later than another in the slice.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text", SLICE_TEXT):
                number += 1
                part = part.take(pc.sort_indices(part["doc_id"]))
                words = split_words(part["text"], lower=False)
                at, row = _windows(words, size)
                if not len(at):
                    continue
                doc, start = part["doc_id"].to_numpy()[row], (at - words.first[row]).astype(np.int32)
                keys, first, which = np.unique(window_hashes(words.hash, size, KEY)[at] & USED, return_index=True, return_inverse=True)
                later = (doc != doc[first][which]) | (start != start[first][which])
                place = (window_hashes(words.hash, size, PART)[at[first]] >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                used, cuts = np.unique(place[order], return_index=True)
                packs = [split_dense(a[order], cuts[1:]) for a in (keys, doc[first], start[first])]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), number)), pa.array(used), *packs], names=names)
                if later.any():
                    repeats = [pa.array([value], pa.binary()) for value in (None, dense(doc[later]), dense(start[later]))]
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([number % (1 << bits)]), *repeats], names=names)

    names = ["slice", "part", "keys", "docs", "starts"]
    return docs.mapInArrow(find, "slice long, part long, keys binary, docs binary, starts binary")


def later_places(places: DataFrame) -> DataFrame:
    """``slice, docs, starts``: the places whose window occurs earlier, in any slice."""

    def compare(part: pa.Table) -> pa.Table:
        known = part.filter(pc.is_null(part["keys"])).select(["slice", "docs", "starts"])
        part = part.filter(pc.is_valid(part["keys"]))
        if not len(part):
            return known
        keys = [read_dense(k, np.uint64) for k in part["keys"].to_pylist()]
        row = np.repeat(np.arange(len(part)), [len(k) for k in keys])
        keys = np.concatenate(keys)
        doc = np.concatenate([read_dense(d, np.int64) for d in part["docs"].to_pylist()])
        start = np.concatenate([read_dense(s, np.int32) for s in part["starts"].to_pylist()])
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        shared = order[np.append(same, False) | np.insert(same, 0, False)]
        shared = shared[np.lexsort((start[shared], doc[shared], keys[shared]))]
        first = np.flatnonzero(np.diff(keys[shared], prepend=~keys[shared[:1]]) != 0)
        earliest = np.repeat(shared[first], np.diff(first, append=len(shared)))
        later = np.sort(shared[(doc[shared] != doc[earliest]) | (start[shared] != start[earliest])])
        rows, cuts = np.unique(row[later], return_index=True)
        found = [part["slice"].to_numpy()[rows], split_dense(doc[later], cuts[1:]), split_dense(start[later], cuts[1:])]
        return pa.concat_tables([known, pa.table(found, names=known.column_names)] if len(rows) else [known])

    return places.groupBy("part").applyInArrow(compare, "slice long, docs binary, starts binary")


def removal_intervals(places: DataFrame, size: int) -> DataFrame:
    """``doc_id, begins, ends``: the maximal runs of words that the windows at ``places`` cover."""

    def merge(answers: pa.Table) -> pa.Table:
        doc = np.concatenate([read_dense(d, np.int64) for d in answers["docs"].to_pylist()])
        start = np.concatenate([read_dense(s, np.int32) for s in answers["starts"].to_pylist()])
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        apart = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + size)
        begin, end = np.insert(apart, 0, True), np.append(apart, True)
        docs, cuts = np.unique(doc[begin], return_index=True)
        lists = pa.array([*cuts, begin.sum()], pa.int32())
        runs = [pa.ListArray.from_arrays(lists, values) for values in (start[begin], start[end] + np.int32(size))]
        return pa.table([pa.array(docs), *runs], names=["doc_id", "begins", "ends"])

    return places.groupBy("slice").applyInArrow(merge, "doc_id long, begins array<int>, ends array<int>")


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """The rows of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in ``size`` consecutive words that also start earlier:
    in a document with a smaller doc_id, or further up in the same one. Words are
    compared as they are, and windows on the texts as given, not on what is left of
    them. ``kept_text`` has the kept words with one space between them; it is empty
    for a null or empty text. Rows with the same doc_id count as one document, and
    rows without one as a document after all others: a place repeated by such a row
    doesn't come later than itself, and what is removed from one is removed from
    all. Columns that have the name of a new one are replaced.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(number.alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(PART_BITS, (total // PART_TEXT).bit_length())
    runs = removal_intervals(later_places(first_places(texts, size, bits)), size)
    runs = runs.groupBy("doc_id").agg(F.flatten(F.collect_list("begins")).alias("_begins"), F.flatten(F.collect_list("ends")).alias("_ends"))

    def cut(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], lower=False)
        row = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(batch["_begins"]), 0))
        change = np.zeros(len(words.hash) + 1, np.int64)
        for runs, step in (("_begins", 1), ("_ends", -1)):
            at = np.minimum(words.first[row] + batch[runs].flatten().to_numpy(), words.first[row + 1])
            np.add.at(change, at, step)
        kept = np.cumsum(change[:-1]) == 0
        return {"n_words": words.counts(), "n_removed": row_sums(~kept, words.first), "kept_text": joined(words, kept)}

    marked = docs.withColumn("_number", number).join(runs.withColumnRenamed("doc_id", "_number"), "_number", "left")
    return map_slices(marked, "text", "n_words long, n_removed long, kept_text string", cut, docs.columns)
