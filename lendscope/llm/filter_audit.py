"""How filters overlap, and what each removes in every order that they could run in.

Texts become a sparse document-term matrix. All words get codes from one dictionary
for the whole corpus, and each slice of texts is a shard of compressed sparse rows.
A row's sum is the text's number of words and its nonzero entries are its distinct
words, which decide the first two filters. The others are flags beside the matrix.
Documents are then counted by the set of filters that they fail: 32 numbers for each
part of the corpus, from which every order follows.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import LARGE_ROWS, map_slices, per_slice, saved
from lendscope.llm.packed import dense, read_dense, split_dense
from lendscope.llm.words import row_sums, split_words, text_bytes

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # percent of the words
MOST_CAPITALS = 10  # percent of the characters
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
SHARD_TEXT = 4 << 20
# The dictionary has 2^8 parts, or more so that none gets the words of much over 256 MB of text.
PART_BITS, PART_TEXT = 8, 256 << 20


def _shards(docs: DataFrame, bits: int) -> DataFrame:
    """A row for each slice of texts, whose columns refer to the slice's own words.

    These are in the order of their hashes. ``words`` has one text of them for each
    part of the dictionary, with a space between two.
    """
    cuts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def read(batch: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(batch["text"])
        words = split_words(batch["text"], lower=False)
        hashes, first, column = np.unique(words.hash, return_index=True, return_inverse=True)
        cells, times = np.unique(words.row() * max(len(first), 1) + column, return_counts=True)
        row, column = np.divmod(cells, max(len(first), 1))
        length = row_sums((data & 0xC0) != 0x80, offsets)
        failed = np.where(100 * row_sums(CAPITALS[data], offsets) > MOST_CAPITALS * length, 4, 0)
        failed += np.where(row_sums(SYMBOLS[data], offsets) > 0, 8, 0)
        texts = (data[low:high].tobytes() for low, high in zip(offsets, offsets[1:]))
        spelled = [data[low:high].tobytes() for low, high in zip(words.start[first], words.end[first])]
        at = [0, *np.searchsorted(hashes, cuts), len(hashes)]
        whole = pa.array([0, len(batch)], pa.int32())
        as_list = lambda values: pa.ListArray.from_arrays(whole, values)
        return {
            "doc_ids": as_list(batch["doc_id"]),
            "parts": as_list(batch["part"]),
            "contents": as_list(pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())),
            "failed": as_list(pa.array(failed, pa.int32())),
            "entries": [dense(np.bincount(row, minlength=len(batch)))],
            "columns": [dense(column.astype(np.uint32))],
            "times": [dense(times.astype(np.uint32))],
            "words": [[b" ".join(spelled[low:high]) for low, high in zip(at, at[1:])]],
        }

    schema = "doc_ids array<long>, parts array<string>, contents array<binary>, failed array<int>, entries binary, columns binary, times binary, words array<binary>"
    return per_slice(docs, "text", schema, read, SHARD_TEXT).withColumn("shard", F.monotonically_increasing_id())


def word_codes(words: DataFrame, bits: int) -> DataFrame:
    """``shard, part, codes`` for the ``words`` of each shard in each part of the dictionary: a number for each, the same in all shards."""

    def number(part: pa.Table) -> pa.Table:
        words = pc.split_pattern(part["words"].combine_chunks().cast(pa.large_string()), " ")
        codes = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) << bits
        cuts = np.cumsum(pc.list_value_length(words).to_numpy())[:-1]
        return pa.table([part["shard"], part["part"], split_dense(codes + part["part"][0].as_py(), cuts)], names=["shard", "part", "codes"])

    return words.groupBy("part").applyInArrow(number, "shard long, part int, codes binary")


def document_term_matrix(docs: DataFrame) -> DataFrame:
    """Shards of the matrix for ``docs`` (doc_id, part, text), with word codes that hold for all of them.

    A shard's ``entries`` are the number of nonzero entries in each row, ``columns``
    their words' codes and ``times`` their values. ``doc_ids``, ``parts``,
    ``contents`` (a digest of the text) and ``failed`` (the flags of filters C and D)
    have one element for each row.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(PART_BITS, (total // PART_TEXT).bit_length())
    shards = saved(_shards(docs, bits), "term-shards", compression="zstd", **LARGE_ROWS)
    codes = word_codes(shards.select("shard", F.posexplode("words").alias("part", "words")).where("length(words) > 0"), bits)
    by_shard = codes.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("part", "codes"))).alias("codes"))
    coded = shards.drop("words").join(by_shard, "shard", "left").withColumn("codes", F.coalesce("codes.codes", F.array().cast("array<binary>")))

    def encode(batch: pa.RecordBatch) -> dict:
        columns = zip(batch["columns"].to_pylist(), batch["codes"].to_pylist())
        read = lambda codes: np.concatenate([np.zeros(0, np.int64), *(read_dense(c, np.int64) for c in codes)])
        return {"columns": [dense(read(codes)[read_dense(places, np.uint32)]) for places, codes in columns]}

    kept = ["shard", "doc_ids", "parts", "contents", "failed", "entries", "times"]
    return map_slices(coded, "columns", "columns binary", encode, kept)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` for each row of ``docs`` (doc_id, part, text); bit i of ``failed`` is set if the text fails filter i."""

    def judge(batch: pa.RecordBatch) -> dict:
        found = []
        for entries, columns, times in zip(*(batch[c].to_pylist() for c in ("entries", "columns", "times"))):
            first = np.insert(np.cumsum(read_dense(entries, np.int64)), 0, 0)
            words = row_sums(read_dense(times, np.uint32), first)
            distinct = row_sums(read_dense(columns, np.int64) >= 0, first)
            found.append(np.where(words < LEAST_WORDS, 1, 0) + np.where(100 * distinct < LEAST_DISTINCT * words, 2, 0))
        return {"by_words": [f.tolist() for f in found]}

    shards = map_slices(document_term_matrix(docs), "columns", "by_words array<int>", judge, ["doc_ids", "parts", "contents", "failed"])
    rows = shards.select(F.explode(F.arrays_zip("doc_ids", "parts", "contents", "failed", "by_words")).alias("row")).select(
        F.col("row.doc_ids").alias("doc_id"),
        F.col("row.parts").alias("part"),
        F.col("row.contents").alias("content"),
        F.col("row.failed").bitwiseOR(F.col("row.by_words")).alias("failed"),
    )
    rows = saved(rows, "filter-flags")
    first = rows.groupBy("content").agg(F.min("doc_id").alias("first"))
    copy = F.when(F.col("doc_id") > F.col("first"), 16).otherwise(0)
    return rows.join(first, "content").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def _outcomes() -> pa.Table:
    """What a document that fails a given set of filters counts as at each step of each order."""
    rows = []
    for failed in range(1 << len(FILTERS)):
        fails = {name for i, name in enumerate(FILTERS) if failed >> i & 1}
        for order in map("".join, permutations(FILTERS)):
            for step, name in enumerate(order, 1):
                before = not fails.isdisjoint(order[: step - 1])
                rows.append(
                    {
                        "failed": failed,
                        "filter_order": order,
                        "step": step,
                        "is_kept": fails.isdisjoint(order[:step]),
                        "is_removed": name in fails and not before,
                        "is_redundant": name in fails and before,
                        "is_unique": fails == {name},
                        # Each of the filters that a document fails is the first of them in equally many orders.
                        "orders": 120 // len(fails) if name in fails else 0,
                    }
                )
    types = {"failed": pa.int32(), "step": pa.int32()}
    table = pa.Table.from_pylist(rows)
    return table.cast(pa.schema([pa.field(f.name, types.get(f.name, f.type)) for f in table.schema]))


def audit_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each ``part`` of ``docs`` (doc_id, part, text).

    A text fails filter A with fewer than 100 words, B if less than 80 % of its words
    are distinct, C if over 10 % of its characters are capitals A-Z, D if it has one
    of ``#$%&*|``, and E if a document with a smaller doc_id has the same text. Of
    each part's documents, ``kept`` remain after the step and ``removed`` go there.
    ``redundant`` fail the filter but went earlier, and ``unique_fails`` fail no
    other. ``good_lost`` and ``toxic_lost`` are those removed that ``labels``
    (doc_id, quality, toxic) calls good or toxic. ``shapley`` is what the filter
    removes in all orders together.

    A null text is an empty one and a null part the empty string. Repeated rows count
    as often as they occur and aren't copies of each other, nor is a row without a
    doc_id a copy of any. If a doc_id has several labels, one that says yes counts.
    Empty tables give an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("part", F.lit("")).alias("part"), "text")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = (
        failed_filters(texts)
        .join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    outcomes = F.broadcast(docs.sparkSession.createDataFrame(_outcomes()))
    total = lambda number, chosen: F.sum(F.when(F.col(chosen), F.col(number)).otherwise(0))
    return (
        counts.join(outcomes, "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("docs", "is_kept").alias("kept"),
            total("docs", "is_removed").alias("removed"),
            total("docs", "is_redundant").alias("redundant"),
            total("docs", "is_unique").alias("unique_fails"),
            total("good", "is_removed").alias("good_lost"),
            total("toxic", "is_removed").alias("toxic_lost"),
            F.sum(F.col("docs") * F.col("orders")).alias("shapley"),
        )
    )
