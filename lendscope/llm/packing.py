"""Packing tokenised documents into training sequences of a fixed length.

Pieces longer than a third of a sequence fit at most two to a sequence, so they
are matched greedily, each with the longest other that still fits. Shorter
pieces then go, longest first, where they leave the smallest gap.

Both steps depend on lengths only. They run on the number of pieces of each
length, which is one row per length whatever the corpus size, and give runs such
as "the next 5000 pieces of 300 tokens go to sequences 70 to 5069 at offset
700". The pieces are numbered within their length and look up their run.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm.batches import per_slice

# How the vocabulary's makers split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Pieces numbered by one task at a time.
NUMBERED_TOGETHER = 100_000


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=1)
def _tokenizer(description: str) -> Tokenizer:
    return Tokenizer.from_str(description)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, id_bytes: int = 4) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids``.

    A document's tokens are those of its whole text and then ``end_id``; a null
    or empty text has only that one. More than ``capacity`` tokens are cut into
    full pieces, the remainder first. ``ids`` holds little-endian unsigned
    numbers of ``id_bytes`` bytes; two are enough for vocabularies of up to 65,536
    tokens. Repeated rows give repeated pieces; a null doc_id stays null.
    ``ranks_file`` lists the byte-pair vocabulary, one base64 token and its id a line.
    The file of the same name that ends in ``.json`` describes the same tokenizer; it
    is used for texts that the faster one can't take, such as a million spaces in a row.
    """
    contents = [Path(ranks_file).read_bytes(), Path(ranks_file).with_suffix(".json").read_text()]
    ranks, described = map(docs.sparkSession.sparkContext.broadcast, contents)

    def encode(text: str) -> np.ndarray:
        try:
            return _encoding(ranks.value).encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(_tokenizer(described.value).encode(text, add_special_tokens=False).ids)

    def cut(batch: pa.RecordBatch) -> dict:
        rows: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.append(encode(text or ""), end_id).astype(f"<u{id_bytes}")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
            for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                for name, value in zip(rows, (doc_id, piece, start, end - start, ids[start:end].tobytes())):
                    rows[name].append(value)
        return rows

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return per_slice(docs.select("doc_id", "text"), "text", schema, cut)


def packing_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    Each run is (length, first piece, pieces, pieces per sequence, first
    sequence, offset). There are a few runs per length at most.
    """
    left = dict(counts)
    placed = dict.fromkeys(counts, 0)
    runs = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    opened = 0

    def place(length: int, pieces: int, each: int, sequence: int, gap: int) -> None:
        runs.append((length, placed[length], pieces, each, sequence, capacity - gap))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted(n for n in counts if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            fitting = large[: bisect_left(large, min(length, capacity - length) + 1)]
            partner = next((n for n in reversed(fitting) if left[n] > (n == length)), None)
            sequences, gap = left[length], capacity - length
            if partner:
                sequences = left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, sequences, 1, opened, capacity)
            if partner:
                place(partner, sequences, 1, opened, gap)
                gap -= partner
            gaps.setdefault(gap, []).append((opened, sequences))
            opened += sequences

    for length in sorted(counts.keys() - set(large), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=capacity)
            if gap not in gaps:
                sequences = -(-left[length] // (capacity // length))
                gaps[gap] = [(opened, sequences)]
                opened += sequences
            first, sequences = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // length, left[length])
            filled = min(sequences, left[length] // each)
            place(length, filled * each, each, first, gap)
            gaps.setdefault(gap - each * length, []).append((first, filled))
            if filled < sequences:
                gaps.setdefault(gap, []).append((first + filled, sequences - filled))
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to
    ``capacity``; other columns pass through. Offsets of a sequence start at 0
    and leave no gaps. It is read three times, so it should be a stored table.
    Pieces of one length are numbered in many groups, since a common length may
    hold a third of them. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    counts = {n: c for n, c in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        packing_runs(counts, capacity),
        "length long, _first long, _pieces long, _each long, _sequence long, _offset long",
    )
    groups = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("length", "_group")
        .count()
        .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (
        grouped.withColumn("_number", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("_number", F.col("_number") + F.col("_start"))
    )
    place = F.col("_number") - F.col("_first")
    return (
        numbered.join(F.broadcast(runs), "length")  # a few rows per length
        .where((place >= 0) & (place < F.col("_pieces")))
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
