"""How likely texts are under a bigram model of the corpus, by deleted interpolation.

A word's maximum-likelihood estimate after the word before it is mixed with its
smoothed share of all words. The weight depends on how often the word before
occurs: each bucket of context frequency has its own. Expectation-maximisation
finds the weights on counts of texts that were deleted from the estimates.

All words and word pairs are counted, however rare. Texts are taken in slices.
Each slice sends the keys of its distinct words and pairs, with their numbers
there, to the parts of the key range that they fall into. A part adds up what it
gets from all slices and sends every slice the totals of the keys it asked for.
So no task holds the whole model, and a frequent pair costs no more than one entry
for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import map_slices, per_slice, saved
from lendscope.llm.packed import dense, packed, read_dense, split_dense, unpacked
from lendscope.llm.words import hash_spans, mix, split_words

SMOOTHING = 0.1
TEXT_END = hash_spans(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))[0]
BUCKETS = 64
# What a text is used for: only scored, counted, or counted but deleted from the estimates that the weights are learned on.
UNSEEN, KEPT, DELETED = 0, 1, 2
# The last byte of hashes isn't used: it would make up a seventh of what is moved.
USED = ~np.uint64(0xFF)
WORD = np.uint64(0x100)  # set in the keys of words, not in those of pairs
# Text per slice. The larger it is, the fewer keys are sent more than once.
COUNTED_BYTES = 8 << 20
# Counts of tokens per slice when texts are scored, in two or three bytes each.
COUNT_BYTES = 1 << 20
# The key range has 2^10 parts, or more so that none gets the keys of much over 8 MB of text.
PART_BITS, PART_TEXT = 10, 8 << 20


def _narrow(values: np.ndarray) -> bytes:
    """Packed without the upper bytes that are zero in all values."""
    width = (int(values.max()).bit_length() + 7) // 8
    return packed(values)[: width * len(values)]


def text_slices(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, role) as one row for each slice of texts.

    ``tokens`` are places in ``words``, the slice's distinct hashes. An end follows
    each text's words, so the token before a text's first word is always an end.
    """

    def read(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        hashes, tokens = np.unique(np.insert(words.hash, words.first[1:], TEXT_END) & USED, return_inverse=True)
        return {
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["doc_id"]),
            "roles": [batch["role"].to_numpy().astype(np.uint8).tobytes()],
            "size": [len(tokens)],
            "lengths": [dense(words.counts() + 1)],
            "words": [dense(hashes)],
            "tokens": [dense(tokens.astype(np.uint32))],
        }

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, roles binary, size long, lengths binary, words binary, tokens binary"
    return per_slice(docs, "text", schema, read, COUNTED_BYTES).withColumn("slice", F.monotonically_increasing_id())


def _keys(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slice's distinct keys in order, and the places there of each token and of the pair that it ends."""
    pairs, pair = np.unique(np.roll(tokens, 1).astype(np.int64) * len(words) + tokens, return_inverse=True)
    first, second = np.divmod(pairs, len(words))
    keys = np.append(words | WORD, mix(mix(words[first], WORD), words[second]) & ~WORD) & USED
    order = np.argsort(keys, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return keys[order], place[tokens], place[len(words) + pair]


def count_in_slices(slices: DataFrame, bits: int) -> DataFrame:
    """``slice, part, keys, times, deleted``: each slice's keys in each part of the key range, and how often they occur there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, roles, lengths, words, tokens in zip(*batch.columns):
                keys, word, pair = _keys(read_dense(words.as_py(), np.uint64), read_dense(tokens.as_py(), np.uint32))
                role = np.repeat(np.frombuffer(roles.as_py(), np.uint8), read_dense(lengths.as_py(), np.int64))
                parts, at = np.unique((keys >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
                columns = [pa.array(np.full(len(parts), number.as_py())), pa.array(parts), split_dense(keys, at[1:])]
                for chosen in (role != UNSEEN, role == DELETED):
                    times = np.bincount(word[chosen], minlength=len(keys)) + np.bincount(pair[chosen], minlength=len(keys))
                    columns.append(split_dense(times, at[1:]))
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "part", "keys", "times", "deleted"])

    counted = slices.select("slice", "roles", "lengths", "words", "tokens")
    return counted.mapInArrow(count, "slice long, part long, keys binary, times binary, deleted binary")


def total_counts(counted: DataFrame) -> DataFrame:
    """``slice, part, times, deleted, types, kept_types``: the same keys' counts over all slices.

    ``types`` is the number of distinct words in the part, given once, and
    ``kept_types`` that of words in kept texts.
    """

    def add(part: pa.Table) -> pa.Table:
        read = lambda name, kind: [read_dense(data, kind) for data in part[name].to_pylist()]
        keys = read("keys", np.uint64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        times, deleted = (np.bincount(at, np.concatenate(read(c, np.int64)), len(distinct)).astype(np.int64) for c in ("times", "deleted"))
        once = lambda chosen: pa.array([int((chosen & (distinct & WORD > 0)).sum()), *[0] * (len(keys) - 1)], pa.int64())
        columns = [part["slice"], part["part"], split_dense(times[at], cuts, dense), split_dense(deleted[at], cuts, dense), once(times > 0), once(times > deleted)]
        return pa.table(columns, names=["slice", "part", "times", "deleted", "types", "kept_types"])

    return counted.groupBy("part").applyInArrow(add, "slice long, part long, times binary, deleted binary, types long, kept_types long")


def counts_by_text(slices: DataFrame, totals: DataFrame) -> DataFrame:
    """A row for each text: how often each of its tokens, and the pair that it ends, occurs in the corpus.

    Deleted texts also get these counts over kept texts, others zeros. ``types`` add up to those
    of the whole corpus.
    """

    def meet(texts: pa.Table, answers: pa.Table) -> pa.Table:
        roles, lengths, words, tokens = (texts[c][0].as_py() for c in ("roles", "lengths", "words", "tokens"))
        roles, lengths = np.frombuffer(roles, np.uint8), read_dense(lengths, np.int64)
        _, word, pair = _keys(read_dense(words, np.uint64), read_dense(tokens, np.uint32))
        cuts, answers = np.cumsum(lengths)[:-1], answers.sort_by("part")
        columns = {"doc_id": texts["doc_ids"].combine_chunks().flatten(), "role": pa.array(roles, pa.int32()), "n_tokens": lengths}
        times, deleted = (np.concatenate([read_dense(data, np.int64) for data in answers[c].to_pylist()]) for c in ("times", "deleted"))
        left_out = np.repeat(roles == DELETED, lengths)
        for column, places in (("times", word), ("times_pairs", pair)):
            columns[column] = split_dense(times[places], cuts, _narrow)
        times -= deleted
        for column, places in (("kept", word), ("kept_pairs", pair)):
            counts = np.where(left_out, times[places], 0)
            columns[column] = split_dense(counts, cuts, _narrow)
        for name in ("types", "kept_types"):
            columns[name] = pa.array([sum(answers[name].to_pylist()), *[0] * (len(roles) - 1)], pa.int64())
        return pa.table(columns)

    schema = f"doc_id {slices.schema['doc_ids'].dataType.elementType.simpleString()}, role int, n_tokens long, times binary, "
    schema += "times_pairs binary, kept binary, kept_pairs binary, types long, kept_types long"
    return slices.groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(meet, schema)


def estimates(times: np.ndarray, before: np.ndarray, pairs: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words' shares, how many times likelier the word before makes them, and that word's bucket.

    From the counts of the words, of those before them and of both together;
    ``norm`` is what smoothed counts add up to.
    """
    share = (times + SMOOTHING) / norm
    bucket = np.where(before > 0, 1 + np.log2(np.maximum(before, 1)).astype(np.int64), 0)
    return share, pairs / np.maximum(before, 1) / share, bucket


def _estimates(batch: pa.RecordBatch, name: str, norm: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = (8 * batch["n_tokens"].to_numpy()).tolist()
    read = lambda column: np.concatenate([unpacked(t.ljust(n, b"\0"), np.int64) for t, n in zip(batch[column].to_pylist(), sizes)])
    times, pairs = read(name), read(f"{name}_pairs")
    return estimates(times, np.roll(times, 1), pairs, norm)


def learn_weights(deleted: DataFrame, norm: float) -> np.ndarray:
    """The weight of the pair estimates for each bucket of context frequency.

    What matters of the deleted texts is how much likelier the pair estimate makes
    a word than its share does, which is summed up in steps of a tenth of a power
    of two.
    """

    def compare(batch: pa.RecordBatch) -> dict:
        _, ratio, bucket = _estimates(batch, "kept", norm)
        gain = np.rint(10 * np.log2(np.maximum(ratio, 2.0**-30))).astype(np.int64)
        found, times = np.unique(np.stack([bucket, gain]), axis=1, return_counts=True)
        return {"bucket": found[0], "gain": found[1], "times": times}

    compared = per_slice(deleted.select("n_tokens", "kept", "kept_pairs"), "kept", "bucket long, gain long, times long", compare, COUNT_BYTES)
    summed = compared.groupBy("bucket", "gain").agg(F.sum("times").alias("times")).toArrow()
    bucket, gain, times = (summed[c].to_numpy() for c in ("bucket", "gain", "times"))
    ratio, seen = 2.0 ** (gain / 10), np.bincount(bucket, times, BUCKETS)
    weights = np.where(seen > 0, 0.5, 0)
    for _ in range(50):
        share = weights[bucket] * ratio / (weights[bucket] * ratio + 1 - weights[bucket])
        weights = np.minimum(np.bincount(bucket, times * share, BUCKETS) / np.maximum(seen, 1), 0.999)
    weights[0] = 0  # contexts that the estimates don't know
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs`` (doc_id, text, learn).

    Tokens are a text's words and one end, with A-Z in lower case. The model
    learns from rows where ``learn`` is true. ``n_known`` tokens occur there, and
    ``train_tokens`` is the number of tokens there. ``base_score`` is the log10
    probability of the text by word counts with 0.1 added to each, all unknown
    words being one, and ``score`` that by the interpolated model. A null text has
    only an end. Repeated rows count as often as they occur. Other columns are
    ignored. ``docs`` is read twice and has to give the same rows in the same order
    each time, as stored files do.
    """
    left_out = F.pmod(F.xxhash64("text"), F.lit(10)) == 0  # copies go together
    role = F.when(F.col("learn"), F.when(left_out, DELETED).otherwise(KEPT)).otherwise(UNSEEN)
    slices = text_slices(docs.select("doc_id", "text", role.alias("role")))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(PART_BITS, (size // PART_TEXT).bit_length())
    texts = saved(counts_by_text(slices, total_counts(count_in_slices(slices, bits))), "text-counts", compression="zstd")

    counted, kept = (F.sum(F.when(chosen, F.col("n_tokens"))) for chosen in (F.col("role") != UNSEEN, F.col("role") == KEPT))
    tokens, types, kept_tokens, kept_types = (n or 0 for n in texts.agg(counted, F.sum("types"), kept, F.sum("kept_types")).first())
    norm = tokens + SMOOTHING * (types + 1)
    weights = learn_weights(texts.where(F.col("role") == DELETED), kept_tokens + SMOOTHING * (kept_types + 1))

    def score(batch: pa.RecordBatch) -> dict:
        share, ratio, bucket = _estimates(batch, "times", norm)
        row = np.repeat(np.arange(len(batch)), batch["n_tokens"].to_numpy())
        weight = weights[bucket]
        base = np.bincount(row, np.log10(share), len(batch))
        known = np.bincount(row, share * norm > 0.5, len(batch)).astype(np.int64)
        return {"n_known": known, "base_score": base, "score": base + np.bincount(row, np.log10(weight * ratio + 1 - weight), len(batch))}

    scored = map_slices(
        texts.select("doc_id", "n_tokens", "times", "times_pairs"), "times", "n_known long, base_score double, score double", score, ["doc_id", "n_tokens"], COUNT_BYTES
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
