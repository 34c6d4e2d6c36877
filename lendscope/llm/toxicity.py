"""Toxic passages by maximum-scoring segments of word log-odds.

A word's score is the log of how much more often toxic documents use it, with a
Dirichlet prior that holds rare words near zero, less a constant that makes an
ordinary text sum up negative. One pass over a text then finds every segment
whose total can't be raised by moving its ends. How high segments of a harmless
text of the same length reach follows an extreme-value distribution, and a
document's score adds up what its segments have beyond that.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import map_slices, per_slice, saved
from lendscope.llm.words import LETTER_OR_DIGIT, Words, split_words

# Words are counted by hash, so the table's size doesn't depend on the vocabulary.
SLOT_BITS = 18
PRIOR_WORDS = 5000.0
DRIFT = 0.7
EULER = 0.5772


class ToxicityModel(NamedTuple):
    """``scores`` by word slot; ``rate`` and ``offset`` of the extreme-value law; logistic ``slope`` and ``intercept``."""

    scores: np.ndarray
    rate: float
    offset: float
    slope: float = 1.0
    intercept: float = 0.0


def _slots(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int]]:
    """All maximal-scoring segments, as first and last of the positive items.

    ``before`` and ``after`` are the running totals on either side of each
    positive item. Each segment is merged into an earlier one that starts lower,
    as long as that raises the total.
    """
    segments: list[tuple[int, int]] = []
    for item in range(len(before)):
        first = last = item
        while True:
            at = len(segments) - 1
            while at >= 0 and before[segments[at][0]] >= before[first]:
                at -= 1
            if at < 0 or after[segments[at][1]] >= after[last]:
                segments.append((first, last))
                break
            first = segments[at][0]
            del segments[at:]
    return segments


def _evidence(words: Words, model: ToxicityModel) -> tuple[np.ndarray, list[list[int]]]:
    """For each text, its segments' total beyond what chance gives, and the word spans of those beyond it."""
    scores = model.scores[_slots(words)]
    total = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    cuts = np.searchsorted(positive, words.first)
    evidence, found = np.zeros(len(cuts) - 1), []
    for row, (low, high) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
        at, spans = positive[low:high], []
        if high > low:
            before, after = total[at].tolist(), total[at + 1].tolist()
            expected = model.offset + np.log(words.first[row + 1] - words.first[row])
            segments = maximal_segments(before, after)
            beyond = [model.rate * (after[b] - before[a]) - expected for a, b in segments]
            evidence[row] = sum(x for x in beyond if x > 0) or max(beyond)
            begin = int(words.first[row])
            spans = [int(at[k]) + d - begin for (a, b), x in zip(segments, beyond) if x > 0 for k, d in ((a, 0), (b, 1))]
        else:
            evidence[row] = -model.offset - np.log(max(1, words.first[row + 1] - words.first[row]))
        found.append(spans)
    return np.arcsinh(evidence), found


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, by Newton's method with a slight ridge."""
    design, weight = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weight))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        weight = weight + np.linalg.solve(curve, design.T @ (y - p) - 0.01 * weight)
    return float(weight[0]), float(weight[1])


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled`` (text, label 0 or 1), a sample small enough to score its rows on the driver.

    Half of the rows, chosen by their text's hash, give the word scores, and the
    other half the calibration. Without rows of both labels every score is 0.5 or
    near the share of label 1.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    sample = saved(labelled.select("text", F.col("label").cast("int").alias("label"), half.alias("half")), "labelled-texts")

    def count(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], LETTER_OR_DIGIT)
        slots = _slots(words) * 2 + np.repeat(batch["label"].to_numpy(), words.counts())
        used, n = np.unique(slots, return_counts=True)
        return {"slot": used, "n": n}

    counted = per_slice(sample.where("half = 0"), "text", "slot long, n long", count).groupBy("slot").agg(F.sum("n"))
    table = np.zeros((1 << SLOT_BITS) * 2)
    for slot, n in counted.collect():  # at most the table's size
        table[slot] = n
    clean, toxic = table.reshape(-1, 2).T
    prior = (clean + toxic + 0.01) / (clean + toxic + 0.01).sum() * PRIOR_WORDS
    odds = [np.log((n + prior) / (n.sum() + PRIOR_WORDS - n - prior)) for n in (clean, toxic)]
    spread = np.sqrt(1 / (clean + prior) + 1 / (toxic + prior))
    difference = odds[1] - odds[0]
    scores = np.where(np.abs(difference) > 3 * spread, difference, 0) - DRIFT

    share = (clean + 1e-9) / (clean + 1e-9).sum()
    low, high = 1e-3, 50.0
    for _ in range(60):  # the positive root of sum(share * exp(rate * score)) = 1
        rate = (low + high) / 2
        low, high = (rate, high) if share @ np.exp(np.minimum(rate * scores, 500)) < 1 else (low, rate)
    model = ToxicityModel(scores, rate, 0.0)

    rest = score_rows(sample.where("half = 1"), model).select("label", "evidence", "n_words").toPandas()
    harmless = rest[(rest.label == 0) & (rest.n_words > 0)]
    offset = float(np.mean(np.sinh(harmless.evidence))) - EULER if len(harmless) else 0.0
    model = model._replace(offset=max(offset, -5.0))
    rest = score_rows(sample.where("half = 1"), model).select("label", "evidence").toPandas()
    slope, intercept = _logistic(rest.evidence.to_numpy(float), rest.label.to_numpy(float))
    return model._replace(slope=slope, intercept=intercept)


def score_rows(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the toxicity of each whole text.

    Adds ``toxicity`` (0 to 1), ``toxic_spans`` (first word and end of each
    significant passage, one after the other), ``evidence`` and ``n_words``. Null
    and empty texts get the score of a text without any toxic word. Columns with
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        model = shared.value
        words = split_words(batch["text"], LETTER_OR_DIGIT)
        evidence, spans = _evidence(words, model)
        toxicity = 1 / (1 + np.exp(-(model.slope * evidence + model.intercept)))
        return {"toxicity": toxicity, "toxic_spans": spans, "evidence": evidence, "n_words": words.counts()}

    return map_slices(docs, "text", "toxicity double, toxic_spans array<long>, evidence double, n_words long", score)
