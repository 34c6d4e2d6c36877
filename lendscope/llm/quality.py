"""Text quality from document statistics, by kernel ridge regression on random Fourier features.

Cosines of random projections stand in for a Gaussian kernel, so the fit is a
linear one: each partition sums its part of the normal equations and the driver
solves them. Isotonic regression on other rows turns the result into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import map_slices, saved
from lendscope.llm.words import BYTES, mix, row_sums, split_words

COSINES = 256
RIDGE = 1.0
UPPER, DIGIT = np.isin(BYTES, range(0x41, 0x5B)), np.isin(BYTES, range(0x30, 0x3A))
SENTENCE_MARK, SYMBOL = np.isin(BYTES, list(b".,;:'-")), np.isin(BYTES, list(b'!?"#$%&()*+/<=>@[\\]^_`{|}~'))


class QualityModel(NamedTuple):
    """Scaling of the statistics, ridge weights, and the steps of the calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text, none of which grows with its length but the first."""
    words = split_words(texts, lower=False)
    data, first = words.data, words.first
    n = np.maximum(words.counts(), 1)
    size = np.maximum(np.diff(words.bounds), 1)
    length = words.end - words.start
    row = words.row()
    _, seen = np.unique(mix(words.hash, row.astype(np.uint64)), return_index=True)
    same_as_last = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])])[: len(row)]
    per_byte = [UPPER[data], DIGIT[data], SENTENCE_MARK[data], SYMBOL[data], data == ord("|"), data == ord("\n"), data >= 0x80]
    per_word = [length, length.astype(float) ** 2, same_as_last, SYMBOL[data[words.end - 1]], length == 1]
    columns = [
        np.log1p(words.counts()),
        np.bincount(row[seen], minlength=len(n)) / n**0.8,
        *(np.sqrt(row_sums(x, words.bounds) / size) for x in per_byte),
        *(np.sqrt(row_sums(x, first) / n) for x in per_word),
    ]
    return np.stack(columns, 1)


def _features(statistics: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    random = np.random.default_rng(11)
    width = statistics.shape[1]
    turns = random.normal(0, 1 / np.sqrt(width), (width, COSINES))
    scaled = np.clip((statistics - mean) / spread, -8, 8)
    return np.hstack([np.cos(scaled @ turns + random.uniform(0, 2 * np.pi, COSINES)), np.ones((len(scaled), 1))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps closest to y: each block's mean x, and its mean y."""
    blocks: list[list[float]] = []
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        blocks.append([a, b, 1])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    return np.array([a / n for a, _, n in blocks]), np.array([(b + 0.5) / (n + 1) for _, b, n in blocks])


def train(labelled: DataFrame) -> QualityModel:
    """Learn from ``labelled`` (text, label 0 or 1). Without rows every score is 0.5.

    Three quarters of the rows, chosen by their text's hash, give the weights, and
    the others the calibration.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    sample = map_slices(
        labelled.select("text", F.col("label").cast("double").alias("label"), part.alias("part")),
        "text",
        "statistics array<double>",
        lambda batch: {"statistics": document_statistics(batch["text"]).tolist()},
        keep=["label", "part"],
    )
    sample = saved(sample, "labelled-statistics")
    width = document_statistics(pa.array([""])).shape[1]
    if sample.isEmpty():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(COSINES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    at = [F.col("statistics")[i] for i in range(width)]
    moments = np.array(sample.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first(), float)
    mean, spread = moments[:width], np.maximum(moments[width:], 1e-6)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            x = _features(np.array(batch["statistics"].to_pylist()), mean, spread)
            total += x.T @ np.hstack([x, batch["label"].to_numpy()[:, None]])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = sample.where("part > 0").select("statistics", "label").coalesce(16).mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(p["sums"]).reshape(COSINES + 1, COSINES + 2) for p in parts)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(COSINES + 1), total[:, -1])
    rest = sample.where("part = 0").toPandas()
    if not len(rest):
        return QualityModel(mean, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    raw = _features(np.array(rest["statistics"].tolist()), mean, spread) @ weights
    return QualityModel(mean, spread, weights, *isotonic(raw, rest["label"].to_numpy()))


def score_rows(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) of each whole text; null is scored as an empty text.

    A column ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        model = shared.value
        raw = _features(document_statistics(batch["text"]), model.mean, model.spread) @ model.weights
        return {"quality": np.interp(raw, model.raw, model.calibrated)}

    return map_slices(docs, "text", "quality double", score)
