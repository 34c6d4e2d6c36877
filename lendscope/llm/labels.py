"""Labelled samples for training document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a classifier learns from at most: more hardly change it.
TRAINING_ROWS = 20_000


def held_out(folds: int) -> Column:
    """True for the documents of one fold, which no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside the held-out fold, chosen by hash.

    Rows without a label or doc_id are left out.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(folds)).select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
