"""From raw documents to packed training sequences.

Each stage works on all that the one before kept. Stages take (spark, docs,
folder) and return a table; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from lendscope.llm.batches import LARGE_ROWS, saved
from lendscope.llm.labels import held_out, training_sample
from lendscope.llm.queries import CLASSIFIER_FOLDS, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic.

    Unless ``labels`` has both harmless and toxic documents to learn from, nothing is
    known of any document and all are kept.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    if labels.where(~held_out(CLASSIFIER_FOLDS)).where("toxic is not null").select("toxic").distinct().count() < 2:
        return docs
    model = toxicity.train(training_sample(docs, labels, "toxic", CLASSIFIER_FOLDS))
    return toxicity.score_rows(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages, or with short ones only."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.benchmark_overlap(docs, benchmark)
    return found.where(~decontamination.contaminated()).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    text = secret_scan.secret_spans(docs).withColumn("text", secret_scan.masked())
    return text.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document's pieces, two bytes each, and their place in sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, vocabulary_file(), id_bytes=2)
    return packing.pack(saved(pieces, "token-pieces", **LARGE_ROWS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's ``documents`` through all stages, storing the result of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
