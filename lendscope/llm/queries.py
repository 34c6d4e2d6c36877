"""The corpus operators applied to whole tables of a data folder, with the columns that reports use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    decontamination,
    filter_audit,
    language_model,
    main_text,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    repetition,
    secret_scan,
    toxicity,
    url_filter,
    vector_codes,
)
from lendscope.llm.batches import saved
from lendscope.llm.labels import held_out, training_sample

# Every fifth document by hash is for measuring classifiers, every tenth for language models.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def vocabulary_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens, with a checksum of its tokens."""
    pieces = packing.token_pieces(_texts(spark, folder), vocabulary_file())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(saved(checked, "token-pieces"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document, linking those that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_texts(spark, folder), words=3, percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.benchmark_overlap(_texts(spark, folder), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside the held-out fold."""
    texts = _texts(spark, folder)
    model = toxicity.train(training_sample(texts, _table(spark, folder, "labels"), "toxic", CLASSIFIER_FOLDS))
    scored = toxicity.score_rows(texts, model)
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), F.col("toxicity").alias("score"), predicted)


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's repetition statistics, and whether it passes the rules on them."""
    failed = repetition.too_short_or_repetitive()
    return repetition.repetition_statistics(_texts(spark, folder)).select(
        "doc_id",
        *repetition.STATISTICS,
        failed.alias("base_failed"),
        (~failed & ~repetition.repeats_at_length()).alias("kept"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones outside the held-out fold."""
    texts = _texts(spark, folder)
    model = quality.train(training_sample(texts, _table(spark, folder, "labels"), "quality", CLASSIFIER_FOLDS))
    scored = quality.score_rows(texts, model)
    predicted = (F.col("quality") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), F.col("quality").alias("score"), predicted)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the three common kinds, and all spans."""
    common = ["assign", "access", "hex"]
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in common]
    base = F.filter("secrets", lambda s: s["kind"].isin(common))
    return secret_scan.secret_spans(_texts(spark, folder)).select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under word counts and under the interpolated model."""
    out = held_out(LANGUAGE_MODEL_FOLDS)
    scored = language_model.score_texts(_texts(spark, folder).withColumn("learn", ~out))
    return scored.withColumn("held_out", out)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language in every order that they could run in."""
    docs = _table(spark, folder, "documents").select("doc_id", F.col("lang").alias("part"), "text")
    return filter_audit.audit_orders(docs, _table(spark, folder, "labels"))


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 20 words that occurred earlier, and a digest of the others."""
    kept = repeated_passages.remove_repeated_passages(_texts(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """An 8-byte code for each embedding, with what it gets wrong for the vector and for all of the same label."""
    made = vector_codes.compress(_table(spark, folder, "embeddings"))
    by_label = made.codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return made.codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(made.digest()).alias("codebooks_sha256")
    )
