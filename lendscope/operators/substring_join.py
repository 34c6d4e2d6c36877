"""Exact "text contains pattern" matching as an equi-join.

A substring predicate cannot be hashed, so the obvious plan is a nested
loop over every (text, pattern) pair, which needs one side small enough to
broadcast. Instead, each distinct text is expanded into its substrings of
every length up to the longest pattern; a text contains a pattern exactly
when one of those substrings equals it. The match then becomes an ordinary
equi-join that Spark can shuffle or broadcast as sizes dictate, and its
cost depends on the distinct texts, not on how many rows carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contains_pairs(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Distinct (text, pattern) pairs where text contains pattern literally.

    Matching is case-sensitive and literal: ``_`` and ``%`` are ordinary
    characters, and the empty pattern is contained in every text.
    """
    distinct_texts = texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    distinct_patterns = (
        patterns.select(F.col(pattern_col).alias("_pattern")).where(F.col("_pattern").isNotNull()).distinct()
    )
    # The longest pattern bounds the substring lengths worth generating.
    # It is a one-row aggregate, so attaching it by broadcast is size-safe.
    longest = distinct_patterns.agg(F.max(F.length("_pattern")).alias("_maxlen"))
    grams = distinct_texts.join(F.broadcast(longest), how="inner").select(
        "_text",
        F.explode(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(0), F.least(F.length("_text"), F.col("_maxlen"))),
                        lambda m: F.transform(
                            F.sequence(F.lit(1), F.greatest(F.length("_text") - m + 1, F.lit(1))),
                            lambda p: F.substring(F.col("_text"), p, m),
                        ),
                    )
                )
            )
        ).alias("_pattern"),
    )
    pairs = grams.join(distinct_patterns, on="_pattern", how="inner")
    return pairs.select(F.col("_text").alias(text_col), F.col("_pattern").alias(pattern_col))
