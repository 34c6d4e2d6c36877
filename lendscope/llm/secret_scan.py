"""Finding credentials in documents, with a trigram index in front of the regular expressions.

From each rule's expression follows which three-character strings any match must
contain. The index lists the documents of each such trigram. Only documents whose
postings satisfy a rule's query are searched with its expression. A rule without
mandatory trigrams, such as a run of hex digits, is tried on every document.
"""

from __future__ import annotations

import string
from functools import reduce
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Query = list[frozenset[str]]  # any of these sets of trigrams, whole
ANYTHING: Query = [frozenset()]
MOST_ALTERNATIVES = 64


class Rule(NamedTuple):
    """Group ``measured`` of a match needs ``least`` characters."""

    kind: str
    pattern: str
    measured: int = 0
    least: int = 1


RULES = [
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        measured=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
]


def _trigrams(texts: set[str]) -> Query:
    return [frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in sorted(texts)]


def _both(left: Query, right: Query) -> Query:
    joined = list(dict.fromkeys(a | b for a in left for b in right))
    return joined if len(joined) <= MOST_ALTERNATIVES else left


def _sequence(items: list) -> tuple[set[str] | None, Query]:
    """All lower-cased strings that the expression matches, if they are few, and what a match must contain."""
    texts, query, whole = {""}, ANYTHING, True
    for item in items:
        more, needs = _item(*item)
        if more is not None and len(texts) * len(more) <= MOST_ALTERNATIVES:
            texts = {a + b for a in texts for b in more}
        else:
            query, texts, whole = _both(_both(query, _trigrams(texts)), needs), {""}, False
    return texts if whole else None, _both(query, _trigrams(texts))


def _item(kind: object, value: object) -> tuple[set[str] | None, Query]:
    if kind is ops.LITERAL:
        return {chr(value).lower()}, ANYTHING
    if kind is ops.IN and len(value) <= 8 and all(k is ops.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, ANYTHING
    if kind is ops.SUBPATTERN:
        return _sequence(value[-1])
    if kind is ops.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        texts = None if any(t is None for t, _ in parts) else set().union(*(t for t, _ in parts))
        return texts, [q for _, query in parts for q in query]
    if kind is ops.MAX_REPEAT:
        least, most, inner = value
        texts, query = _sequence(inner)
        if (least, most) == (0, 1) and texts is not None:
            return texts | {""}, ANYTHING
        return None, query if least else ANYTHING
    return None, ANYTHING


def trigram_query(pattern: str) -> Query:
    """Trigrams in lower case that every match of ``pattern`` has: one of the sets, whole.

    A set without members means that any text may match.
    """
    query = _sequence(parser.parse(pattern))[1]
    return ANYTHING if frozenset() in query else query


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rules whose trigrams it has, for documents that have any."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = sorted({t for query in queries.values() for needed in query for t in needed})
    present = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in indexed]
    postings = docs.select("doc_id", _lower(F.col("text")).alias("lowered")).select(
        F.explode(F.array_compact(F.array(*present))).alias("trigram"), "doc_id"
    )
    has = {t: F.bool_or(F.col("trigram") == t).alias(t) for t in indexed}
    met = postings.groupBy("doc_id").agg(*has.values())
    kinds = [
        F.when(reduce(Column.__or__, (reduce(Column.__and__, (F.col(f"`{t}`") for t in sorted(q))) for q in query)), kind)
        for kind, query in queries.items()
        if query != ANYTHING
    ]
    found = met.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds"))
    return found.where(F.size("kinds") > 0)


def _found(rule: Rule, order: int) -> Column:
    """Spans of a rule's matches, from the lengths of the text between them."""
    pattern = F.lit(rule.pattern)
    between = F.split("text", rule.pattern, -1)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    measured = F.regexp_extract_all("text", pattern, F.lit(rule.measured))
    steps = F.arrays_zip(
        F.transform(between, F.length).alias("skip"),
        F.transform(matches, F.length).alias("size"),
        F.transform(measured, F.length).alias("measured"),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int>>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["skip"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(match["measured"] >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(steps, nothing, step, lambda state: state["spans"])


def secret_spans(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: the spans of each rule's matches in the whole text.

    A span has ``start`` and ``end`` in code points (end exclusive) and its
    ``kind``. They are ordered by start, then as the rules are listed. Null and
    empty texts have none. Rows with the same doc_id, or none, share their index
    entries, which costs time but changes nothing. A column ``secrets`` is replaced.
    """
    index = candidates(docs, rules).withColumnsRenamed({"doc_id": "_indexed_id", "kinds": "_kinds"})
    none = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        scanned = trigram_query(rule.pattern) == ANYTHING
        tried = F.col("text").rlike(rule.pattern) if scanned else F.array_contains("_kinds", rule.kind)
        found.append(F.when(tried, _found(rule, order)).otherwise(none))
    return (
        docs.join(index, docs["doc_id"].eqNullSafe(index["_indexed_id"]), "left")
        .withColumn("secrets", F.array_sort(F.flatten(F.array(*found))))
        .drop("_indexed_id", "_kinds")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def masked(mask: str = "[secret]") -> Column:
    """``text`` with ``mask`` in place of each of ``secrets``, or of those that overlap."""
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("text"))

    rest = F.aggregate("secrets", nothing, step, lambda state: F.concat(state["text"], F.substr("text", state["at"] + 1)))
    return F.when(F.size("secrets") > 0, rest).otherwise(F.col("text"))
