"""Near-duplicate documents, by min-hashing with tensored banding.

A document is the set of its word shingles. Two collections of small hash blocks
are drawn from each set, and a table key combines one block of each collection:
16 blocks of three min-hashes make 64 keys of six, for a quarter of the hashing
that 64 separate keys would take. Documents that share a key are candidates, and
candidates are confirmed on their full sets.

Documents with equal sets are reduced to one before that, so a large group of
copies costs no more than its size. Where many differing documents share a key,
they are compared with the one that is most like the rest. Those unlike it can
only be similar to documents that differ from it in the same places, and are
looked up by these.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.batches import per_slice, saved
from lendscope.llm.components import components
from lendscope.llm.words import mix, split_words

COLLECTION = 8  # blocks in each of the two collections
BLOCK = 3  # min-hashes in a block
BLOCKS = 2 * COLLECTION
HASHES = BLOCKS * BLOCK
# Up to so many documents under one key are compared with each other directly.
COMPARED_DIRECTLY = 16
# Bits, 16 MB at most, that tell which texts a step may need before any text is moved.
NEEDED_BITS = 1 << 27

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words.

    A text of fewer words is one shingle; one without words has none.
    """
    words = split_words(texts)
    counts = words.counts()
    shingles = np.full(len(words.hash), size, np.uint64)
    for k in range(size):
        shingles = mix(shingles, np.roll(words.hash, -k))
    sets = []
    for first, count in zip(words.first.tolist(), counts.tolist()):
        if 0 < count < size:
            short = np.array([count], np.uint64)
            for k in range(count):
                short = mix(short, words.hash[first + k])
            sets.append(short)
        else:
            sets.append(np.unique(shingles[first : first + max(0, count - size + 1)]))
    return sets


def _min_hashes(shingles: np.ndarray) -> bytes:
    """The smallest value of each hash function over the set, four bytes each."""
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, ((shingles[at : at + 4096] * _FACTORS) >> np.uint64(32)).min(1))
    return lowest.astype("<u4").tobytes()


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, content, min_hashes``; ``content`` tells sets apart and is null for empty ones."""

    def sign(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "min_hashes": [_min_hashes(s) if len(s) else None for s in sets],
        }

    return per_slice(
        docs.select(F.col("doc_id").cast("long"), "text"),
        "text",
        "doc_id long, n_shingles long, content binary, min_hashes binary",
        sign,
    )


def _block(number: int) -> Column:
    return F.substring("min_hashes", 4 * BLOCK * number + 1, 4 * BLOCK)


def _agreement(left: str, right: str) -> Column:
    """How many min-hashes are equal."""
    equal = (F.substring(left, 4 * k + 1, 4) == F.substring(right, 4 * k + 1, 4) for k in range(HASHES))
    return reduce(Column.__add__, (e.cast("int") for e in equal))


def _ordered(pairs: DataFrame, left: str, right: str) -> DataFrame:
    return pairs.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))


def _pairs(keys: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of ids that share a key."""
    return keys.select("key", F.col("id").alias("a")).join(keys.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")


def _table_keys(texts: DataFrame) -> DataFrame:
    """``id, key`` for every combination of a block of each collection."""
    keys = [
        F.xxhash64(F.lit(i), F.lit(j), _block(i), _block(j)) for i in range(COLLECTION) for j in range(COLLECTION, BLOCKS)
    ]
    return texts.select("id", F.explode(F.array(*keys)).alias("key"))


def _maybe_named(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``, and few others unless ``ids`` fills most of the bits."""
    slot = F.pmod(F.xxhash64("id"), F.lit(NEEDED_BITS))
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumns({"_bucket": bucket, "_at": position}).join(F.broadcast(bits), "_bucket")
    return placed.where(F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1).select(rows.columns)


class Matching(NamedTuple):
    """Links between ``texts`` (id, n_shingles, min_hashes), confirmed on the texts of ``docs``."""

    docs: DataFrame
    texts: DataFrame
    words: int
    percent: int

    def sets(self, ids: DataFrame) -> DataFrame:
        """``id, shingles`` of the texts named in ``ids``."""
        words = self.words
        texts = self.docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        # A semi join would be made before the bits are read, and so move all texts.
        named = _maybe_named(texts, ids).join(ids.distinct(), "id")
        return per_slice(
            named,
            "text",
            "id long, shingles array<long>",
            lambda batch: {"id": batch["id"], "shingles": [s.view(np.int64) for s in shingle_sets(batch["text"], words)]},
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a, b`` with similar full shingle sets that it takes to connect all of them.

        Pairs whose sizes rule that out are left aside first, as are those whose
        min-hashes agree five standard deviations less often than they should.
        """
        share = self.percent / 100
        least = HASHES * share - 5 * (HASHES * share * (1 - share)) ** 0.5
        pairs = pairs.distinct()
        for end in "ab":
            renamed = {"id": end, "n_shingles": f"n_{end}", "min_hashes": f"h_{end}"}
            pairs = pairs.join(self.texts.withColumnsRenamed(renamed), end)
        sizes_fit = 100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b")
        pairs = saved(pairs.where(sizes_fit & (_agreement("h_a", "h_b") >= least)).select("a", "b"), "likely-pairs")
        if pairs.isEmpty():
            return pairs

        # Each text is compared with its first partner before all others, which mostly ties a group to one text.
        tried = pairs.groupBy("b").agg(F.min("a").alias("hub"))
        links = self.similar(tried.select(F.col("hub").alias("a"), "b"))
        linked = links.select(F.col("a").alias("hub"), "b", F.lit(True).alias("linked"))
        tried = saved(tried.join(linked, ["hub", "b"], "left"), "first-partners")
        group = lambda end: F.when(F.col(f"linked_{end}"), F.col(f"hub_{end}")).otherwise(F.col(end))
        for end in "ab":
            pairs = pairs.join(tried.toDF(f"hub_{end}", end, f"linked_{end}"), end, "left")
        rest = pairs.where((F.col("a") != F.col("hub_b")) & (group("a") != group("b"))).select("a", "b")
        return links.union(self.similar(rest))

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose full shingle sets are similar enough."""
        sets = saved(self.sets(pairs.select(F.explode(F.array("a", "b")).alias("id"))), "shingle-sets")
        for end in "ab":
            pairs = pairs.join(sets.withColumnsRenamed({"id": end, "shingles": f"s_{end}"}), end)
        both = F.size(F.array_intersect("s_a", "s_b"))
        similar = 100 * both >= self.percent * (F.size("s_a") + F.size("s_b") - both)
        return saved(pairs.where(similar).select("a", "b"), "links")

    def links(self) -> DataFrame:
        """Enough links to connect all similar texts that share a key.

        Under a key of few texts all are compared. Under a crowded one all are
        compared with a central text, and by what sets them apart from it unless
        that has put them in one group already.
        """
        keys = _table_keys(self.texts)
        crowds = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        shared = saved(keys.join(crowds, "key"), "shared-keys")
        few = shared.where(F.col("n") <= COMPARED_DIRECTLY)
        links = self.confirmed(_pairs(few))
        crowded = shared.where(F.col("n") > COMPARED_DIRECTLY).select("key", "id")
        if crowded.isEmpty():
            return links
        sets = saved(self.sets(crowded.select("id")), "crowded-sets")
        members = self.near_center(crowded, sets)
        groups = components(links.union(_ordered(members.where("near and id <> center"), "center", "id")))
        links = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))

        # Most texts unlike one center are like another one, which ties them to the same group.
        for end in ("center", "id"):
            members = members.join(groups.toDF(end, f"group_{end}"), end, "left")
        group, home = F.coalesce("group_id", "id").alias("group"), F.coalesce("group_center", "center").alias("home")
        grouped = members.select("center", "id", group, home)
        grouped = saved(grouped.join(grouped.where("group <> home").select("home").distinct(), "home", "left_semi"), "groups-by-center")
        if grouped.isEmpty():
            return links
        return links.union(self.confirmed(self.apart_alike(self.apart_from_center(grouped, sets))))

    def near_center(self, crowded: DataFrame, sets: DataFrame) -> DataFrame:
        """``center, id, near``: each text of a key in ``crowded`` (key, id), and whether it is similar to the key's center.

        The center is the text that has the least of its own. Texts with so many
        shingles of their own that they can't be similar to any are left out.
        """
        owners = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
        alone = owners.agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1").groupBy("id").count()
        own = F.coalesce("count", F.lit(0)) / F.size("shingles")
        shares = sets.join(alone, "id", "left").select("id", own.alias("own")).where(100 * (1 - F.col("own")) >= self.percent - 1e-6)
        crowded = saved(crowded.join(shares, "id"), "crowded-keys")
        centers = crowded.groupBy("key").agg(F.min(F.struct("own", "id")).alias("first")).select("key", F.col("first.id").alias("center"))
        members = crowded.join(centers, "key").select("center", "id").distinct()
        both = members.join(sets, "id").join(sets.toDF("center", "whole"), "center")
        common = F.size(F.array_intersect("whole", "shingles"))
        near = 100 * common >= self.percent * (F.size("whole") + F.size("shingles") - common)
        return saved(both.select("center", "id", near.alias("near")), "near-center")

    def apart_from_center(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """How the texts in ``members`` (center, id, group, home) differ from a center.

        ``center, id, group, tied, size, missing, extra, apart``: whether the text
        is in the center's group, the center's number of shingles, how many of them
        the text lacks, how many others it has, and all of both. Of the centers in
        one group, ``home``, the one with the most texts stands for all. So a text
        among many copies of one original is described once, not once for each key
        that they share.
        """
        most = members.groupBy("home", "center").count().groupBy("home").agg(F.max(F.struct("count", "center")).alias("most"))
        members = members.select("home", "id", "group").distinct().join(most.select("home", F.col("most.center").alias("center")), "home")
        both = members.join(sets, "id").join(sets.toDF("center", "whole"), "center")
        missing, extra = F.array_except("whole", "shingles"), F.array_except("shingles", "whole")
        tied = (F.col("group") == F.col("home")).alias("tied")
        differing = both.select("center", "id", "group", tied, F.size("whole").alias("size"), missing.alias("lacks"), extra.alias("adds"))
        counts = F.size("lacks").alias("missing"), F.size("adds").alias("extra")
        return saved(
            differing.select("center", "id", "group", "tied", "size", *counts, F.concat("lacks", "adds").alias("apart")), "apart-from-center"
        )

    def apart_alike(self, apart: DataFrame) -> DataFrame:
        """Pairs ``a, b`` of different groups that may be similar though one of them isn't ``tied`` to the center's.

        Two such texts must differ from the center in the same way. With s shingles
        in the center, m missing from the two texts and e extra, they are similar if
        (100 + percent) * common >= 100 * m + percent * e - (100 - percent) * s,
        where ``common`` counts the differences that they share. Each text's
        differences are put in order, rarest first. At the first one shared, enough
        must be left in both texts, so frequent ones are hardly ever looked up.
        Differences found in one group only aren't looked up either.
        """
        each = 100 + self.percent
        cost = (100 * F.col("missing") + self.percent * F.col("extra")).alias("cost")
        slack = ((100 - self.percent) * F.col("size")).alias("slack")
        single = apart.select("center", "id", "group", "tied", cost, slack, F.size("apart").alias("all"), F.explode("apart").alias("shingle"))
        mixed = F.min("group") < F.max("group")
        times = single.groupBy("center", "shingle").agg(F.count("*").alias("times"), mixed.alias("mixed"))
        # By rank, since a repeated row has each difference twice.
        rarest_first = Window.partitionBy("center", "id").orderBy("times", "shingle")
        placed = (
            single.join(times, ["center", "shingle"])
            .withColumn("left", each * (F.col("all") + 1 - F.dense_rank().over(rarest_first)))
            .where("mixed")
            .drop("all", "times", "mixed")
        )
        placed = saved(placed.where(F.col("left") >= F.col("cost") - F.col("slack")), "differences")
        x, y = placed.where("not tied").alias("x"), placed.where("left >= cost").alias("y")
        alike = (
            (F.col("x.center") == F.col("y.center"))
            & (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.group") != F.col("y.group"))
            & ((F.col("x.id") < F.col("y.id")) | F.col("y.tied"))
            & (F.least("x.left", "y.left") >= F.col("x.cost") + F.col("y.cost") - F.col("x.slack"))
        )
        return _ordered(x.join(y, alike), "x.id", "y.id")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks
    the document that has it. A document without words is linked with nothing.
    Repeated rows are kept or dropped together. Rows without a doc_id are kept;
    they get the group of an equal text, if any. Other columns are ignored.
    """
    signed = saved(signatures(docs, words), "signatures")
    texts = (
        signed.where("content is not null and doc_id is not null")
        .groupBy("content", "n_shingles", "min_hashes")
        .agg(F.min("doc_id").alias("id"))
    )
    texts = saved(texts, "distinct-texts")
    compared = texts.select("id", "n_shingles", "min_hashes")
    groups = components(Matching(docs, compared, words, percent).links())
    group_of = texts.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(group_of, "content", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
