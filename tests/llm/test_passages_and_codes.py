"""Repeated passages, filter orders and vector codes against plain versions. All rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from lendscope.llm.filter_audit import audit_orders
from lendscope.llm.queries import compressed_vectors, filter_orders, texts_without_repeated_passages
from lendscope.llm.repeated_passages import remove_repeated_passages
from lendscope.llm.vector_codes import compress, cover_tree, nearest

WORD = r"[^\x20\x09-\x0D]+"


def plain_removal(rows, size):
    words = {doc: re.findall(WORD, text or "") for doc, text in rows}
    windows = lambda doc: [tuple(words[doc][i : i + size]) for i in range(len(words[doc]) - size + 1)]
    first = {}
    for doc in sorted(words):
        for start, window in enumerate(windows(doc)):
            first.setdefault(window, (doc, start))
    result = {}
    for doc, its in words.items():
        gone = {k for start, window in enumerate(windows(doc)) if first[window] != (doc, start) for k in range(start, start + size)}
        result[doc] = (len(its), len(gone), " ".join(w for k, w in enumerate(its) if k not in gone))
    return result


@pytest.mark.parametrize("size", [4, 7])
def test_repeated_passages_equal_a_search_of_all_windows(spark, size):
    draw = random.Random(size)
    text = lambda: "".join(draw.choice("abé") + draw.choice([" ", "\n", " \t"]) for _ in range(draw.randrange(60)))
    rows = [(doc, draw.choice([None, "", " a", text()]) if doc % 9 == 0 else text()) for doc in range(300)]
    rows += [(1000 + doc, rows[1][1]) for doc in range(50)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, size).collect()}
    assert found == plain_removal(rows, size)


def test_repeated_passages_of_odd_rows(spark, odd_texts):
    rows = remove_repeated_passages(odd_texts).collect()
    assert len(rows) == odd_texts.count()
    long_texts = sorted((r.doc_id, r.n_words, r.n_removed) for r in rows if r.n_words > 1000)
    assert [removed for _, _, removed in long_texts] == [0, long_texts[1][1]]
    assert all(r.kept_text == "" for r in rows if not (r.text or "").strip())
    twice = remove_repeated_passages(odd_texts.where("doc_id = 6").union(odd_texts.where("doc_id = 6"))).collect()
    assert [r.n_removed for r in twice] == [0, 0]
    assert remove_repeated_passages(odd_texts.limit(0)).count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(2, f"x {passage}  y"), (1, passage), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in texts_without_repeated_passages(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (0, digest(passage)), 2: (25, digest("x y")), 3: (0, digest(""))}


def plain_orders(docs, labels):
    first, want, by_filter = {}, defaultdict(lambda: [0] * 7), Counter()
    for doc, _, text in sorted(docs):
        first.setdefault(text or "", doc)
    for doc, part, text in docs:
        text, part = text or "", part or ""
        words, capitals = re.findall(WORD, text), len(re.findall("[A-Z]", text))
        checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), first[text] < doc]
        fails = {name for name, failed in zip("ABCDE", checks) if failed}
        good, toxic = labels.get(doc, (None, None))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                row = want[part, order, step]
                if name in fails:
                    row[2] += gone
                    row[3] += fails == {name}
                    if not gone:
                        row[1] += 1
                        row[4] += good == 1
                        row[5] += toxic == 1
                        by_filter[part, name] += 1
                    gone = True
                row[0] += not gone
    for (part, order, step), row in want.items():
        row[6] = by_filter[part, order[step - 1]]
    return want


def test_filter_orders_equal_filtering_in_every_order(spark, tmp_path):
    draw = random.Random(5)
    texts = [None, "", "É école", "SHOUTING " * 120, " ".join(f"w{i}" for i in range(120)), "a|b"]
    texts += [" ".join(draw.choice([f"w{i}", "the", "A#", "Ünit", "UP"]) for i in range(draw.randrange(80, 160))) for _ in range(40)]
    docs = [(doc, draw.choice(["en", "de", None, ""]), draw.choice(texts)) for doc in range(150)]
    labels = {doc: (draw.choice([0, 1, None]), draw.choice([0, 1])) for doc in range(0, 150, 2)}
    spark.createDataFrame(docs, "doc_id long, lang string, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, *l) for d, l in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in filter_orders(spark, str(tmp_path)).collect()}
    assert found == plain_orders(docs, labels)


def test_filter_orders_of_odd_rows(spark, odd_texts):
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = audit_orders(odd_texts.withColumnRenamed("source", "part"), labels).where("filter_order = 'ABCDE'").collect()
    assert sum(r.kept + r.removed for r in rows if r.step == 1) == odd_texts.count()
    assert sum(r.good_lost for r in rows) == 2  # both rows of document 3
    assert audit_orders(odd_texts.withColumnRenamed("source", "part").limit(0), labels).count() == 0


def test_a_cover_tree_finds_the_nearest_entries():
    draw = np.random.default_rng(3)
    for count, width, spread in ((1, 3, 9), (40, 1, 3), (700, 3, 5), (2000, 12, 400)):
        points = draw.integers(-spread, spread, (count, width))
        entries = points[draw.integers(0, count, 16)]  # some twice
        tree = cover_tree(points)
        first, last, entry = nearest(points, tree, entries)
        found = np.full(count, -1)
        for low, high, chosen in zip(first, last, entry):
            found[tree.order[low:high]] = chosen
        assert (found == ((points[:, None] - entries) ** 2).sum(-1).argmin(1)).all()


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    rows = sorted((i, v) for i, v, _ in vectors if v and all(x is not None and np.isfinite(x) for x in v))
    steps = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 4096).astype(np.int64)
    cut = np.split(steps, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    assign = lambda: [((part[:, None] - book) ** 2).sum(-1).argmin(1) for part, book in zip(cut, books)]
    for _ in range(rounds):
        for part, book, chosen in zip(cut, books, assign()):
            for k in set(chosen):
                book[k] = part[chosen == k].sum(0) // (chosen == k).sum()
    chosen = assign()
    error = sum(((part - book[k]) ** 2).sum(1) for part, book, k in zip(cut, books, chosen))
    codes = ["".join(f"{k[row]:02x}" for k in chosen) for row in range(len(rows))]
    return {i: (code, int(e)) for (i, _), code, e in zip(rows, codes, error)}, ",".join(str(x) for book in books for x in book.ravel())


def test_vector_codes_equal_comparing_all(spark, tmp_path):
    draw = np.random.default_rng(4)
    vectors = [(i, (draw.normal(size=16) + i % 3).round(2).tolist(), [None, 1, 2][i % 3]) for i in range(400)]
    vectors += [(500, None, 1), (501, [None] * 16, 1), (502, [float("nan")] * 16, 2), (503, [float("inf")] + [0.0] * 15, 2)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = compressed_vectors(spark, str(tmp_path)).collect()
    codes, books = plain_codes(vectors)
    assert {r.vec_id: (r.code, r.error) for r in rows} == codes
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(books.encode()).hexdigest()}
    label, by_label = {i: l for i, _, l in vectors}, Counter()
    for i, (_, error) in codes.items():
        by_label[label[i]] += error
    assert all(r.label_error == by_label[label[r.vec_id]] for r in rows)


def test_vector_codes_of_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, label string, code string"
    few = [(2, [1.0, 2.0], "a", "x"), (2, [1.0, 2.0], "a", "x"), (None, [1.0, 2.0], "b", "x"), (3, [1.0], "b", None), (4, [], None, None)]
    rows = compress(spark.createDataFrame(few, schema), parts=2).codes.collect()
    assert [(r.vec_id, r.error) for r in rows] == [(2, 0), (2, 0)]
    assert compress(spark.createDataFrame([], schema)).codes.count() == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame(few, schema), parts=3)
