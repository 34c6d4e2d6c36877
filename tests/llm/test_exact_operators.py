"""Operators with one right answer, compared with plain versions of themselves."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm.decontamination import benchmark_overlap
from lendscope.llm.language_model import score_texts
from lendscope.llm.near_duplicates import Matching, _maybe_named, near_duplicates
from lendscope.llm.packing import pack, packing_runs, token_pieces
from lendscope.llm.repetition import repetition_statistics
from lendscope.llm.secret_scan import listed, masked, secret_spans, trigram_query


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("capacity", [1, 7, 64, 1024])
def test_runs_place_every_piece_once_without_gaps(capacity):
    random.seed(capacity)
    counts = Counter(random.randint(1, capacity) for _ in range(3000))
    sequences, placed = defaultdict(list), Counter()
    for length, first, pieces, each, sequence, offset in packing_runs(counts, capacity):
        assert placed[length] == first
        placed[length] += pieces
        for i in range(pieces):
            sequences[sequence + i // each].append((offset + i % each * length, length))
    assert placed == counts
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(n * c for n, c in counts.items())
    assert len(sequences) <= 1.1 * total / capacity + 1


def test_pieces_hold_the_tokens_of_whole_texts(spark, odd_texts, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary + ".json")
    pieces = token_pieces(odd_texts, vocabulary + ".tiktoken", capacity=64)
    found = defaultdict(list)
    for p in sorted(pieces.collect(), key=lambda p: (p.doc_id is None, p.doc_id, p.piece)):
        found[p.doc_id].append(np.frombuffer(p.ids, "<u4").tolist())
    for row in odd_texts.where("doc_id is null or doc_id <> 3").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert sum(found[row.doc_id], []) == ids
        assert all(len(p) == 64 for p in found[row.doc_id][1:])
    packed = pack(pieces, 64).collect()
    assert len(packed) == pieces.count()
    assert pack(pieces.limit(0), 64).count() == 0


def test_repetition_statistics_equal_a_plain_count(odd_texts):
    for row in repetition_statistics(odd_texts).collect():
        words = words_of(row.text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (row.text or "").split("\n") if words_of(line)]
        assert row.n_words == len(words)
        assert row.n_repeat_words == len(repeated)
        assert row.word_chars == sum(map(len, words))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))


def test_benchmark_words_are_found_wherever_a_window_occurs(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"before, {passage.upper()}! after"), (2, passage[:30]), (3, None), (4, "short ITEM; here"), (5, passage + " " + passage)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, passage), (8, "short item"), (8, None), (None, "here"), (9, "")], "item_id long, text string")
    for block in (1 << 20, 20):  # one scan, or several
        monkeypatch.setattr("lendscope.llm.decontamination.BLOCK_CHARS", block)
        found = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in benchmark_overlap(docs, items).collect()}
        assert found[1] == (22, 20, ["7"])
        assert found[2][1:] == (0, [])
        assert found[3] == (0, 0, [])
        assert found[4] == (3, 3, ["8"])
        assert found[5] == (40, 40, ["7"])
    assert benchmark_overlap(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_are_those_of_the_plain_expressions(spark, odd_texts):
    # Credentials made up for the test.
    text = "é😀 TOKEN = 'abcdef1' token=abc AKIA" + "A" * 16 + " " + "deadbeef" * 3
    docs = spark.createDataFrame([(None, "secret:token:abcdefg"), (1, text), (1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.text: (r.spans, r.masked) for r in secret_spans(docs).select("text", listed("secrets").alias("spans"), masked().alias("masked")).collect()}
    assert found["secret:token:abcdefg"][0] == ""
    assert found[text] == ("assign:3:19,access:31:51,hex:52:76", "é😀 [secret]' token=abc [secret] [secret]")
    assert found[None][0] == found[""][0] == ""
    assert secret_spans(odd_texts).count() == odd_texts.count()


def test_trigram_queries_hold_for_every_match():
    assert trigram_query("AKIA[0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("[0-9a-f]{24,}") == [frozenset()]
    assert trigram_query("(abc|xyz)+d") == [frozenset({"abc"}), frozenset({"xyz"})]


def test_unneeded_texts_are_left_out_before_any_are_moved(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b d"), (None, "a")], "doc_id long, text string")
    sets = Matching(docs, None, 3, 85).sets(spark.createDataFrame([(1,), (1,), (None,)], "id long"))
    assert [r.id for r in sets.collect()] == [1, 1]
    plan = sets._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join \w+, \(id#", plan).start() < plan.index("getbit")  # inner steps come later in the text


def test_near_duplicates_are_linked_through_chains_and_copies(spark):
    base = [f"w{i}" for i in range(200)]
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(base))
    rows = [(9, changed()), (4, changed()), (7, changed(3)), (12, changed(3, 60)), (20, "other text entirely"), (21, None), (22, None), (23, "Hi"), (24, "hI")]
    rows += [(100 + i, changed(i)) for i in range(90)]  # crowds its keys
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert {groups[i] for i in (4, 7, 9, 12, *range(100, 190))} == {4}
    assert [groups[i] for i in (20, 21, 22, 23, 24)] == [20, 21, 22, 23, 23]
    assert sum(r.kept for r in found) == 5


def test_word_counts_give_the_base_score(spark, odd_texts):
    docs = odd_texts.where("doc_id is not null").selectExpr("doc_id", "text", "doc_id % 2 = 0 as learn")
    counts = Counter(t for r in docs.where("learn").collect() for t in [*words_of(lower(r.text)), None])
    total, types = sum(counts.values()), len(counts)
    texts = defaultdict(set)
    for r in docs.collect():
        tokens = [*words_of(lower(r.text)), None]
        texts[r.doc_id].add(round(sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (types + 1))) for t in tokens), 3))
    for row in score_texts(docs).collect():
        assert row.train_tokens == total
        assert round(row.base_score, 3) in texts[row.doc_id]
        assert np.isfinite(row.score) and row.score <= 0


def groups_by_all_pairs(texts: list[list[str]]) -> list[int]:
    """Each text's smallest number among those linked by 85 % of common three-word shingles."""
    sets = [{tuple(words[i : i + 3]) for i in range(len(words) - 2)} for words in texts]
    component = list(range(len(texts)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if 100 * len(left & right) >= 85 * len(left | right):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component


def test_a_crowd_around_the_limit_is_linked_as_by_comparing_all_pairs(spark):
    random.seed(3)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(160):
        # Made-up copies, with so many words changed that many are just too different.
        changed = dict.fromkeys(random.sample(range(150), random.choice([2, 5, 6, 7, 9])), f"x{random.randrange(10**6)}")
        texts.append([changed.get(i, word) for i, word in enumerate(original)])
        if random.random() < 0.3:
            texts.append([*texts[-1][:-1], "end"])
    component = groups_by_all_pairs(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert 10 < len(set(component)) < len(texts) - 10
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))


def test_two_families_under_one_key_and_repeated_rows(spark, monkeypatch):
    random.seed(5)
    first = [f"w{i}" for i in range(200)]
    second = [f"v{i}" if 90 <= i < 120 else word for i, word in enumerate(first)]  # 74 % like the first
    texts = []
    for family in (first, second) * 40:
        changed = set(random.sample(range(200), random.choice([1, 3, 5, 8])))
        texts.append([f"x{random.randrange(40)}" if i in changed else word for i, word in enumerate(family)])
    looked_up = []
    find = Matching.apart_alike

    def counted(self, apart):
        pairs = find(self, apart)
        looked_up.append(pairs.distinct().count())
        return pairs

    monkeypatch.setattr(Matching, "apart_alike", counted)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows + rows[::3], "doc_id long, text string"), 3, 85).collect()
    component = groups_by_all_pairs(texts)
    assert {component[0], component[1]} == {0, 1}
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))
    assert len(found) == len(rows + rows[::3])
    assert sum(looked_up) < 2 * len(texts)  # not all pairs of the second family


def test_texts_of_a_crowd_are_described_once_however_many_keys_they_share(spark, monkeypatch):
    random.seed(11)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(300):
        # Made-up copies without the original, so that many keys have a center of their own.
        changed = set(random.sample(range(150), random.choice([2, 3, 4, 5, 8])))
        texts.append([f"x{random.randrange(10**6)}" if i in changed else word for i, word in enumerate(original)])
    described = []
    find = Matching.apart_alike

    def counted(self, apart):
        described.append((apart.count(), apart.select("id").distinct().count()))
        return find(self, apart)

    monkeypatch.setattr(Matching, "apart_alike", counted)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups_by_all_pairs(texts)))
    [(descriptions, ids)] = described
    assert ids > 200
    assert descriptions < 1.5 * ids


def test_texts_that_a_step_needs_are_told_from_others(spark):
    needed = spark.range(0, 60_000, 3)
    found = {r.id for r in _maybe_named(spark.range(-5, 60_000), needed).collect()}
    assert found >= set(range(0, 60_000, 3))
    assert len(found) < 20_100


def test_a_long_run_of_spaces_is_encoded(spark, vocabulary):
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = Tokenizer.from_file(vocabulary + ".json").encode(text, add_special_tokens=False).ids + [2]
    pieces = token_pieces(docs, vocabulary + ".tiktoken", capacity=1 << 30).collect()
    assert [np.frombuffer(p.ids, "<u4").tolist() for p in pieces] == [ids]
