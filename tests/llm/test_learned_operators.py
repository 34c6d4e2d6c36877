"""Classifiers and page text, by accuracy on rows they haven't seen."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from lendscope.llm import quality, toxicity
from lendscope.llm.batches import saved
from lendscope.llm.language_model import count_in_slices, counts_by_text, estimates, score_texts, text_slices, total_counts
from lendscope.llm.main_text import Weights, best_run, extract_main_text, learn, main_text, page_parts, score
from lendscope.llm.url_filter import judge_urls


def _texts(spark, bad_word):
    random.seed(5)
    rows = []
    for i in range(1200):
        words = [f"w{int(random.paretovariate(0.7)) % 500}" for _ in range(random.randint(20, 80))]
        label = i % 4 == 0
        if label:
            words = bad_word(words)
        rows.append((i, " ".join(words), int(label)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxic_words_raise_the_score(spark, odd_texts):
    # The insults are made up.
    texts = _texts(spark, lambda ws: [w if random.random() < 0.85 else random.choice(["blargh", "snotwit"]) for w in ws])
    model = toxicity.train(texts.where("doc_id < 800"))
    rest = toxicity.score_rows(texts.where("doc_id >= 800"), model).toPandas()
    assert ((rest.toxicity >= 0.5) == (rest.label == 1)).mean() > 0.95
    assert toxicity.score_rows(odd_texts, model).where("toxicity between 0 and 1").count() == odd_texts.count()


def test_maximal_segments_join_where_that_raises_the_total():
    assert toxicity.maximal_segments([0, 3, 1], [4, 5, 9]) == [(0, 2)]
    assert toxicity.maximal_segments([0, -5], [4, -2]) == [(0, 0), (1, 1)]


def test_quality_follows_document_statistics(spark, odd_texts):
    texts = _texts(spark, lambda ws: [w + "###" for w in ws])
    model = quality.train(texts.where("doc_id < 800"))
    rest = quality.score_rows(texts.where("doc_id >= 800"), model).toPandas()
    assert ((rest.quality >= 0.5) == (rest.label == 1)).mean() > 0.97
    assert quality.score_rows(odd_texts, model).where("quality between 0 and 1").count() == odd_texts.count()


ARTICLE = "<h1>Old maps</h1><p>Maps were drawn by hand.</p><ol><li>Ink</li></ol><p>See <a href=x>the atlas</a>, page 3.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<body><nav><a>Home</a></nav><div class="wrap"">{ARTICLE}</div><footer>Imprint</footer>',
        f"<nav><a>It's</a></nav><img alt=today's><div class=x>{ARTICLE}</div><footer>It's us</footer>",
        f'<div class="toolbar"><a>Print</a> Save now</div><div>{ARTICLE}</div><div class="colophon">Made by us in Rome</div>',
        f'<article>{ARTICLE}</article><ol class="replies"><li>Great! I had one of those as a child.</li></ol>',
        f'<header>The Daily</header><article><header class="top">{ARTICLE[:17]}</header>{ARTICLE[17:]}</article>',
        f'<div class="post"><div class="post-header">{ARTICLE[:17]}</div>{ARTICLE[17:]}</div><div class="post-footer">Tags</div>',
        f'<body class="has-sidebar"><div class="content with-sidebar">{ARTICLE}</div><div class="sidebar">Most read</div>',
        f'<div class="q1"><a>Home</a> <a>World</a> <a>Sport</a></div><div class="q2">{ARTICLE}</div><div><a>Terms</a> <a>Privacy</a></div>',
        f"<svg><div>{ARTICLE}</div>",
    ],
)
def test_main_text_of_untidy_pages(page):
    assert main_text(page, learn()) == "Old maps Maps were drawn by hand. Ink See the atlas, page 3."


def test_page_parts_with_the_best_sum(spark):
    """The run of words and tags is the best of all runs, by trying each."""
    draw = random.Random(4)
    tags = ["<p>", "</p>", "<div class=x>", "</div>", "<nav>", "</nav>", "<a>", "</a>", "<br>"]
    weights = Weights({"nav": -2.0}, {"p": -0.5, "div": -1.3, "nav": -2.0}, -1.0)
    for _ in range(200):
        parts = page_parts("".join(draw.choice([*tags, "one two ", "word "]) for _ in range(30)), weights)
        scores = [score(part, weights) for part in parts]
        sums = [sum(scores[low:high]) for low in range(len(parts)) for high in range(low, len(parts) + 1)]
        low, high = best_run(scores)
        assert sum(scores[low:high]) == pytest.approx(max(sums, default=0.0))


@pytest.mark.parametrize("unit", ['<a href="x>', "<a <a", "<div>", "<svg>", "<div></x>", "<p a='"])
def test_untidy_pages_take_time_in_proportion(unit):
    """Two megabytes, which take about a second; reading them over and over would take hours."""
    begin = time.monotonic()
    main_text(unit * (2_000_000 // len(unit)), learn())
    assert time.monotonic() - begin < 60


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a>Menu</a></ul></nav>
    <div class="ad">Buy this now and save a lot of money today</div><article><h1>A &amp; B</h1><p>One <b>bo</b>ld&nbsp;word.<br>Next
    line</p><form>Your mail</form><p>End.</p></article><div class="comments"><p>First! Nice article, I liked it a lot</p></div><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>unclosed < tag")], "page_id long, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts[1] == "A & B One bold word. Next line End."
    assert texts[2] == texts[3] == ""


def test_an_article_after_a_script_with_a_less_than_sign_is_found(spark):
    article = "<article><h1>Old maps</h1><p>Maps were drawn by hand.</p></article>"
    scripts = ["<script>for(i=0;i<n;i++)f(i)</script>", "<SCRIPT>if(a<b)s='it\"s</p>'</Script >", "<style>/* a<b */</style><script>x<y</scripts></script>"]
    pages = spark.createDataFrame([(i, f"<body>{s}{article}<script>i<n</script></body>") for i, s in enumerate(scripts)], "page_id long, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == ["Old maps Maps were drawn by hand."] * len(scripts)


def test_url_rules_come_before_the_classifier(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/x?y", "http://b.net/q", "http://org/fr/1", "http://free-casino-ads.example/en/1", "http://www.gardening.example/en/roses"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert (found[3].host, found[3].path, found[3].rule, found[3].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [found[i].rule for i in (0, 1, 2, 4, 5, 6)] == [None, None, None, "net/", "org/fr/", None]
    assert [found[i].verdict for i in (4, 5, 6, 7)] == ["block", "allow", "block", "allow"]
    assert found[0].host == found[2].path == ""


def test_word_order_makes_unseen_texts_likelier(spark, odd_texts):
    random.seed(6)
    rows = []
    for i in range(400):
        at = [random.randrange(50) for _ in range(40)]
        rows.append((i, " ".join(f"big{k} dog{k}" for k in at), i % 10 != 0))
    texts = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    unseen = score_texts(texts).where("doc_id % 10 = 0").toPandas()
    # Half of the words follow from the one before, so they cost next to nothing.
    assert (unseen.score > 0.6 * unseen.base_score).all() and (unseen.score < 0.4 * unseen.base_score).all()
    nothing = score_texts(odd_texts.selectExpr("doc_id", "text", "false AS learn")).toPandas()
    assert len(nothing) == odd_texts.count() and (nothing.score == nothing.base_score).all()


def test_pair_estimates_add_up_to_one():
    texts = [[0, 1, 0, 2, 3], [1, 0, 3], [3]]  # 3 is the end
    times, pairs = np.zeros(4, int), np.zeros((4, 4), int)
    for text in texts:
        for before, after in zip([3, *text], text):
            times[after] += 1
            pairs[before, after] += 1
    norm = times.sum() + 0.1 * 5
    for before in range(4):
        share, ratio, _ = estimates(times, np.full(4, times[before]), pairs[before], norm)
        assert abs((share * ratio).sum() - 1) < 1e-9
        assert abs(share.sum() + 0.1 / norm - 1) < 1e-9


def test_rare_pairs_count_however_large_the_corpus(spark):
    # Made-up texts: each pair "x1 y1", "x2 y2" and so on occurs three times among 13 million words.
    filler = spark.range(1300).selectExpr("id AS doc_id", "repeat('a b c d ', 2500) AS text", "true AS learn")
    pairs = [(j, " ".join(f"x{i} y{i}" for i in range(j % 200, 1000, 200)) + f" u{j}", True) for j in range(600)]
    asked = [(-1, "x1 y1 x2 y2 x3 y3", False), (-2, "x1 y2 x2 y3 x3 y1", False)]
    texts = filler.union(spark.createDataFrame(pairs + asked, filler.schema))
    scores = {r.doc_id: r for r in score_texts(texts).where("doc_id < 0").collect()}
    assert abs(scores[-1].base_score - scores[-2].base_score) < 1e-6
    assert scores[-1].score > scores[-2].score + 3


def test_pair_counts_are_those_of_a_plain_count(spark, odd_texts):
    docs = saved(odd_texts.selectExpr("doc_id", "text", "CASE doc_id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS role").repartition(4), "texts")
    slices = saved(text_slices(docs), "slices")
    assert slices.count() > 1
    # However many parts there are, a slice sends no more rows than it has keys.
    few, many = (count_in_slices(slices, bits) for bits in (3, 40))
    keys = many.count()
    assert few.count() <= 8 * slices.count() and keys == count_in_slices(slices, 50).count()
    found = counts_by_text(slices, total_counts(few)).collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = lambda text: [None, *(text or "").translate(lower).split(), None]
    rows = docs.collect()
    for name, roles in (("times", (1, 2)), ("kept", (1,))):
        counted = [tokens(r.text) for r in rows if r.role in roles]
        words, pairs = Counter(w for t in counted for w in t[1:]), Counter(p for t in counted for p in zip(t, t[1:]))
        want = Counter((r.doc_id, *(words[w] for w in t[1:]), *(pairs[p] for p in zip(t, t[1:]))) for r in rows for t in [tokens(r.text)] if name == "times" or r.role == 2)
        unpack = lambda data, n: np.frombuffer(data.ljust(8 * n, b"\0"), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel().tolist()
        assert Counter((r.doc_id, *unpack(r[name], r.n_tokens), *unpack(r[f"{name}_pairs"], r.n_tokens)) for r in found if name == "times" or r.role == 2) == want
        assert sum(r["types" if name == "times" else "kept_types"] for r in found) == len(words)


def test_without_labels_quality_is_open(spark, odd_texts):
    model = quality.train(spark.createDataFrame([], "text string, label int"))
    assert {r.quality for r in quality.score_rows(odd_texts, model).collect()} == {0.5}
    assert quality.score_rows(odd_texts.limit(0), model).count() == 0
