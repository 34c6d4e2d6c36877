"""Allowing or blocking web pages by their address: listed rules first, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host
and the path. It learns from a short table of labelled addresses.
"""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict and address prefix: a host with all its subdomains, then the start of the path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Invented addresses of the kinds that a text corpus avoids or wants.
BLOCKED_EXAMPLES = [
    "ads.example/banner/1", "ad-server.example/click?id=7", "track-ads.example/pixel.gif", "adtrack.example/en/31",
    "adult-videos.example/en/2", "x-adult.example/gallery", "porn-x.example/de/4", "sex-cams.example/live/9",
    "casino-royal.example/en/12", "online-casino.example/slots", "win-casino.example/fr/8", "bets-today.example/odds/3",
    "free-bets.example/en/5", "poker-win.example/play", "pills-online.example/buy", "cheap-meds.example/en/40",
    "cheap-pills.example/viagra/2", "free-money.example/win", "spam-mail.example/en/6", "link-farm.example/links/77",
    "seo-spam.example/fr/3", "torrent-free.example/download", "crack-keys.example/warez/1", "cheap-loans.example/apply",
]
ALLOWED_EXAMPLES = [
    "www.daily-herald.example/en/2041", "news.example/politics/12", "blog.gardener.example/fr/tomatoes", "m.weather.example/de/7",
    "library.example/catalogue/881", "museum.example/en/exhibits/4", "university.example/papers/2017/3", "www.recipes.example/es/99",
    "history.example/fr/1789.html", "blog.traveller.example/en/lisbon", "science.example/article/5521", "docs.software.example/en/install",
    "m.football.example/es/1204", "www.townhall.example/de/notices/8", "forum.carpentry.example/en/31", "poems.example/fr/12",
    "www.thornton.example/en/3310", "blog.anderson.example/en/18/", "m.northern.example/de/560", "stationers.example/en/9001",
    "www.hospital.example/es/77", "language.example/en/grammar/6", "radio.example/fr/programme", "maps.example/en/rivers.html",
]

NGRAM_SIZES = (3, 4)
FEATURES = 1 << 16


def host(url: str | Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """``verdict, rule`` of the longest rule that fits columns ``host`` and ``path``, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        in_domain = (F.col("host") == domain) | F.endswith("host", F.lit("." + domain))
        named = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits.append(F.when(in_domain & F.startswith("path", F.lit(slash + start)), named))
    return F.coalesce(*fits)


def ngrams() -> Column:
    """Character n-grams of ``host`` and ``path``, each marked with the part that it is from."""
    grams = []
    for mark, part in (("h", F.concat(F.lit("."), "host", F.lit("."))), ("p", F.translate("path", string.digits, "0" * 10))):
        for size in NGRAM_SIZES:
            starts = F.sequence(F.lit(1), F.greatest(F.length(part) - size + 1, F.lit(1)))
            grams.append(F.transform(starts, lambda at: F.concat(F.lit(mark), F.substr(part, at, F.lit(size)))))
    return F.concat(*grams)


def train(spark: SparkSession, blocked: list[str] = BLOCKED_EXAMPLES, allowed: list[str] = ALLOWED_EXAMPLES) -> PipelineModel:
    """Fit the classifier to labelled addresses given without their scheme. Label 1 means block."""
    rows = [(f"http://{u}", 1.0) for u in blocked] + [(f"http://{u}", 0.0) for u in allowed]
    labelled = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
    known = hashed.transform(labelled.select("label", host("url").alias("host"), path("url").alias("path")).withColumn("ngrams", ngrams()))
    model = LogisticRegression(regParam=0.01, maxIter=50, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_blocked")
    return PipelineModel([hashed, model.fit(known)])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (page_id, url).

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, named
    in ``rule``, or else the classifier's. A null url, or one without ``://``, has
    an empty host and path and is judged as such. Other columns are ignored.
    """
    model = train(pages.sparkSession)
    parts = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    judged = model.transform(parts.withColumns({"_fit": matching_rule(rules), "ngrams": ngrams()}))
    verdict = F.coalesce("_fit.verdict", F.when(F.col("_blocked") == 1.0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"))
