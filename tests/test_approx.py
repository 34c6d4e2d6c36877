"""Sketch-based estimates against exact brute-force answers."""

from pyspark.sql import functions as F

from lendscope import entrypoints as E
from lendscope.plans import approx, matching
from lendscope.sources.tables import read_loan_table, read_partner_table


def test_distinct_borrowers_within_five_percent(spark, odd):
    loans = read_loan_table(spark, odd)
    exact = {r.country: (r.d, r.n) for r in loans.where(F.col("country").isNotNull()).groupBy("country")
             .agg(F.count_distinct("borrower_name").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.country: (r.distinct_borrowers_est, r.loan_count) for r in approx.approx_distinct_borrowers_by_country(loans).collect()}
    assert set(got) == set(exact)
    for country, (d, n) in exact.items():
        est, count = got[country]
        assert count == n
        assert abs(est - d) <= 0.05 * d


def test_specialist_estimate_within_five_percent(spark, sf001):
    loans, partners = read_loan_table(spark, sf001), read_partner_table(spark, sf001)
    exact = dict(map(tuple, matching.specialist_counts_by_sector(partners, loans).collect()))
    got = dict(map(tuple, approx.approx_sector_specialist_count(partners, loans).collect()))
    assert set(got) == set(exact)
    for sector, count in exact.items():
        assert abs(got[sector] - count) <= 0.05 * count


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    loans = read_loan_table(spark, sf001)
    got = {r.business_sector: r for r in approx.funding_ratio_quantiles_by_sector(loans).collect()}
    values = {}
    for r in loans.where("business_sector is not null and funded_amount is not null and loan_amount > 0").select(
            "business_sector", (F.col("funded_amount") / F.col("loan_amount")).alias("v")).collect():
        values.setdefault(r.business_sector, []).append(r.v)
    assert set(values) == set(got)
    for sector, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sector].n == n
        for q, est in ((0.5, got[sector].p50), (0.9, got[sector].p90)):
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * n)


def test_top_activities_cover_the_heavy_hitters(spark, sf001):
    loans = read_loan_table(spark, sf001)
    exact = sorted(((r["count"], r.business_activity) for r in
                    loans.where("business_activity is not null").groupBy("business_activity").count().collect()),
                   reverse=True)
    got = dict(map(tuple, E.approx_top_activities(spark, sf001).collect()))
    assert len(got) == min(20, len(exact))
    cutoff = exact[20][0] if len(exact) > 20 else 0
    for count, activity in exact:
        if count > 1.01 * cutoff:
            assert activity in got and abs(got[activity] - count) <= 0.01 * count
