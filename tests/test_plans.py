"""Plan shapes that matter at scale, and answers that must not depend on partitioning."""

from pyspark.sql import functions as F

from lendscope import entrypoints as E
from lendscope.plans import funding, ingest, rankings
from lendscope.sources.tables import dealt_out, read_loan_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_or_cartesian_products(spark, sf001):
    for name in ["poorest_country_funding", "closest_to_funded_per_country", "recommend_lenders",
                 "specialist_counts_by_sector", "lender_recommendations_by_country", "read_loan_files",
                 "export_file_validation", "nine_question_report", "top_rated_country_loans"]:
        text = plan_text(getattr(E, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "CartesianProduct" not in text, name


def test_top_one_questions_avoid_a_full_sort(spark, sf001):
    for name in ["closest_to_funded", "top_sector", "top_rated_country_loans", "poorest_region"]:
        text = plan_text(getattr(E, name)(spark, sf001))
        assert "TakeOrderedAndProject" in text, name


def test_scans_read_only_needed_columns(spark, sf001):
    df = E.funding_by_country(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<loan_amount:int,funded_amount:int,country:string>" in text


def test_answers_do_not_depend_on_partitioning(spark, sf001):
    loans = read_loan_table(spark, sf001)
    for shuffled in (loans.repartition(17), loans.repartition(3, "country"), loans.coalesce(1)):
        assert funding.closest_to_funded(shuffled).collect() == funding.closest_to_funded(loans).collect()
        assert sorted(rankings.top_sector_per_country(shuffled).collect()) == sorted(
            rankings.top_sector_per_country(loans).collect())
        assert rankings.top_rated_country_loans(shuffled).collect() == rankings.top_rated_country_loans(loans).collect()


def test_best_row_per_group_reduces_before_the_shuffle(spark, sf001):
    for name in ["closest_to_funded_per_country", "top_sector_per_country", "top_lender_per_country_theme",
                 "loan_current_snapshot", "top_lender_by_amount_per_country"]:
        text = plan_text(getattr(E, name)(spark, sf001))
        assert "partial_min" in text or "partial_max" in text, name
        assert "Window" not in text, name


def test_hot_country_gives_the_same_best_rows(spark):
    from rows import loan, loans_df

    # A third of the rows share one country.
    data = [loan(i, "Hot" if i % 3 == 0 else f"C{i % 7}", "Food", 500, 500 - (i * 37) % 400,
                 rating=float((i * 13) % 10) / 2, popularity=(i * 7) % 50) for i in range(3000)]
    loans = loans_df(spark, data).repartition(12)
    got = {r.country: r.loan_id for r in funding.closest_to_funded_per_country(loans).collect()}
    best = {}
    for row in data:
        key = (row[5], -(row[9] if row[9] is not None else -1e9), -(row[2] or 0), row[0])
        if row[10] not in best or key < best[row[10]][0]:
            best[row[10]] = (key, row[0])
    assert got == {c: v[1] for c, v in best.items()}


def test_report_follows_a_replaced_loan_table(spark, tiny, tmp_path):
    for name in ("partner_themes", "poverty_regions"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    loans = spark.read.parquet(f"{tiny}/loan_requests.parquet")
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for sector in ("Retail", "Housing"):
        only = loans.where(F.col("business_sector") == sector).coalesce(1)
        only.write.mode("overwrite").parquet(f"{tmp_path}/loan_requests.parquet")
        answers = {r.question: r.answer for r in E.nine_question_report(spark, str(tmp_path)).collect()}
        assert answers[5].endswith(sector)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_loan_rows_are_dealt_out_before_a_task_gathers_them(spark, sf001):
    """Grouped straight from the files, a task would hold all rows of a file block."""
    loans = read_loan_table(spark, sf001)
    plans = {name: getattr(E, name)(spark, sf001) for name in ["distinct_loan_rows", "repeated_loan_ids", "loan_current_snapshot"]}
    arrival = {"arrived_at": F.current_timestamp(), "file_name": F.lit("a.csv"), "line_no": F.lit(1)}
    plans["upsert"] = ingest.upsert_loan_snapshots(loans, loans.withColumns(arrival))
    for name, df in plans.items():
        text = plan_text(df)
        assert "Aggregate" not in text[text.rindex("Exchange hashpartitioning"):], name


def test_parts_grow_in_number_and_not_in_size(spark):
    assert [dealt_out(spark.range(n), "id", together=10).rdd.getNumPartitions() for n in (1000, 2000)] == [101, 201]


def test_similar_names_are_compared_where_they_lie(spark, sf001):
    """A row for each letter of each name is too much to send to other tasks."""
    text = plan_text(E.repeat_borrowers(spark, sf001))
    above = text[:text.index("Generate")]
    assert above.rfind("Window") > above.rfind("Exchange")
