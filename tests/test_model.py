"""The full-funding model: held-out split, saved model and ranking quality."""

import tempfile

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from lendscope.plans import model
from lendscope.sources.tables import dealt_out, read_loan_table

from rows import loan, loans_df


def test_model_is_saved_and_beats_the_bar(spark, sf001):
    loans = read_loan_table(spark, sf001)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    row = model.full_funding_model(loans, path).collect()[0]
    usable = loans.where("loan_amount is not null and funded_amount is not null")
    assert row.test_rows == usable.where("loan_id % 10 = 0").count()
    assert row.train_rows == usable.where("loan_id % 10 != 0").count()
    assert row.test_auc >= (0.75 if row.test_rows >= 10000 else 0.70)
    scored = spark.read.parquet(f"{path}/test_scores")
    assert scored.count() == row.test_rows
    assert scored.where("p_full is null or p_full < 0 or p_full > 1").count() == 0
    rescored = model.score(PipelineModel.load(f"{path}/model"), model.labelled_loans(loans).where(model.is_test_row()))
    assert rescored.count() == row.test_rows


def test_training_rows_are_dealt_out(spark, monkeypatch):
    """The classifier keeps its rows in memory, so one file's rows shouldn't all lie in one task."""
    parts, fit = [], LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(model, "dealt_out", lambda rows, *keys: dealt_out(rows, *keys, together=10))
    rows = [loan(i, country="Peru", sector="Food", loan_amount=100, funded=100 * (i % 2), rating=i % 5.0) for i in range(400)]
    model.train_full_funding_model(model.labelled_loans(loans_df(spark, rows).coalesce(1)))
    assert parts == [41]
