"""How likely is a loan request to be fully funded?

A Spark ML pipeline learns P(funded_amount >= loan_amount) from what is
known when a request is posted: rating, size, sector, country, activity,
profile views, the lars ratio and the posting month. Funded amounts and
gaps are never features. Training, scoring and evaluation all run on the
executors: category indexing and one-hot encoding are Spark transformers,
the classifier is a logistic regression trained by distributed L-BFGS
(on these features it ranks loans better than boosted trees and trains
several times faster), and the area under the ROC curve is computed by
Spark's evaluator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import parse_loose_date
from lendscope.sources.tables import dealt_out

CATEGORIES = ["business_sector", "country", "business_activity"]
NUMERIC = [
    "borrower_rating_f",
    "rating_missing",
    "log_loan_amount",
    "log_popularity",
    "popularity_missing",
    "lars_ratio_f",
    "posted_month",
    "posted_year",
]


def labelled_loans(loans: DataFrame) -> DataFrame:
    """Loans with both amounts known, a 0/1 label, and model features."""
    rows = loans.where(F.col("loan_amount").isNotNull() & F.col("funded_amount").isNotNull())
    posted = parse_loose_date(F.col("posted_date"))
    return rows.select(
        "loan_id",
        (F.col("funded_amount") >= F.col("loan_amount")).cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORIES],
        F.coalesce(F.col("borrower_rating"), F.lit(0.0)).alias("borrower_rating_f"),
        F.col("borrower_rating").isNull().cast("double").alias("rating_missing"),
        F.log1p(F.greatest(F.col("loan_amount"), F.lit(0)).cast("double")).alias("log_loan_amount"),
        F.log1p(F.coalesce(F.greatest(F.col("profile_popularity"), F.lit(0)), F.lit(0)).cast("double")).alias(
            "log_popularity"
        ),
        F.col("profile_popularity").isNull().cast("double").alias("popularity_missing"),
        F.coalesce(F.col("lars_ratio"), F.lit(-1.0)).alias("lars_ratio_f"),
        F.coalesce(F.month(posted), F.lit(0)).cast("double").alias("posted_month"),
        F.coalesce(F.year(posted), F.lit(0)).cast("double").alias("posted_year"),
    )


def is_test_row() -> F.Column:
    """Held-out rows: every loan whose id ends in 0."""
    return (F.col("loan_id") % 10) == 0


def funding_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES],
        outputCols=[f"{c}_vec" for c in CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORIES], outputCol="features"
    )
    classifier = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, classifier])


def train_full_funding_model(train: DataFrame) -> PipelineModel:
    """The fitted ``funding_pipeline``.

    The classifier reads its rows again and again from memory. So they are dealt out, and
    a task holds no more of them if the table grows.
    """
    *preparing, classifier = funding_pipeline().getStages()
    features = Pipeline(stages=preparing).fit(train)
    trained = classifier.fit(features.transform(dealt_out(train, "loan_id")))
    return PipelineModel([*features.stages, trained])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Each row's loan_id, label and predicted probability of full funding."""
    scored = model.transform(rows)
    return scored.select(
        "loan_id",
        "label",
        vector_to_array(F.col("probability")).getItem(1).alias("p_full"),
        "rawPrediction",
    )


def full_funding_model(loans: DataFrame, model_path: str) -> DataFrame:
    """Train on loans whose id does not end in 0, save the model, score the rest.

    The model is saved under ``model_path/model`` and every test row's
    probability under ``model_path/test_scores``. Returns one row: training
    rows, test rows and the test area under the ROC curve of the saved
    probabilities.
    """
    data = labelled_loans(loans)
    train = data.where(~is_test_row())
    test = data.where(is_test_row())
    model = train_full_funding_model(train)
    model.write().save(f"{model_path}/model")
    score(PipelineModel.load(f"{model_path}/model"), test).select("loan_id", "label", "p_full").write.parquet(
        f"{model_path}/test_scores"
    )
    scored = loans.sparkSession.read.parquet(f"{model_path}/test_scores")
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="p_full", metricName="areaUnderROC"
    ).evaluate(scored)
    counts = data.agg(
        F.count_if(~is_test_row()).alias("train_rows"), F.count_if(is_test_row()).alias("test_rows")
    )
    return counts.select("train_rows", "test_rows", F.lit(float(auc)).alias("test_auc"))
