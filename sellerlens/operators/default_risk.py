"""Delinquency risk of credit applications: a penalised logistic regression on decision rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.sources.schemas import RULES

#: Applications from this day on are kept from training, to test the model on later loans.
TEST_FROM = dt.date(2024, 10, 1)
#: Weight of the sum of squared rule weights in the mean loss; the intercept bears none.
PENALTY = 0.005


def labelled_applications(applications: DataFrame, outcomes: DataFrame, test_from: dt.date = TEST_FROM) -> DataFrame:
    """Applications with their rules, NULL as 0, ``label`` and ``sample``. The label is the 20-75
    day delinquency of a loan that was issued; other applications are unlabelled."""
    issued = F.col("status").isin("LoanIssued", "LoanReturned") & F.col("dpd_20_75").isin(0, 1)
    labels = outcomes.filter(issued).select(F.col("id").alias("application_id"), F.col("dpd_20_75").alias("label"))
    sample = F.when(F.col("label").isNull(), "unlabelled").when(F.col("application_date") < F.lit(test_from), "train").otherwise("test")
    return applications.join(labels, "application_id", "left").select(
        "application_id", sample.alias("sample"), "label", *[F.coalesce(r, F.lit(0)).alias(r) for r in RULES])


@dataclass
class RiskModel:
    """A fitted regression, or None where the training labels are all alike."""

    fitted: LogisticRegressionModel | None

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability`` of delinquency instead of their rules."""
        kept = [c for c in rows.columns if c not in RULES]
        if self.fitted is None:
            return rows.select(*kept, F.lit(None).cast("double").alias("probability"))
        scored = self.fitted.transform(_assembled(rows))
        return scored.select(*kept, vector_to_array("_probability")[1].alias("probability"))

    def weights(self, spark) -> DataFrame:
        """The intercept and each rule's weight."""
        found = [] if self.fitted is None else [("intercept", float(self.fitted.intercept)), *zip(RULES, self.fitted.coefficients.toArray().tolist())]
        return spark.createDataFrame(found, "term string, weight double")


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=RULES, outputCol="_rules").transform(rows)


def fit_risk_model(train: DataFrame, penalty: float = PENALTY) -> RiskModel:
    """Minimise the mean log-loss plus ``penalty`` times the sum of squared rule weights over all
    rows of ``train``, with rules as they are, unscaled. Gradients are summed over partitions."""
    if train.select("label").distinct().count() < 2:
        return RiskModel(None)
    regression = LogisticRegression(featuresCol="_rules", labelCol="label", probabilityCol="_probability", predictionCol="_prediction",
                                    rawPredictionCol="_raw", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-12)
    return RiskModel(regression.fit(_assembled(train)))


def later_quality(scored: DataFrame) -> DataFrame:
    """One row on the test sample of ``scored``: ROC AUC (NULL unless both labels occur) and how
    labels and predictions at probability 0.5 go together."""
    test = scored.filter((F.col("sample") == "test") & F.col("probability").isNotNull())
    cell = lambda label, high: F.count(F.when((F.col("label") == label) & ((F.col("probability") >= 0.5) == F.lit(high)), 1))
    counts = test.agg(cell(1, True).alias("true_positives"), cell(0, True).alias("false_positives"),
                      cell(0, False).alias("true_negatives"), cell(1, False).alias("false_negatives"))
    c = counts.first()
    auc = None
    if c.true_positives + c.false_negatives and c.false_positives + c.true_negatives:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(test)
    return counts.select(F.lit(auc).cast("double").alias("roc_auc"), "*")
