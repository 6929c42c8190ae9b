"""Credit-scoring jobs over applications and their loan outcomes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import default_risk, drift
from sellerlens.operators import risk_segments as segments
from sellerlens.operators import scoring as S
from sellerlens.plans.publish import materialize, new_output
from sellerlens.sources.schemas import RULES
from sellerlens.sources.sinks import overwrite_table, staged
from sellerlens.sources.tables import Tables

TARGET = "dpd_20_75"
OTHER_TARGET = "fpd_30"
POPULATIONS = ("all", "first", "repeat")
# Smallest number of known outcomes a rule value needs before a rule is tested.
MIN_GROUP = {"all": 100, "first": 10, "repeat": 10}


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.scoring_base(t.applications, t.loan_outcomes)


def mask_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan outcomes cleared of repayment values of loans that were never issued."""
    return S.mask_outcomes(Tables(spark, data_dir).loan_outcomes)


def score_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome metrics per 50-point score band, for all applications and first loans."""
    pop = S.with_populations(_base(spark, data_dir), ("all", "first"))
    return S.band_metrics(pop, F.col("score"), 50, ["population"]).select(
        "population", "band", "applications", "issued_dates", *S.OUTCOME_METRICS
    )


def rule_band_metrics(spark: SparkSession, data_dir: str, rule: str = "rule_97") -> DataFrame:
    """Outcome metrics per value of one rule, for repeat applications."""
    rows = _base(spark, data_dir).filter(S.repeat_loan())
    return S.band_metrics(rows, F.col(rule), 1).select(
        F.lit(rule).alias("rule"), F.col("band").alias("value"), "applications", "issued_dates", *S.OUTCOME_METRICS
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """In-house and external score counts on shared equal-width bins."""
    return S.score_histogram(_base(spark, data_dir), bins)


def score_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-house score flipped onto the external score's direction, both banded by 100."""
    return S.score_flip(_base(spark, data_dir)).select(
        "application_id", "score", "ext_score", "score_flipped", "ext_band", "flipped_band"
    )


def score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """External by flipped in-house score band matrix of three measures, long form."""
    return S.score_crosstab(S.score_flip(_base(spark, data_dir)))


def scorecard_score(spark: SparkSession, data_dir: str, weights: Sequence[float] | None = None) -> DataFrame:
    """Weighted rule sum per application, rescaled so the riskiest scores 100, the safest 999."""
    return S.scorecard(Tables(spark, data_dir).applications, weights)


def _counts(spark: SparkSession, data_dir: str, populations=POPULATIONS) -> DataFrame:
    return S.rule_target_counts(_base(spark, data_dir), TARGET, populations)


def welch_rule_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of delinquency between the two values of each two-valued rule."""
    return S.welch_tests(_counts(spark, data_dir))


def kruskal_rule_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of delinquency across the values of each many-valued rule."""
    return S.kruskal_tests(_counts(spark, data_dir))


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence per rule value for delinquency."""
    return S.woe_table(_counts(spark, data_dir, ("all",)).drop("population"))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of every rule for delinquency, with a strong flag and rank."""
    return S.information_value(S.woe_table(_counts(spark, data_dir, ("all",)).drop("population")))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among score, external score and delinquency, all pairs."""
    return S.correlation_pairs(_base(spark, data_dir), ["score", "ext_score", TARGET])


def target_correlations(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k features most positively correlated with delinquency."""
    features = RULES + ["surplus_60", "ltv_60"]
    return S.target_correlations(_base(spark, data_dir), features, TARGET, OTHER_TARGET, k).select(
        "feature", f"corr_{OTHER_TARGET}", f"corr_{TARGET}", "rank"
    )


def default_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, test_from: dt.date = default_risk.TEST_FROM) -> DataFrame:
    """Learn delinquency from the rules of issued loans and score every application. Writes the
    weights, the scores and the quality on later loans; returns the written scores."""
    t, out_dir = Tables(spark, data_dir), out_dir or new_output(spark)
    rows = staged(default_risk.labelled_applications(t.applications, t.loan_outcomes, test_from), "risk_rows")  # read in every step of the fit
    model = default_risk.fit_risk_model(rows.filter("sample = 'train'"))
    scored = materialize(model.score(rows), f"{out_dir}/default_risk_scores")
    overwrite_table(model.weights(spark), f"{out_dir}/default_risk_weights")
    overwrite_table(default_risk.later_quality(scored), f"{out_dir}/default_risk_quality")
    return scored


def application_drift_report(spark: SparkSession, data_dir: str, test_from: dt.date = default_risk.TEST_FROM) -> DataFrame:
    """How far the score and every rule moved, month by month, from the applications the risk model learned from."""
    return drift.application_drift(Tables(spark, data_dir).applications, test_from)


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of decision rules that part issued loans into low and high delinquency."""
    t = Tables(spark, data_dir)
    return segments.risk_segments(staged(default_risk.labelled_applications(t.applications, t.loan_outcomes), "risk_rows"))  # read once per level


def rule_screening_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All 170 rules screened for all, first-loan and repeat-loan applications.

    Writes the screening, its significant rules per population, the information values and
    the target correlations as tables; returns the written screening.
    """
    out = out_dir or new_output(spark)
    overwrite_table(S.screen_rules(_counts(spark, data_dir), MIN_GROUP), f"{out}/rule_screening")
    screened = spark.read.parquet(f"{out}/rule_screening")
    screened.filter("significant").write.mode("overwrite").partitionBy("population").parquet(f"{out}/significant_rules")
    overwrite_table(information_value(spark, data_dir), f"{out}/information_value")
    overwrite_table(target_correlations(spark, data_dir), f"{out}/target_correlations")
    return screened
