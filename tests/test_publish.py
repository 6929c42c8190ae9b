"""Publishing writes period partitions, replaces only its own, and stamps rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sellerlens.periods import Period
from sellerlens.plans import oz, publish, scoring, summary, wb
from tests.conftest import data_dir


def same_rows(got, want):
    """Equal rows in any order, numbers to six decimals: sums differ in their last digits."""
    def plain(df):
        return sorted(str([round(v, 6) + 0.0 if isinstance(v, float) else v for v in r]) for r in df.collect())

    assert plain(got) == plain(want)


def test_publish_replaces_only_its_partitions(spark, scratch):
    d = data_dir("sf0.001")
    out = os.path.join(scratch, "out")
    current, past = Period.of("2025-01-01", "2025-05-18"), Period.of("2025-05-12", "2025-05-18")
    other = Period.of("2024-06-01", "2024-06-30")
    comp = publish.publish_reports(spark, d, out, current, past, run_date=dt.date(2025, 5, 19))
    # A second run for another period adds its partitions and leaves the first run's alone.
    publish.publish_reports(spark, d, out, other, past, run_date=dt.date(2025, 5, 20))

    ue = spark.read.parquet(f"{out}/unit_economics")
    periods = {(r.period, r.channel) for r in ue.select("period", "channel").distinct().collect()}
    assert periods == {(current.label, "WB"), (current.label, "OZ"), (other.label, "WB"), (other.label, "OZ")}
    stamps = {r.period: r.run_date for r in ue.select("period", "run_date").distinct().collect()}
    assert stamps == {current.label: dt.date(2025, 5, 19), other.label: dt.date(2025, 5, 20)}
    row = ue.filter(F.col("period") == current.label).select("period_from", "period_to").first()
    assert (row.period_from, row.period_to) == (current.date_from, current.date_to)

    summ = spark.read.parquet(f"{out}/channel_summary")
    assert {r.period for r in summ.select("period").distinct().collect()} == {current.label, past.label, other.label}
    recon = spark.read.parquet(f"{out}/revenue_reconciliation").filter(F.col("period") == current.label)
    assert sorted(r.channel for r in recon.collect()) == ["OZ", "WB"]
    dups = spark.read.parquet(f"{out}/duplicate_articles").filter(F.col("period") == current.label)
    want = summary.duplicate_articles(spark, d, current)
    assert sorted(dups.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    pc = spark.read.parquet(f"{out}/period_comparison")
    assert pc.filter(F.col("period") == current.label).count() == comp.count()
    # The WB rows of the published report equal the report query.
    want = wb.wb_unit_economics_report(spark, d, current).count()
    assert ue.filter((F.col("period") == current.label) & (F.col("channel") == "WB")).count() == want


def test_reports_return_what_they_write(spark, scratch):
    d = data_dir("sf0.001")
    for written, computed in ((publish.wb_unit_economics_report, wb.wb_unit_economics_report),
                              (publish.oz_unit_economics_report, oz.oz_unit_economics_report),
                              (publish.channel_summary_report, summary.channel_summary_report)):
        got, want = written(spark, d, scratch), computed(spark, d)
        assert got.dtypes == want.dtypes
        same_rows(got, want)


def test_screening_writes_its_tables(spark, scratch):
    got = scoring.rule_screening_report(spark, data_dir("sf0.01"), scratch).toPandas()
    assert (got.significant == (got.p_value < 0.05)).all()
    for _, rows in got.groupby("population"):
        assert sorted(rows["rank"]) == list(range(1, len(rows) + 1)) and rows.sort_values("rank").p_value.is_monotonic_increasing
    assert spark.read.parquet(f"{scratch}/significant_rules").count() == got.significant.sum()
    assert spark.read.parquet(f"{scratch}/information_value").count() > 0
    assert spark.read.parquet(f"{scratch}/target_correlations").count() == 15
