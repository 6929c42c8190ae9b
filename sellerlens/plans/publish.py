"""Publishing jobs: compute a run's reports and write them as tables.

Channel reports go to one table partitioned by (period, channel) and the stacked
summary, checks and comparison to tables partitioned by period; every write
replaces only the partitions it produces, so rerunning a period leaves other
periods and channels untouched. Rows carry the period bounds and the run date.

The daily stock table feeds both periods; it is written once to the session's
checkpoint folder and read back, which both avoids recomputing it per period and
cuts the lineage of the long report plans.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import stock
from sellerlens.periods import CURRENT, PAST, Period
from sellerlens.plans.oz import OZ_REPORT_COLUMNS, oz_report_rows
from sellerlens.plans.summary import compare_periods, duplicates, reconcile_channel, summarize
from sellerlens.plans.wb import WB_REPORT_COLUMNS, wb_report_rows
from sellerlens.session import checkpoint_root
from sellerlens.sources.sinks import stamp_period, write_partitions, write_report
from sellerlens.sources.tables import Tables

CHANNEL_COLUMNS = WB_REPORT_COLUMNS + [c for c in OZ_REPORT_COLUMNS if c not in WB_REPORT_COLUMNS]


TEXT_COLUMNS = {"channel", "organization", "subject", "subcategory", "article", "colour_article", "sku", "manager"}


def _channel_rows(df: DataFrame) -> DataFrame:
    """A channel report in the shared column set; columns of the other channel are NULL."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string" if c in TEXT_COLUMNS else "double").alias(c)
                       for c in CHANNEL_COLUMNS])


def new_output(spark: SparkSession) -> str:
    """A folder of its own below the checkpoint folder, for runs that name no output folder."""
    return f"{checkpoint_root(spark)}/published/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_daily_stock(spark: SparkSession, t: Tables) -> DataFrame:
    """Daily WB stock written once under the checkpoint folder and read back."""
    path = f"{checkpoint_root(spark)}/daily_stock/{uuid.uuid4().hex}"
    return materialize(stock.wb_stock_daily(t.wb_stock_snapshots), path)


def publish_channel(spark: SparkSession, t: Tables, out_dir: str, period: Period, channel: str,
                    daily: DataFrame | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Write one channel's report, then its revenue check and repeated articles from the
    written rows, so the report is computed once; returns the written report."""
    if channel == "WB":
        rows, columns, article = wb_report_rows(t, period, daily), WB_REPORT_COLUMNS, "article"
    else:
        rows, columns, article = oz_report_rows(t, period), OZ_REPORT_COLUMNS, "colour_article"
    write_report(_channel_rows(rows), f"{out_dir}/unit_economics", period, run_date=run_date)
    table = spark.read.parquet(f"{out_dir}/unit_economics")
    written = table.filter((F.col("period") == period.label) & (F.col("channel") == channel)).select(*columns)
    write_report(reconcile_channel(t, period, channel, written), f"{out_dir}/revenue_reconciliation", period, run_date=run_date)
    write_report(duplicates(written, channel, article, columns), f"{out_dir}/duplicate_articles", period, run_date=run_date)
    return written


def publish_period(spark: SparkSession, t: Tables, out_dir: str, period: Period, daily: DataFrame | None = None,
                   run_date: dt.date | None = None, channel_reports: bool = True) -> DataFrame:
    """Write one period's summary and, if wanted, its channel reports with their checks;
    returns the written summary rows."""
    if channel_reports:
        wb = publish_channel(spark, t, out_dir, period, "WB", daily, run_date)
        oz = publish_channel(spark, t, out_dir, period, "OZ", run_date=run_date)
    else:
        wb, oz = wb_report_rows(t, period, daily), oz_report_rows(t, period)
    write_report(summarize(wb, oz), f"{out_dir}/channel_summary", period, channel_column=False, run_date=run_date)
    return _summary_of(spark, out_dir, period)


def _summary_of(spark: SparkSession, out_dir: str, period: Period) -> DataFrame:
    """A period's published summary rows, read back from its partition."""
    rows = spark.read.parquet(f"{out_dir}/channel_summary").filter(F.col("period") == period.label)
    return rows.drop("period", "period_from", "period_to", "run_date")


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str, current: Period = CURRENT,
                    past: Period = PAST, run_date: dt.date | None = None) -> DataFrame:
    """One run: current channel reports and checks, both periods' summaries and the
    comparison of the two, all from the same inputs. Returns the written comparison."""
    t = Tables(spark, data_dir)
    daily = shared_daily_stock(spark, t)
    cur = publish_period(spark, t, out_dir, current, daily, run_date, channel_reports=True)
    pst = publish_period(spark, t, out_dir, past, daily, run_date, channel_reports=False)
    comparison = compare_periods(cur, pst).withColumn("past_period", F.lit(past.label))
    write_partitions(stamp_period(comparison, current, run_date), f"{out_dir}/period_comparison", ["period"])
    # Return the written partition, not the plan: the summary partitions it was built
    # from may be replaced by a later run.
    written = spark.read.parquet(f"{out_dir}/period_comparison")
    return written.filter(F.col("period") == current.label)


def wb_unit_economics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = CURRENT) -> DataFrame:
    """The WB channel report for a period, written with its checks and read back."""
    return publish_channel(spark, Tables(spark, data_dir), out_dir or new_output(spark), period, "WB")


def oz_unit_economics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = CURRENT) -> DataFrame:
    """The OZ channel report for a period, written with its checks and read back."""
    return publish_channel(spark, Tables(spark, data_dir), out_dir or new_output(spark), period, "OZ")


def channel_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = CURRENT) -> DataFrame:
    """The stacked summary of both channels for a period, written and read back."""
    return publish_period(spark, Tables(spark, data_dir), out_dir or new_output(spark), period, channel_reports=False)


def period_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current period beside the past one; returns the written comparison."""
    written = publish_reports(spark, data_dir, out_dir or new_output(spark))
    return written.drop("period", "period_from", "period_to", "run_date", "past_period")
