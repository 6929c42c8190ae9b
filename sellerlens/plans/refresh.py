"""Weekly WB results that follow late finance lines.

Results are a table partitioned by week. Each run counts the lines of every week and
rebuilds the weeks that have more than the last finished run saw; other weeks' files stay
as they are. A run counts as finished once its own summary, one row per week, is whole.
One that stops before is repeated from the same summary and gives the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators.finance import rollup_lines
from sellerlens.session import checkpoint_root
from sellerlens.sources.sinks import staged, write_partitions, written_folders
from sellerlens.sources.tables import Tables

FIRST_RUN = dt.datetime(2025, 3, 1)
SUMMARY = "week_start date, lines bigint, new_lines bigint, rebuilt boolean, revenue_before double, revenue_after double"


def _last_run(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """Number and summary of the last finished run; 0 and no rows before the first."""
    runs = written_folders(spark, f"{root}/runs")  # names start with a number of fixed length
    if not runs:
        return 0, spark.createDataFrame([], SUMMARY)
    return int(runs[-1].split("-")[0]), spark.read.schema(SUMMARY).parquet(f"{root}/runs/{runs[-1]}")


def refresh_weekly_results(lines: DataFrame, root: str) -> DataFrame:
    """Bring ``root``/results up to date with ``lines``, all finance lines there are now.

    Lines are only ever added; repeated ones count each time. Returns one row per week:
    its new lines, whether it was rebuilt, and its revenue before and after this run.
    """
    spark = lines.sparkSession
    number, before = _last_run(spark, root)
    lines = lines.withColumn("week_start", F.trunc("date_sales", "week")).filter("week_start IS NOT NULL")
    before = before.select("week_start", F.col("lines").alias("_seen"), F.col("revenue_after").alias("revenue_before"))
    weeks = staged(lines.groupBy("week_start").agg(F.count("*").alias("lines")).join(before, "week_start", "left").select(
        "week_start", "lines", (F.col("lines") - F.coalesce("_seen", F.lit(0))).alias("new_lines"),
        F.coalesce("revenue_before", F.lit(0.0)).alias("revenue_before")), "weeks")
    changed = [r.week_start for r in weeks.filter("new_lines > 0").select("week_start").collect()]  # at most the weeks of the calendar
    revenue = spark.createDataFrame([], "week_start date, revenue double")
    if changed:
        dates = F.col("date_sales").between(F.lit(min(changed)), F.lit(max(changed) + dt.timedelta(days=6)))  # reaches the scan
        rows = rollup_lines(lines.filter(dates & F.col("week_start").isin(changed)), "week_start", "organization_id", "sku")
        write_partitions(rows.hint("rebalance", F.col("week_start")), f"{root}/results", ["week_start"])
        revenue = weekly_results(spark, root).filter(F.col("week_start").isin(changed)).groupBy("week_start").agg(
            F.coalesce(F.sum("revenue_spp"), F.lit(0.0)).alias("revenue"))
    summary = weeks.join(revenue, "week_start", "left").select(
        "week_start", "lines", "new_lines", (F.col("new_lines") > 0).alias("rebuilt"), "revenue_before",
        F.coalesce("revenue", "revenue_before").alias("revenue_after"))
    path = f"{root}/runs/{number + 1:09d}-{uuid.uuid4().hex}"
    summary.coalesce(1).write.parquet(path)  # a row per week
    return spark.read.schema(SUMMARY).parquet(path).drop("lines")


def weekly_results(spark: SparkSession, root: str) -> DataFrame:
    """The finance measures of every week, organisation label and product."""
    return spark.read.parquet(f"{root}/results")


def wb_weekly_results_refresh(spark: SparkSession, data_dir: str, root: str | None = None, first_run: dt.datetime = FIRST_RUN) -> DataFrame:
    """Weekly WB results built from the lines loaded before ``first_run`` and then brought up to
    date with all lines; returns what the second run changed, week by week."""
    root = root or f"{checkpoint_root(spark)}/weekly_results/{uuid.uuid4().hex}"
    lines = Tables(spark, data_dir).wb_finance
    refresh_weekly_results(lines.filter(F.col("loaded_at") < F.lit(first_run)), root)
    return refresh_weekly_results(lines, root)
