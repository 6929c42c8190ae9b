"""Table sinks: period partitions replaced in place, whole-table overwrites, CSV."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.periods import Period
from sellerlens.session import checkpoint_root


def overwrite_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a folder of its own below the checkpoint folder and read back:
    for rows that a job needs several times, and so that a lost executor costs a re-read."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stamp_period(df: DataFrame, period: Period, run_date: dt.date | None = None) -> DataFrame:
    """Add the period bounds, a period partition key and the run date to every row."""
    return df.withColumns(
        {
            "period": F.lit(period.label),
            "period_from": F.lit(period.date_from),
            "period_to": F.lit(period.date_to),
            "run_date": F.lit(run_date) if run_date else F.current_date(),
        }
    )


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it
    holds (dynamic partition overwrite); other periods and channels stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_report(df: DataFrame, path: str, period: Period, channel_column: bool = True,
                 run_date: dt.date | None = None) -> None:
    """Publish a report for one period to a table partitioned by period (and channel)."""
    parts = ["period", "channel"] if channel_column else ["period"]
    write_partitions(stamp_period(df, period, run_date), path, parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that a finished write has marked as whole."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV export."""
    df.write.mode("overwrite").option("header", True).csv(path)
