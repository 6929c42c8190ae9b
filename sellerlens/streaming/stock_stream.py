"""Keep the daily WB stock table current while snapshot files arrive.

A file stream of snapshot rows feeds ``foreachBatch``. Each micro-batch is reduced to
per-minute partials (see ``operators.stock.snapshot_partials``), which join the stock
history, a table in parts split by month. The days a batch touches are then rebuilt from
the history and replace their partitions of the output table. Late rows for any day are
accepted: they only cause that day to be rebuilt, and a later row can move the day's last
collection run.

``merge_closed_months`` turns the partials of past months into one file set each, while the
stream goes on or between its runs; late rows add new partials, which the next merge takes in.

Exactly once: the stream's checkpoint replays an unfinished batch with the same id and the
same files; a replay rewrites identical partials and rebuilds the same days. Nothing is
kept in executor memory between batches, so a lost executor only costs a task retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlens.operators import stock
from sellerlens.sources.schemas import WB_STOCK_SNAPSHOTS
from sellerlens.streaming.parts import PartTable, file_stream, list_paths

OUTPUT_COLUMNS = ["day", "nm_id", "subject", "organization", "warehouse_name", "quantity", "quantity_full",
                  "in_way_from_client", "in_way_to_client", "effective_stock"]
OUTPUT_SCHEMA = (
    "day date, nm_id bigint, subject string, organization string, warehouse_name string, quantity bigint, "
    "quantity_full bigint, in_way_from_client bigint, in_way_to_client bigint, effective_stock double, emptied boolean"
)
PARTIALS_SCHEMA = (
    "nm_id bigint, minute timestamp_ntz, subject string, organization_id int, warehouse_name string, "
    "quantity bigint, quantity_full bigint, in_way_from_client bigint, "
    f"in_way_to_client bigint, effective_stock {stock.EXACT}, day date, month date"
)


class StockStreamPaths:
    """Where one stream keeps its checkpoint, history and output, under a root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.history = f"{self.root}/history"
        self.output = f"{self.root}/daily"


def _write_partitions(df: DataFrame, path: str, parts: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(*parts).parquet(path))


def _month(day: str = "day"):
    return F.trunc(F.col(day), "month")


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows in ranges of day and product: the one shuffle that runs, sums and files by day or
    month need, since a product's day lies in one range and a day's ranges are neighbours."""
    return rows.repartitionByRange("day", "nm_id")


def _in_order(partials: DataFrame) -> DataFrame:
    """Partials with their month, sorted so that neighbours share most values: files and later
    shuffles of their rows compress better."""
    return partials.withColumn("month", _month()).sortWithinPartitions(
        "month", "day", "subject", "organization_id", "warehouse_name", "minute", "nm_id")


def stock_history(spark: SparkSession, paths: StockStreamPaths) -> PartTable:
    """The per-minute partials of all snapshots that the stream has read."""
    return PartTable(spark, paths.history, PARTIALS_SCHEMA, "month")


def daily_from_history(partials: DataFrame) -> DataFrame:
    """Daily stock rows with their month, from whole months of the history."""
    return stock.daily_from_partials(_by_day(partials)).withColumn("month", _month())


def merge_closed_months(spark: SparkSession, paths: StockStreamPaths) -> list[str]:
    """Merge the partials of every month before the latest one into one file set; returns
    the months that had something to merge. Running it again changes nothing."""
    history = stock_history(spark, paths)
    closed = sorted(history.folders())[:-1]
    return history.merge(closed, lambda rows: _in_order(stock.merge_partials(_by_day(rows))))


def history_months(spark: SparkSession, paths: StockStreamPaths) -> DataFrame:
    """One row per month of the history: whether it is closed, its number of daily stock rows
    and the sums of their units, 0 where there are none."""
    history = stock_history(spark, paths)
    names = sorted(history.folders())
    months = spark.createDataFrame([(m, m != names[-1]) for m in names], "month string, closed boolean").withColumn("month", F.col("month").cast("date"))
    units = ["quantity", "quantity_full", "effective_stock"]
    sums = daily_from_history(history.read()).groupBy("month").agg(F.count("*").alias("daily_rows"), *[F.sum(c).alias(c) for c in units])
    return months.join(sums, "month", "left").fillna(0, ["daily_rows", *units])


def _replace_days(spark: SparkSession, paths: StockStreamPaths, daily: DataFrame, days: list) -> None:
    """Replace the output of ``days`` by the rows of ``daily``."""
    files = f"{paths.output}/day={{{','.join(str(d) for d in days)}}}/*"
    before = list_paths(spark, files)
    _write_partitions(daily, paths.output, ["day"])
    # Files still there belong to days that late rows left without stock: a row with only its day replaces them.
    kept = {p.rsplit("/", 2)[1] for p in set(before).intersection(list_paths(spark, files))}
    emptied = [(d, True) for d in days if f"day={d}" in kept]
    if emptied:
        rows = spark.createDataFrame(emptied, "day date, emptied boolean")
        _write_partitions(rows.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in rows.columns else f.name
                                        for f in daily.schema]), paths.output, ["day"])


def process_batch(spark: SparkSession, paths: StockStreamPaths, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of snapshot rows into the history and the daily table."""
    history = stock_history(spark, paths)
    history.write(_in_order(stock.snapshot_partials(batch)), batch_id)
    months = history.keys_of(batch_id)
    if not months:
        return
    days = [r.day for r in history.read_batch(batch_id).select("day").distinct().collect()]  # at most the days of the calendar
    daily = daily_from_history(history.read(months).filter(F.col("day").isin(days)))
    _replace_days(spark, paths, daily.select(*OUTPUT_COLUMNS, F.lit(None).cast("boolean").alias("emptied")), days)


def start(spark: SparkSession, source: str, paths: StockStreamPaths, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the snapshot files at ``source`` (a folder or one file)."""
    stream = file_stream(spark, source, WB_STOCK_SNAPSHOTS, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, paths, df, bid))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, paths: StockStreamPaths) -> DataFrame:
    """The daily stock table the stream maintains, in its column order."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(paths.output).filter("emptied IS NULL").select(*OUTPUT_COLUMNS)


def run_to_end(spark: SparkSession, source: str, paths: StockStreamPaths,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every snapshot file present now (resuming from the checkpoint) and
    return the daily table."""
    q = start(spark, source, paths, available_now=True, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_daily(spark, paths)
