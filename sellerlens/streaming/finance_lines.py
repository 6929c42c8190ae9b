"""Land marketplace finance lines as they arrive, each once, in the month it belongs to.

Lines come late and repeatedly, and a copy can arrive at any time after the first. Each
micro-batch drops copies within itself and lines whose id an earlier batch has landed. Ids
are kept in a table of their own, in buckets that hold runs of neighbouring ids, so a batch
reads the buckets it touches and not all ids ever seen; there is no time limit and no state
in executor memory.

Exactly once: a batch writes its landed lines, then their ids, then its monthly totals. A
batch that is repeated after a stop keeps the steps that were whole and redoes the others
from the same files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.sources.schemas import OZ_LEDGER, WB_FINANCE
from sellerlens.streaming.parts import PartTable, file_stream

ID_BUCKETS, IDS_IN_A_ROW = 256, 1 << 20
#: Amounts are summed exactly, so totals do not depend on batches or order.
EXACT = "decimal(38,8)"
#: Parts of the id table and the totals after which they are merged.
MERGE_EVERY = 50


@dataclass(frozen=True)
class LineSource:
    """A channel's lines: their id and date columns and the amount that is summed."""

    channel: str
    schema: T.StructType
    id: str
    date: str
    amount: Column


def line_sources() -> list[LineSource]:
    return [
        LineSource("WB", WB_FINANCE, "rrd_id", "date_sales", F.col("sales_spp") - F.col("return_spp")),
        LineSource("OZ", OZ_LEDGER, "operation_id", "accrual_date", F.col("amount")),
    ]


class LineTables:
    """What one channel's stream keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str, source: LineSource):
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema)
        self.checkpoint = f"{root}/checkpoint"
        self.lines = PartTable(spark, f"{root}/lines", f"{fields}, month date", "month")
        self.ids = PartTable(spark, f"{root}/ids", "id bigint, bucket int", "bucket")
        self.totals = PartTable(
            spark, f"{root}/totals", f"month date, lines bigint, amount {EXACT}, copies bigint, copied_amount {EXACT}, channel string", "channel")


def _bucket(line_id: Column) -> Column:
    return F.pmod(F.floor(line_id / IDS_IN_A_ROW), F.lit(ID_BUCKETS)).cast("int")


def land_batch(tables: LineTables, source: LineSource, batch: DataFrame, number: int) -> None:
    """Land one micro-batch; repeating it changes nothing."""
    rows = batch.withColumn("month", F.trunc(source.date, "month"))
    if not tables.ids.has(number):
        seen = tables.ids.read(str(r[0]) for r in rows.select(_bucket(F.col(source.id))).distinct().collect())  # at most ID_BUCKETS
        new = rows.dropDuplicates([source.id]).join(seen.select(F.col("id").alias(source.id)), source.id, "left_anti")
        tables.lines.write(new, number)
        landed = tables.lines.read_batch(number)
        tables.ids.write(landed.select(F.col(source.id).alias("id"), _bucket(F.col(source.id)).alias("bucket")).hint("rebalance", F.col("bucket")), number)
    amount = F.coalesce(source.amount, F.lit(0.0)).cast(EXACT)
    count = lambda df, sign: df.select("month", F.lit(sign).alias("landed"), amount.alias("a"))
    both = count(rows, 0).unionByName(count(tables.lines.read_batch(number), 1)).groupBy("month").agg(
        F.sum("landed").alias("lines"), F.coalesce(F.sum(F.when(F.col("landed") == 1, F.col("a"))), F.lit(0)).cast(EXACT).alias("amount"),
        F.count(F.when(F.col("landed") == 0, 1)).alias("rows"), F.coalesce(F.sum(F.when(F.col("landed") == 0, F.col("a"))), F.lit(0)).cast(EXACT).alias("all"))
    tables.totals.write(both.select("month", "lines", "amount", (F.col("rows") - F.col("lines")).alias("copies"),
                                    (F.col("all") - F.col("amount")).cast(EXACT).alias("copied_amount"), F.lit(source.channel).alias("channel")), number)
    if number % MERGE_EVERY == MERGE_EVERY - 1:
        tables.ids.merge(tables.ids.folders())
        tables.totals.merge(tables.totals.folders(), _summed)


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("month", "channel").agg(*[F.sum(c).cast(t).alias(c) for c, t in (
        ("lines", "bigint"), ("amount", EXACT), ("copies", "bigint"), ("copied_amount", EXACT))])


def land_lines(spark: SparkSession, path: str, root: str, source: LineSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land all files at ``path`` that the stream under ``root`` has not read yet; returns the
    channel's monthly totals over everything landed so far."""
    tables = LineTables(spark, root, source)
    stream = file_stream(spark, path, source.schema, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(lambda df, number: land_batch(tables, source, df, number)).option(
        "checkpointLocation", tables.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return _summed(tables.totals.read()).select(
        "channel", "month", "lines", "copies", F.col("amount").cast("double").alias("amount"), F.col("copied_amount").cast("double").alias("copied_amount"))
