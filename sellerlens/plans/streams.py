"""Streaming jobs run to the end of the input that exists now."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sellerlens.session import checkpoint_root
from sellerlens.sources.tables import table_path
from sellerlens.streaming import finance_lines, stock_stream


def _new_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def wb_stock_daily_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the daily WB stock table from the snapshot files as a stream.

    ``root`` keeps the stream's checkpoint, partials and output; pass the same root
    again to resume. Without one, a new folder under the session's checkpoint
    folder is used, so the whole table is read as fresh input.
    """
    root = root or _new_root(spark, "wb_stock_daily_stream")
    source = table_path(data_dir, "wb_stock_snapshots")
    return stock_stream.run_to_end(spark, source, stock_stream.StockStreamPaths(root))


def finance_lines_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land WB finance lines and OZ accruals, each id once; per channel and month: landed
    lines, copies and the amounts of both. Pass the same ``root`` again to go on from there."""
    root = root or _new_root(spark, "finance_lines")
    tables = {"WB": "wb_finance", "OZ": "oz_ledger"}
    wb, oz = (finance_lines.land_lines(spark, table_path(data_dir, tables[s.channel]), f"{root}/{s.channel}", s)
              for s in finance_lines.line_sources())
    return wb.unionByName(oz)


def wb_stock_history_compaction(spark: SparkSession, data_dir: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stock history under ``root`` up to date with the snapshot files, merge its
    closed months and return what each month holds, read back from the merged history."""
    paths = stock_stream.StockStreamPaths(root or _new_root(spark, "wb_stock_history"))
    stock_stream.run_to_end(spark, table_path(data_dir, "wb_stock_snapshots"), paths, max_files_per_trigger)
    stock_stream.merge_closed_months(spark, paths)
    return stock_stream.history_months(spark, paths)
