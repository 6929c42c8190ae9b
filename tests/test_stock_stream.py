"""The streaming daily-stock job converges to the batch table whatever the file
order, batch sizes and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sellerlens.functions.rules import EXCLUDED_WAREHOUSE
from sellerlens.operators import stock
from sellerlens.sources.schemas import SCHEMAS
from sellerlens.sources.tables import read_table
from sellerlens.streaming import stock_stream as ss
from sellerlens.streaming.parts import PartTable
from tests.conftest import data_dir


def _split_files(spark, src, folder, parts=5):
    """Write the snapshot rows as several files, later days first, so rows of a day
    arrive after rows of later days; one day is spread over two files."""
    snaps = read_table(spark, src, "wb_stock_snapshots").withColumn("_d", F.dayofmonth("created_at"))
    paths = []
    for i in range(parts):
        part = snaps.filter(F.pmod(F.col("_d") + F.lit(i), F.lit(parts)) == 0).drop("_d")
        p = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(paths, incoming, idx):
    # Copy one prepared part into the watched folder as a new file.
    for f in os.listdir(paths[idx]):
        if f.endswith(".parquet"):
            with open(os.path.join(paths[idx], f), "rb") as a, open(os.path.join(incoming, f"f{idx}.parquet"), "wb") as b:
                b.write(a.read())


def test_stream_matches_batch_with_restarts(spark, scratch):
    src = data_dir("odd")
    prepared = os.path.join(scratch, "prepared")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    paths = _split_files(spark, src, prepared)
    stream = ss.StockStreamPaths(os.path.join(scratch, "stream"))
    order = [4, 2, 0, 3, 1]
    _move_in(paths, incoming, order[0])
    _move_in(paths, incoming, order[1])
    ss.run_to_end(spark, incoming, stream, max_files_per_trigger=1)
    for i in order[2:]:
        _move_in(paths, incoming, i)
    got = ss.run_to_end(spark, incoming, stream, max_files_per_trigger=2)
    # A rerun with nothing new leaves the table as it is.
    again = ss.run_to_end(spark, incoming, stream)
    want = stock.wb_stock_daily(read_table(spark, src, "wb_stock_snapshots"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def _rows(spark, rows):
    """Made-up snapshots: (created_at, warehouse, units)."""
    full = [(dt.datetime.fromisoformat(at), 1, 12, "b", place, "s", n, n, 0, 0) for at, place, n in rows]
    return spark.createDataFrame(full, SCHEMAS["wb_stock_snapshots"].names).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["wb_stock_snapshots"]])


def test_a_late_row_can_empty_a_day(spark, scratch):
    paths = ss.StockStreamPaths(os.path.join(scratch, "stream"))
    ss.process_batch(spark, paths, _rows(spark, [("2024-03-05T10:00:00", "A", 5)]), 0)
    assert ss.read_daily(spark, paths).count() == 1
    ss.process_batch(spark, paths, _rows(spark, [("2024-03-05T12:00:00", EXCLUDED_WAREHOUSE, 3)]), 1)
    assert ss.read_daily(spark, paths).count() == 0


def test_late_rows_leave_other_days_alone(spark, scratch):
    paths = ss.StockStreamPaths(os.path.join(scratch, "stream"))
    files = lambda day: set(os.listdir(os.path.join(paths.output, f"day={day}")))
    ss.process_batch(spark, paths, _rows(spark, [("2024-03-05T10:00:00", "A", 5), ("2024-03-06T10:00:00", "A", 6)]), 0)
    before = files("2024-03-05"), files("2024-03-06")
    ss.process_batch(spark, paths, _rows(spark, [("2024-03-05T12:00:00", "A", 4)]), 1)
    assert files("2024-03-05") != before[0] and files("2024-03-06") == before[1]
    assert sorted((str(r.day), r.quantity) for r in ss.read_daily(spark, paths).collect()) == [("2024-03-05", 4), ("2024-03-06", 6)]


def test_clock_changes_do_not_move_runs(spark):
    rows = _rows(spark, [("2024-03-31T02:59:00", "A", 7), ("2024-03-31T03:01:00", "A", 5)])
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r.quantity for r in stock.latest_snapshot(rows).collect()] == [5]
        assert [r.quantity for r in stock.wb_stock_daily(rows).collect()] == [5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_history_is_shuffled_once_for_daily_rows_and_for_merging(spark, scratch, monkeypatch):
    paths = ss.StockStreamPaths(os.path.join(scratch, "stream"))
    for n, day in enumerate(["2024-03-05", "2024-03-05", "2024-04-05"]):
        ss.process_batch(spark, paths, _rows(spark, [(f"{day}T10:00:00", "A", 5 + n)]), n)
    history = ss.stock_history(spark, paths)
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    assert shuffles(ss.daily_from_history(history.read())) == 1
    plans, write = [], PartTable._write
    monkeypatch.setattr(PartTable, "_write", lambda self, rows, part: (plans.append(shuffles(rows)), write(self, rows, part)))
    assert ss.merge_closed_months(spark, paths) == ["2024-03-01"] and plans == [1]
    assert [(str(r.month), r.closed, r.daily_rows, r.quantity) for r in ss.history_months(spark, paths).orderBy("month").collect()] == [
        ("2024-03-01", True, 1, 11), ("2024-04-01", False, 1, 7)]
