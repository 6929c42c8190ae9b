"""Stock history merging and finance line landing: late rows, copies, stops at any step."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sellerlens.operators import stock
from sellerlens.sources.schemas import SCHEMAS
from sellerlens.sources.tables import read_table
from sellerlens.streaming import finance_lines as fl
from sellerlens.streaming import stock_stream as ss
from sellerlens.streaming.parts import PartTable
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _unmark(table, part):
    os.remove(os.path.join(table.root, f"part={part}", "_SUCCESS"))


def test_merges_count_only_when_whole_and_never_hide_other_keys(spark, scratch):
    t = PartTable(spark, f"{scratch}/t", "k string, v int", "k")
    rows = lambda *kv: spark.createDataFrame(list(kv), "k string, v int")
    content = lambda: sorted(map(tuple, t.read().collect()))
    t.write(rows(("a", 1), ("b/ c", 2)), 0)
    t.write(rows(("a", 3), ("b/ c", 2)), 1)
    want = [("a", 1), ("a", 3), ("b/ c", 2), ("b/ c", 2)]
    assert t.merge(["a"]) == ["a"] and content() == want
    assert t.merge(["b/ c"]) == ["b/ c"] and content() == want  # same last batch, a merge of its own
    assert {k: len(p) for k, p in t.folders().items()} == {"a": 1, "b/ c": 1} and len(t.superseded()) == 4
    assert t.merge(t.folders()) == []
    t.write(rows(("a", 5)), 2)
    t.merge(["a"])
    _unmark(t, "2m3")  # as if the merge had stopped halfway
    assert content() == sorted([*want, ("a", 5)]) and len(t.folders()["a"]) == 2
    t.merge(["a"])
    assert content() == sorted([*want, ("a", 5)]) and len(t.folders()["a"]) == 1
    t.write(rows(("a", 5)), 2)  # the stream repeats its last batch after the merge
    assert content() == sorted([*want, ("a", 5)])
    assert [r.v for r in t.read(["a", "none"]).orderBy("v").collect()] == [1, 3, 5] and t.read([]).count() == 0


def test_stock_history_survives_merging_while_the_stream_goes_on(spark, scratch, monkeypatch):
    snapshots = read_table(spark, data_dir("odd"), "wb_stock_snapshots")
    incoming, paths = f"{scratch}/incoming", ss.StockStreamPaths(f"{scratch}/stream")
    # Rows are dealt out at random, so every file has late rows for closed months.
    snapshots.withColumn("f", F.pmod(F.xxhash64("barcode", "created_at"), F.lit(5))).write.partitionBy("f").parquet(f"{scratch}/dealt")
    os.makedirs(incoming)

    def arrive(i):
        spark.read.schema(snapshots.schema).parquet(f"{scratch}/dealt/f={i}").write.mode("append").parquet(incoming)

    def check():
        arrived = spark.read.schema(snapshots.schema).parquet(incoming)
        assert _same(ss.daily_from_history(ss.stock_history(spark, paths).read()).select(*ss.OUTPUT_COLUMNS), stock.wb_stock_daily(arrived))
        assert _same(ss.read_daily(spark, paths), stock.wb_stock_daily(arrived))

    arrive(0), arrive(1)
    ss.run_to_end(spark, incoming, paths, max_files_per_trigger=1)
    history = ss.stock_history(spark, paths)
    months = sorted(history.folders())
    assert ss.merge_closed_months(spark, paths) == months[:-1]
    check()
    merged = {m: len(p) for m, p in history.folders().items()}
    assert all(merged[m] == 1 for m in months[:-1]) and merged[months[-1]] > 1
    assert ss.merge_closed_months(spark, paths) == []
    # A batch fails after its history part is written; a merge comes before it is repeated.
    arrive(2)
    with monkeypatch.context() as m:
        m.setattr(ss, "daily_from_history", lambda rows: 1 / 0)
        with pytest.raises(Exception, match="division"):
            ss.run_to_end(spark, incoming, paths)
    ss.merge_closed_months(spark, paths)
    arrive(3), arrive(4)
    ss.run_to_end(spark, incoming, paths)
    check()
    ss.merge_closed_months(spark, paths)
    check()


def _accruals(spark, rows):
    """Made-up accruals: (id, day, amount)."""
    full = [(i, day, "t", "g", None, "o", None, 1, amount) for i, day, amount in rows]
    return spark.createDataFrame(full, SCHEMAS["oz_ledger"])


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_lines_land_once_whatever_stops(spark, scratch, monkeypatch, failing):
    draw = random.Random(failing)
    first = [(i * 700_001, dt.date(2024, draw.randint(1, 4), 5), draw.choice([None, 0.1, -2.35, 7e6])) for i in range(60)]
    rows = first + draw.choices(first, k=40)
    draw.shuffle(rows)
    source = fl.line_sources()[1]
    incoming, root = f"{scratch}/incoming", f"{scratch}/root"
    monkeypatch.setattr(fl, "MERGE_EVERY", 2)
    writes, write = iter(range(failing)), PartTable.write

    def stopping(self, *args):
        if next(writes, None) is None:
            raise OSError("made up for the test: storage is gone")
        write(self, *args)

    for start in range(0, 100, 25):
        _accruals(spark, rows[start:start + 25]).coalesce(2).write.mode("append").parquet(incoming)
        if start == 50:
            with monkeypatch.context() as m:
                m.setattr(PartTable, "write", stopping)
                with pytest.raises(Exception, match="storage is gone"):
                    fl.land_lines(spark, incoming, root, source, 1)
        else:
            got = fl.land_lines(spark, incoming, root, source, draw.choice([1, None]))
    want, n = defaultdict(Counter), Counter(rows)
    for (_, day, amount), k in n.items():
        want[day.replace(day=1)].update(lines=1, copies=k - 1, amount=round(100 * (amount or 0)), copied=round(100 * (k - 1) * (amount or 0)))
    assert {r.month: (r.lines, r.copies, round(100 * r.amount), round(100 * r.copied_amount)) for r in got.collect()} == {
        m: (c["lines"], c["copies"], c["amount"], c["copied"]) for m, c in want.items()}
    landed = fl.LineTables(spark, root, source).lines.read()
    assert landed.count() == 60 and _same(landed.drop("month"), _accruals(spark, first))
