"""The command-line stream entry updates the daily stock table from the landed files."""

import os
import subprocess
import sys

from sellerlens.operators import stock
from sellerlens.sources.tables import read_table
from sellerlens.streaming import stock_stream
from tests.conftest import data_dir


def test_stream_command(spark, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(stock.__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]))
    stream_root = os.path.join(scratch, "stream")
    out = subprocess.run([sys.executable, "-m", "sellerlens", "stream", "--data", data_dir("sf0.001"),
                          "--root", stream_root], env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    want = stock.wb_stock_daily(read_table(spark, data_dir("sf0.001"), "wb_stock_snapshots")).count()
    assert f"daily stock rows: {want}" in out.stdout
    assert stock_stream.read_daily(spark, stock_stream.StockStreamPaths(stream_root)).count() == want
