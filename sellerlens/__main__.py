"""Command line: ``python -m sellerlens publish|stream ...`` (or through spark-submit).

publish  compute the current period's channel reports and checks, both periods'
         summaries and their comparison, and write them as partitioned tables
stream   fold the snapshot files present now into the daily stock table kept
         under a stream folder (rerun with the same folder to continue)
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from sellerlens.periods import CURRENT, PAST, Period
from sellerlens.plans import publish
from sellerlens.sources.tables import table_path
from sellerlens.streaming import stock_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sellerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("publish", help="write period reports as partitioned tables")
    p.add_argument("--data", required=True, help="folder of landed tables")
    p.add_argument("--out", required=True, help="folder of published tables")
    p.add_argument("--from", dest="date_from", default=CURRENT.date_from.isoformat())
    p.add_argument("--to", dest="date_to", default=CURRENT.date_to.isoformat())
    p.add_argument("--past-from", default=PAST.date_from.isoformat())
    p.add_argument("--past-to", default=PAST.date_to.isoformat())
    s = sub.add_parser("stream", help="update the daily stock table from snapshot files")
    s.add_argument("--data", required=True, help="folder of landed tables, or of snapshot files")
    s.add_argument("--root", required=True, help="folder for the stream's checkpoint, partials and output")
    s.add_argument("--max-files", type=int, default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sellerlens-{args.command}").getOrCreate()
    if args.command == "publish":
        current = Period.of(args.date_from, args.date_to)
        past = Period.of(args.past_from, args.past_to)
        n = publish.publish_reports(spark, args.data, args.out, current, past).count()
        print(f"published {current.label} with comparison to {past.label}: {n} comparison rows")
    else:
        source = table_path(args.data, "wb_stock_snapshots")
        if not os.path.exists(source):
            source = args.data
        daily = stock_stream.run_to_end(spark, source, stock_stream.StockStreamPaths(args.root), args.max_files)
        print(f"daily stock rows: {daily.count()}")


if __name__ == "__main__":
    main()
