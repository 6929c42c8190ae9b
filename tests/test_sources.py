"""File sources and small generic operators."""

import os

from pyspark.sql import types as T

from sellerlens.operators.common import normalize_key, sort_rows, top_k
from sellerlens.periods import Period
from sellerlens.sources.files import read_csv, read_sheet_export
from sellerlens.sources.sinks import write_csv


def test_csv_round_trip_with_index_column(spark, scratch):
    path = os.path.join(scratch, "apps.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",APPLICATID,SCORE\n0,10,555\n1,11,\n")
    schema = T.StructType([T.StructField("APPLICATID", T.LongType()), T.StructField("SCORE", T.IntegerType())])
    df = read_csv(spark, path, schema, index_column=True)
    assert [tuple(r) for r in df.orderBy("APPLICATID").collect()] == [(10, 555), (11, None)]
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    back = read_csv(spark, out, schema)
    assert back.count() == 2


def test_sheet_export_renames_and_types_without_failing(spark, scratch):
    path = os.path.join(scratch, "costs.csv")
    # A made-up cost sheet with Cyrillic headers and one malformed number.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Артикул продавца,Себестоимость,Артикул озон\nA-1,1200.5,15001\nA-2,н/д,15002\n")
    df = read_sheet_export(spark, path, {"Артикул продавца": "seller_article", "Себестоимость": "cost",
                                         "Артикул озон": "oz_sku"}, {"cost": "double", "oz_sku": "bigint"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("A-1", 1200.5, 15001), ("A-2", None, 15002)]


def test_keys_sorting_and_top_k(spark):
    df = spark.createDataFrame([("1", 2.0), ("123.0", None), (" x ", 5.0), ("b", 5.0)], "k string, v double")
    assert [r.n for r in df.select(normalize_key("k").alias("n")).collect()] == ["1", "123", "x", "b"]
    assert [r.v for r in sort_rows(df, ["v"], [True]).collect()] == [5.0, 5.0, 2.0, None]
    assert [r.k for r in top_k(df, "v", 2, "k").collect()] == [" x ", "b"]
    p = Period.of("2024-01-01", "2024-01-31")
    inside = spark.createDataFrame([("2024-01-02", "2024-01-09"), ("2023-12-30", "2024-01-05")], "s string, e string")
    assert inside.filter(p.within(inside.s.cast("date"), inside.e.cast("date"))).count() == 1
