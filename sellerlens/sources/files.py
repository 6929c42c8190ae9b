"""File sources: headered CSV with declared schemas, and spreadsheet exports
(CSV or Parquet) renamed to their target columns and typed without failing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, index_column: bool = False) -> DataFrame:
    """Headered CSV read with a declared schema. ``index_column`` says the file starts
    with an unnamed row-index column (as written by a data-frame library); it is
    read and dropped."""
    if index_column:
        full = T.StructType([T.StructField("_index", T.StringType(), True), *schema.fields])
        return spark.read.schema(full).option("header", True).csv(path).drop("_index")
    return spark.read.schema(schema).option("header", True).csv(path)


def read_sheet_export(spark: SparkSession, path: str, aliases: Mapping[str, str], types: Mapping[str, str],
                      fmt: str = "csv") -> DataFrame:
    """A spreadsheet export as a typed table.

    ``aliases`` maps the sheet's header (often Cyrillic) to column names, ``types``
    gives each target column's type. Cells are read as text and converted with
    ``try_cast``, so a malformed cell becomes NULL instead of failing the load.
    Columns not named in ``aliases`` are dropped.
    """
    reader = spark.read.option("header", True)
    raw = reader.csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    return raw.select(
        *[F.col(f"`{src}`").cast("string").try_cast(types.get(dst, "string")).alias(dst) for src, dst in aliases.items()]
    )
