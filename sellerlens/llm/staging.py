"""Intermediate tables in the session's shared checkpoint folder: they cut lineage,
so a lost executor costs a re-read and not a recomputation of earlier steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sellerlens.session import checkpoint_root


def new_folder(spark, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the checkpoint storage and return the table read back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
