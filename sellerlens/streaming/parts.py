"""Tables that a stream writes in parts, one per batch, and that can be merged meanwhile.

A part is a folder of its own, ``part=<batch number>``, split by a key column. Spark marks
it once it is whole, and a repeated batch replaces its own part only. Merging writes one
more part, ``part=<number>m<merge>``, which stands for everything its keys have up to that batch.
It counts from the moment it is whole, in a single step: a merge that stops halfway leaves
the table as it was, and the stream may add batches all the while. No file is ever taken
away from a reader; :meth:`PartTable.superseded` names the folders that storage may expire.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PART = re.compile(r"/part=(\d+)(?:m(\d+))?(?:/|$)")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` on its file system, whichever that is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the parquet files in the folder ``source``, or of that one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not list_paths(spark, f"{source.rstrip('/')}/*"):  # not a folder
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


class PartTable:
    """Rows of ``schema`` under ``root``, split by the column ``key``, which is part of the
    schema; a key's values are compared as text."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def _write(self, rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy(self.key).parquet(f"{self.root}/part={part}")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write or replace the part of one batch."""
        self._write(rows, str(batch))

    def has(self, batch: int) -> bool:
        """Whether the batch's part is whole."""
        return bool(list_paths(self.spark, f"{self.root}/part={batch}/_SUCCESS"))

    def _folders(self) -> list[tuple[str, int, int, str]]:
        """(key value, batch number, merge number or 0, path) of every folder of a whole part."""
        whole = {p.removesuffix("/_SUCCESS") for p in list_paths(self.spark, f"{self.root}/part=*/_SUCCESS")}
        out = []
        for path in list_paths(self.spark, f"{self.root}/part=*/{self.key}=*"):
            if path.rsplit("/", 1)[0] in whole:
                batch, merge = _PART.search(path).groups()
                out.append((unquote(path.rsplit("=", 1)[1]), int(batch), int(merge or 0), path))
        return out

    def folders(self) -> dict[str, list[str]]:
        """The folders that hold each key's rows now: its last merge and the batches after it."""
        found = self._folders()
        last = {value: (batch, merge) for value, batch, merge, _ in sorted(found) if merge}
        out: dict[str, list[str]] = {}
        for value, batch, merge, path in found:
            upto = last.get(value, (-1, 0))
            if (batch, merge) == upto or (not merge and batch > upto[0]):
                out.setdefault(value, []).append(path)
        return out

    def superseded(self) -> list[str]:
        """Folders whose rows a later merge holds; once no reader started before it, they can go."""
        live = {p for paths in self.folders().values() for p in paths}
        return [path for *_, path in self._folders() if path not in live]

    def keys_of(self, batch: int) -> list[str]:
        """Key values that occur in one batch."""
        return [unquote(p.rsplit("=", 1)[1]) for p in list_paths(self.spark, f"{self.root}/part={batch}/{self.key}=*")]

    def read_batch(self, batch: int) -> DataFrame:
        """The rows of one batch's part."""
        return self._load([f"{self.root}/part={batch}"])

    def _load(self, paths: list[str]) -> DataFrame:
        columns = self.spark.createDataFrame([], self.schema).columns
        return self.spark.read.schema(f"{self.schema}, part string").option("basePath", self.root).parquet(*paths).select(*columns)

    def read(self, keys: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some ``keys``; other keys' files are not even listed."""
        folders = self.folders()
        wanted = folders if keys is None else [k for k in keys if k in folders]
        paths = [p for k in wanted for p in folders[k]]
        return self._load(paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, keys: Iterable[str], combine: Callable[[DataFrame], DataFrame] | None = None) -> list[str]:
        """Merge the folders of each of ``keys`` that has batches no merge holds yet; returns
        those keys. ``combine`` may add up rows of equal identity and leaves each key's rows
        in few partitions; without it, rows are only brought together by key."""
        last, folders = max((batch for _, batch, *_ in self._folders()), default=0), self.folders()
        keys = [k for k in keys if any(not _PART.search(p)[2] for p in folders.get(k, []))]
        if keys:
            merges = [int(_PART.search(p)[2] or 0) for p in list_paths(self.spark, f"{self.root}/part=*")]
            rows = self.read(keys)
            # Partitions near the advised size: large keys are split, small ones share a task.
            rows = combine(rows) if combine else rows.hint("rebalance", F.col(self.key))
            self._write(rows, f"{last}m{max(merges) + 1}")
        return keys
