"""Row numbers and running sums over one long order, spread over tasks.

A window over a huge group, or over no group at all, sorts it in a single task. Here rows
are cut into sorted ranges first; each range is numbered on its own, and a group that
crosses from one range into the next adds what its earlier ranges held.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.sources.sinks import staged


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], number: str,
             sums: Mapping[str, str] | None = None) -> DataFrame:
    """``rows`` with their place from 1 within ``groups`` (NULL is a group) in ``order``, as the
    long column ``number``, and for each entry of ``sums`` the running sum of its column up to
    and with the row. Rows that ``order`` does not tell apart come in any order, and even a
    group of equal rows is cut up. The ranges are written to the checkpoint folder.
    """
    sums = dict(sums or {})
    tie = F.monotonically_increasing_id()
    keys = [F.col(g).asc_nulls_last() for g in groups]
    ranged = rows.withColumn("_tie", tie).repartitionByRange(*keys, *order, F.col("_tie")).withColumn("_range", F.spark_partition_id())
    ranged = staged(ranged, "ranges")
    inside = Window.partitionBy("_range", *groups).orderBy(*order, "_tie")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({number: F.row_number().over(inside).cast("long"), **{n: F.sum(c).over(upto) for n, c in sums.items()}})
    # Only a group that crosses a border has rows in an earlier range: at most one per range.
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_range", *groups).agg(F.count("*").alias("_n"), *[F.sum(c).alias(f"_sum_{n}") for n, c in sums.items()])
    offsets = parts.select(F.col("_range").alias("_at"), *[F.col(g).alias(f"_group_{g}") for g in groups], F.sum("_n").over(before).alias("_n"),
                           *[F.sum(f"_sum_{n}").over(before).alias(f"_sum_{n}") for n in sums]).filter("_n > 0")
    same = [local["_range"] == offsets["_at"], *[local[g].eqNullSafe(offsets[f"_group_{g}"]) for g in groups]]
    found = local.join(F.broadcast(offsets), same, "left")
    zero = F.lit(0)
    return found.select(*rows.columns, (F.col(number) + F.coalesce("_n", zero)).alias(number),
                        *[F.when(F.col(f"_sum_{n}").isNull(), F.col(n)).otherwise(F.coalesce(n, zero) + F.col(f"_sum_{n}")).alias(n) for n in sums])
