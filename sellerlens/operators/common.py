"""Small generic operators: ordering with NULLs last, top-k with a tie-breaker,
stacking frames, key normalisation and date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str], descending: Sequence[bool] | None = None) -> DataFrame:
    """Sort by several keys with NULLs last in either direction."""
    descending = descending or [False] * len(keys)
    order = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last() for k, d in zip(keys, descending)]
    return df.orderBy(*order)


def top_k(df: DataFrame, by: str, k: int, tie_breaker: str, threshold: float | None = None,
          descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``by`` (optionally past ``threshold``), ties broken by
    ``tie_breaker``; planned as a bounded top-k, not a full sort."""
    rows = df
    if threshold is not None:
        rows = rows.filter(F.col(by) > threshold if descending else F.col(by) < threshold)
    key = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return rows.orderBy(key, F.col(tie_breaker)).limit(k)


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Append frames by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def normalize_key(c: Column | str) -> Column:
    """A numeric or text key as trimmed text; a whole number written with a decimal point
    loses it, so ``123.0`` becomes ``"123"``, while ``123.5`` and ``007`` stay."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c.cast("string"), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(text, r"^(-?\d+)\.0*$", "$1")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Date, hour, ISO week and month of a timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return {"date": F.to_date(c), "hour": F.hour(c), "week": F.weekofyear(c), "month": F.month(c)}
