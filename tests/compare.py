"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from sellerlens.sources.schemas import SCHEMAS
from sellerlens.sources.tables import table_path


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        p = table_path(data_dir, name)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_df, duck_cols, duck_rows, rel: float = 1e-7):
    cols = spark_df.columns
    assert set(cols) == set(duck_cols), f"columns differ: {cols} vs {duck_cols}"
    idx = [duck_cols.index(c) for c in cols]
    left = sorted((tuple(norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(norm(r[i]) for i in idx) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = []
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    bad.append((c, a, b))
            elif x != y:
                bad.append((c, a, b))
    assert not bad, f"{len(bad)} differing values, first: {bad[:3]}"
