"""Weekly results after late lines, and effects of price and advertising on demand."""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.operators import drivers
from sellerlens.plans import refresh
from sellerlens.sources.tables import Tables
from tests.conftest import data_dir


def files(root):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/results/week_start=*/*.parquet")}


def results(spark, root):
    rows = refresh.weekly_results(spark, root).select("week_start", "organization_id", "sku", F.round("revenue_spp", 4), F.round("penalty", 4))
    return sorted(rows.collect(), key=str)


def test_late_lines_rebuild_only_their_weeks(spark, scratch, monkeypatch):
    lines = Tables(spark, data_dir("sf0.001")).wb_finance
    early = lines.filter(F.col("loaded_at") < F.lit(dt.datetime(2025, 5, 20)))
    refresh.refresh_weekly_results(early, f"{scratch}/a")
    before = files(f"{scratch}/a")

    # The run stops after its results are written and before it counts as finished.
    with monkeypatch.context() as m:
        m.setattr(refresh, "weekly_results", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_weekly_results(lines, f"{scratch}/a")
    changes = refresh.refresh_weekly_results(lines, f"{scratch}/a").collect()
    after = files(f"{scratch}/a")
    rebuilt = {str(r.week_start) for r in changes if r.rebuilt}
    assert 0 < len(rebuilt) < len(changes)
    week = lambda path: path.split("week_start=")[1].split("/")[0]
    assert {p for p in before if week(p) not in rebuilt} == {p for p in before if after.get(p) == before[p]}
    assert sum(r.new_lines for r in changes) == lines.count() - early.count()

    again = refresh.refresh_weekly_results(lines, f"{scratch}/a").collect()
    assert files(f"{scratch}/a") == after and not any(r.rebuilt or r.new_lines for r in again)
    assert {r.week_start: r.revenue_before for r in again} == {r.week_start: r.revenue_after for r in changes}
    refresh.refresh_weekly_results(lines, f"{scratch}/b")
    assert results(spark, f"{scratch}/a") == results(spark, f"{scratch}/b")
    assert refresh.refresh_weekly_results(lines.limit(0), f"{scratch}/c").count() == 0


SALES = "subcategory string, sku string, date date, price double, ad_cost_sum double, sales_count bigint, return_count bigint"


def by_dummies(rows):
    """Least squares with a column for every product and date."""
    rows = [r for r in {(r[1], r[2]): r for r in rows}.values() if r[3] is not None]
    skus, dates = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    x = np.array([[r[3] / 1000, r[4] / 1000, *[r[1] == s for s in skus], *[r[2] == d for d in dates]] for r in rows], dtype=float)
    y = np.array([r[5] - r[6] for r in rows], dtype=float)
    inverse, free = np.linalg.pinv(x.T @ x), len(rows) - len(skus) - len(dates) - 1
    beta = inverse @ x.T @ y
    errors = np.sqrt(np.diag(inverse)[:2] * ((y - x @ beta) ** 2).sum() / free)
    return len(rows), len(skus), len(dates), *beta[:2], *errors


def made_up_sales(seed, subcategory, skus=12, days=30):
    rng, start = np.random.default_rng(seed), dt.date(2025, 1, 1)
    return [(subcategory, f"{subcategory}{s}", start + dt.timedelta(days=d), float(1000 + 300 * s + rng.integers(-200, 200)), float(rng.integers(0, 900)),
             int(rng.integers(0, 30)), int(rng.integers(0, 4))) for s in range(skus) for d in range(days) if rng.random() > 0.3]


def test_drivers_equal_least_squares_with_dummies(spark):
    a, b = made_up_sales(1, "a"), made_up_sales(2, "b", 3, 60)
    apart = [("c", f"{r[1]}c", r[2], *r[3:]) for r in made_up_sales(3, "x", 4, 20)]  # products that share no day with others
    apart += [("c", f"{r[1]}d", r[2] + dt.timedelta(days=50), *r[3:]) for r in made_up_sales(4, "y", 4, 20)]
    moved = [("d", f"d{r[1]}", r[2], r[3] + 5000 * (r[1] == "a3") + 70 * r[2].day, *r[4:]) for r in a]
    fixed = [("e", f"e{r[1]}", r[2], 999.9, *r[4:]) for r in a]  # a price that never changes
    one = [("f", "f1", dt.date(2025, 1, 1), 10.0, 0.0, 1, 0), ("g", "g1", dt.date(2025, 1, 1), None, 0.0, 1, 0)]
    df = spark.createDataFrame([*a, *a[:20], *b, *apart, *moved, *fixed, *one, (*a[0][:1], "a-none", a[0][2], None, 1.0, 1, 0)], SALES)
    got = {r[0]: tuple(r)[1:] for r in drivers.demand_drivers(df.repartition(5)).collect()}
    assert set(got) == set("abcdef")
    for name, rows in (("a", a), ("b", b), ("c", apart)):
        np.testing.assert_allclose(got[name], by_dummies(rows), rtol=1e-7)
    np.testing.assert_allclose(got["d"], got["a"], rtol=1e-7)
    assert got["e"][3:] == (None,) * 4 and got["f"] == (1, 1, 1, None, None, None, None)
    assert drivers.demand_drivers(df.limit(0)).count() == 0
