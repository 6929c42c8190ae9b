"""PACF and ADF queries against NumPy computations on the same series."""

import numpy as np
import pandas as pd
import pytest

from sellerlens.operators import regression
from sellerlens.plans import demand
from tests.conftest import data_dir


def _series(spark, d):
    s = demand.demand_series(spark, d).toPandas().sort_values(["series", "ds"])
    return {k: g["y"].to_numpy(dtype=float) for k, g in s.groupby("series")}


def _acf(x, lags):
    m = x.mean()
    c = x - m
    den = float(c @ c)
    return np.array([1.0] + [float(c[k:] @ c[:-k]) / den for k in range(1, lags + 1)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pacf_matches_yule_walker(spark, folder):
    d = data_dir(folder)
    got = demand.pacf(spark, d).toPandas()
    for name, y in _series(spark, d).items():
        x = np.diff(y)
        rows = got[got.series == name].sort_values("lag")
        lags = min(10, len(x) - 1)
        assert list(rows["lag"]) == list(range(lags + 1))
        if np.all(x == x[0]):
            assert rows["pacf"].isna().all()
            continue
        r = _acf(x, lags)
        for k in range(1, lags + 1):
            R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(R, r[1:k + 1])
            assert rows["pacf"].iloc[k] == pytest.approx(phi[-1], abs=1e-9)
        assert rows["band"].iloc[1] == pytest.approx(1.959964 / np.sqrt(len(x)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adf_query_matches_direct_fit(spark, folder):
    d = data_dir(folder)
    got = demand.adf_test(spark, d).toPandas().set_index("series")
    for name, y in _series(spark, d).items():
        want = regression.adf(y)
        row = got.loc[name]
        if want is None:
            assert pd.isna(row["statistic"])
            continue
        assert row["statistic"] == pytest.approx(want[0], rel=1e-12)
        assert (row["used_lag"], row["n_obs"]) == (want[2], want[3])
        assert row["n_obs"] == len(y) - 1 - row["used_lag"]
