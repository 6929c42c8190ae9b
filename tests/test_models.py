"""Series diagnostics against hand-computed values, and smoothing fits against a plain loop."""

import datetime as dt
import math

import numpy as np
import pytest

from sellerlens.operators import models, regression, smoothing
from sellerlens.operators.series import split_last

DAY = dt.date(2024, 1, 1)


def _frame(spark, series: dict):
    rows = [(name, DAY + dt.timedelta(days=i), float(v)) for name, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "series string, ds date, y double")


def test_mackinnon_p_is_monotone_and_bounded():
    ps = [regression.mackinnon_p(s) for s in np.linspace(-25, 5, 61)]
    assert all(0 <= p <= 1 for p in ps)
    assert all(a <= b + 1e-12 for a, b in zip(ps, ps[1:]))
    # Published 5% and 1% critical values of the test with a constant, for long series.
    assert regression.mackinnon_p(-2.8615) == pytest.approx(0.05, abs=0.002)
    assert regression.mackinnon_p(-3.4304) == pytest.approx(0.01, abs=0.001)


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(1)
    assert regression.adf(np.cumsum(rng.normal(size=400)))[1] > 0.1
    assert regression.adf(rng.normal(size=400))[1] < 0.01


def test_adf_of_very_short_series(spark):
    # By hand for 1, 3, 2, 5: slope -3/2, squared errors 25/6 with one degree of freedom, spread of x 2.
    got = {r.series: r for r in models.adf_test(_frame(spark, {
        "four": [1, 3, 2, 5], "five": [1, 3, 2, 5, 1], "flat": [4] * 9, "three": [1, 3, 2]})).collect()}
    assert got["four"].statistic == pytest.approx(-1.5 / math.sqrt(25 / 12), rel=1e-9)
    assert (got["four"].used_lag, got["four"].n_obs) == (0, 3)
    assert got["five"].statistic is not None and got["five"].n_obs == 4
    assert got["flat"].statistic is None and got["three"].statistic is None


def test_durbin_levinson_matches_yule_walker_solve():
    r = np.array([1.0, 0.6, 0.3, 0.1, -0.05])
    pacf = regression.durbin_levinson(r)
    for k in range(1, len(r)):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert pacf[k] == pytest.approx(np.linalg.solve(R, r[1:k + 1])[-1], abs=1e-12)


def _plain_holt_winters(y, m, h):
    """The same grid in a plain loop: (squared errors, forecasts) of the best weights."""
    best = None
    for _, a, b, g, _, _ in smoothing.SEASONAL_GRID:
        level = np.mean(y[:m])
        trend = (np.mean(y[m:2 * m]) - level) / m
        season, total = [v - level for v in y[:m]], 0.0
        for t, v in enumerate(y):
            e = v - level - trend - season[t % m]
            level, trend, total = level + trend + a * e, trend + b * e, total + e * e
            season[t % m] += g * e
        if best is None or total < best[0]:
            best = total, [level + k * trend + season[(len(y) + k - 1) % m] for k in range(1, h + 1)]
    return best


def test_seasonal_fit_equals_a_plain_loop_and_bounds_cover(spark):
    rng = np.random.default_rng(3)
    t = np.arange(200)
    y = 20 + 0.05 * t + 4 * np.sin(2 * np.pi * t / 24) + rng.normal(size=200)
    split = split_last(_frame(spark, {"a": y}), 48)
    fits = smoothing.fitted(split, 24)
    got = smoothing.forecasts(split, fits).orderBy("step").toPandas()
    squares, want = _plain_holt_winters(y[:152], 24, 48)
    assert fits.first().s.squares == pytest.approx(squares)
    assert np.allclose(got.yhat, want)
    width = (got.upper - got.lower).to_numpy()
    assert np.all(np.diff(width) >= 0) and width[0] > 0
    assert np.mean((got.y >= got.lower) & (got.y <= got.upper)) >= 0.85


def test_form_follows_the_data_and_every_series_gets_forecasts(spark):
    rng = np.random.default_rng(4)
    series = {"trend": 10 + 0.5 * np.arange(200) + rng.normal(scale=0.3, size=200), "noise": rng.normal(size=200),
              "flat": [4] * 60, "one": range(49), "zero": [0] * 70}
    split = split_last(_frame(spark, series), 48)
    for season in (None, 24):
        fits = smoothing.fitted(split, season)
        rows = smoothing.forecasts(split, fits).toPandas()
        assert rows.groupby("series").size().to_dict() == dict.fromkeys(series, 48)
        assert rows.yhat.notna().all() and np.allclose(rows[rows.series == "flat"].yhat, 4)
        if season is None:
            model = {r.series: r.model for r in fits.collect()}
            assert model["trend"] in ("ETS(A,A,N)", "ETS(M,A,N)", "ETS(A,Ad,N)", "ETS(M,Ad,N)") and model["noise"] == "ETS(A,N,N)"
        assert smoothing.summaries(fits).filter("bic IS NULL").isEmpty()
