"""Exponential smoothing of many series at once, in DataFrame functions only.

A series is one row with its training values in date order: one value per day, so it
stays small however many sales there are. Every combination of a grid of weights is run
over it with ``aggregate``, and the best one by its criterion is kept. All forms share one
recursion: the error of each one-step forecast corrects level, trend and season.

Every series gets a fit. Without two full seasons it starts without a trend, and places of
the season without a value start at 0.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z95 = 1.959964
#: Values that set the first level and trend of a fit without seasons.
START_VALUES = 10
_ALPHAS, _BETAS = (0.05, 0.1, 0.2, 0.4, 0.7, 0.95), (0.005, 0.02, 0.1)
#: (form, alpha, beta, gamma, phi, parameters): weights of level, trend and season, damping,
#: and how many numbers the form estimates, its starting values and variance included.
SEASONAL_GRID = [("AA", a, b, g, 1.0, 7) for a, b, g in product((0.02, 0.1, 0.3, 0.6), (0.0, 0.01, 0.05), (0.0, 0.05, 0.2)) if b <= a]
PLAIN_GRID = ([("N", a, 0.0, 0.0, 1.0, 3) for a in _ALPHAS] + [("A", a, b, 0.0, 1.0, 5) for a, b in product(_ALPHAS, _BETAS) if b <= a]
              + [("Ad", a, b, 0.0, p, 6) for a, b, p in product(_ALPHAS, _BETAS, (0.8, 0.9, 0.98)) if b <= a])


def _mean(values: Column) -> Column:
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda s, x: s + x), F.size(values))


def _run(y: Column, w: Column, season: int | None) -> Column:
    """State after all of ``y`` with sums over its one-step errors."""
    span = season or START_VALUES
    level = _mean(F.slice(y, 1, span))
    slope = F.when(F.size(y) >= 2 * span, (_mean(F.slice(y, span + 1, span)) - level) / span).otherwise(0.0)
    places = F.transform(F.sequence(F.lit(0), F.lit(season - 1)), lambda i: F.coalesce(F.get(y, i) - level, F.lit(0.0))) if season \
        else F.array(F.lit(0.0))
    zero = F.lit(0.0)
    start = F.struct(level.alias("level"), F.when(w["form"] == "N", 0.0).otherwise(slope).alias("trend"), places.alias("season"),
                     zero.alias("last"), zero.alias("errors"), zero.alias("squares"), zero.alias("steps"),
                     zero.alias("relative"), zero.alias("logs"))

    def step(s: Column, x: Column) -> Column:
        trend = s["trend"] * w["phi"]
        mean = s["level"] + trend + s["season"][0]
        e = x - mean
        moved = F.concat(F.slice(s["season"], 2, F.size(s["season"])), F.array(s["season"][0] + w["gamma"] * e)) if season else s["season"]
        return F.struct(
            (s["level"] + trend + w["alpha"] * e).alias("level"), (trend + w["beta"] * e).alias("trend"), moved.alias("season"),
            e.alias("last"), (s["errors"] + e).alias("errors"), (s["squares"] + e * e).alias("squares"),
            (s["steps"] + (e - s["last"]) * (e - s["last"])).alias("steps"),
            (s["relative"] + F.try_divide(e, mean) * F.try_divide(e, mean)).alias("relative"),
            (s["logs"] + F.ln(F.when(mean > 0, mean))).alias("logs"))

    return F.aggregate(y, start, step)


def fitted(split: DataFrame, season: int | None = None) -> DataFrame:
    """The best fit per series of ``split`` (series, ds, y, role) over its training rows.

    With ``season``: additive trend and season. Without: the best of no, full and damped
    trend, each with additive and, where values and forecasts are positive, relative errors.
    Columns: series, n, model, bic, aic, w (weights) and s (final state). The least BIC wins.
    """
    grid = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("form", "alpha", "beta", "gamma", "phi", "params"), g)])
                     for g in (SEASONAL_GRID if season else PLAIN_GRID)])
    rows = split.filter(F.col("role") == "train").groupBy("series").agg(
        F.array_sort(F.collect_list(F.struct("ds", F.col("y").cast("double").alias("y")))).alias("rows"))
    y = rows.select("series", F.col("rows.y").alias("y"), F.size("rows").alias("n"))
    runs = y.select("series", "n", F.array_min("y").alias("least"),
                    F.explode(F.transform(grid, lambda w: F.struct(w.alias("w"), _run(F.col("y"), w, season).alias("s")))).alias("run"))
    n = F.col("n")

    def scored(error: str, fit: Column) -> Column:
        name = F.lit("Holt-Winters") if season else F.concat(F.lit(f"ETS({error},"), F.col("run.w.form"), F.lit(",N)"))
        return F.struct((fit + F.ln(n) * F.col("run.w.params")).alias("bic"), (fit + 2 * F.col("run.w.params")).alias("aic"), name.alias("model"))

    tiny = F.lit(1e-12)
    both = [scored("A", n * F.ln(F.greatest(F.col("run.s.squares") / n, tiny)))]
    if not season:
        relative = n * F.ln(F.greatest(F.col("run.s.relative") / n, tiny)) + 2 * F.col("run.s.logs")
        both.append(scored("M", F.when(F.col("least") > 0, relative)))
    tried = runs.select("series", "n", "run", F.explode(F.array(*both)).alias("fit")).filter("fit.bic IS NOT NULL")
    best = tried.groupBy("series").agg(F.min_by(F.struct("n", "fit", "run"), F.struct("fit.bic", "fit.model", "run.w")).alias("b"))
    return best.select("series", "b.n", "b.fit.model", "b.fit.bic", "b.fit.aic", F.col("b.run.w").alias("w"), F.col("b.run.s").alias("s"))


def forecasts(split: DataFrame, fits: DataFrame) -> DataFrame:
    """(series, model, step, ds, y, yhat, lower, upper) for every test row of ``split``.

    The bounds hold 95% of normal errors of the additive form: the variance grows with the
    weight that an error keeps in later steps.
    """
    step, phi = F.col("step"), F.col("w.phi")
    ahead = F.when(phi == 1, step.cast("double")).otherwise(phi * (1 - F.pow(phi, step)) / (1 - phi))
    places = F.size("s.season")
    yhat = F.col("s.level") + ahead * F.col("s.trend") + F.get("s.season", (step - 1) % places)
    kept = F.col("w.alpha") + F.col("w.beta") * ahead + F.when(step % places == 0, F.col("w.gamma")).otherwise(0.0)
    before = Window.partitionBy("series").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    spread = F.coalesce(F.sum(kept * kept).over(before), F.lit(0.0)) + 1
    half = Z95 * F.sqrt(F.col("s.squares") / F.greatest(F.col("n") - 3, F.lit(1)) * spread)
    test = split.filter(F.col("role") == "test").select("series", "step", "ds", F.col("y").cast("double").alias("y"))
    return test.join(fits, "series").select("series", "model", "step", "ds", "y", yhat.alias("yhat"),
                                            (yhat - half).alias("lower"), (yhat + half).alias("upper"))


def summaries(fits: DataFrame) -> DataFrame:
    """Weights, criteria and one-step error diagnostics, one row per fit. A Durbin-Watson
    value near 2 means that neighbouring errors are not correlated."""
    s = F.col("s")
    return fits.select("series", "model", "n", *[F.col(f"w.{k}").alias(k) for k in ("alpha", "beta", "gamma", "phi")],
                       (s["squares"] / F.col("n")).alias("error_variance"), "aic", "bic",
                       (s["errors"] / F.col("n")).alias("error_mean"), F.try_divide(s["steps"], s["squares"]).alias("durbin_watson"))
