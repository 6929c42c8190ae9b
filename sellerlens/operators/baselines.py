"""Baseline forecasts and hold-out error metrics, expressed as joins and
aggregates so they scale with the number of series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.operators.series import horizon, index_rows


def forecast_last(series: DataFrame, h: int = 48) -> DataFrame:
    """Repeat each series' last value over the horizon."""
    last = series.groupBy("series").agg(F.max_by("y", "ds").cast("double").alias("yhat"))
    return horizon(series, h).join(last, "series").select("series", "step", "ds", "yhat")


def forecast_mean(series: DataFrame, h: int = 48, window: int = 48) -> DataFrame:
    """The mean of each series' last ``window`` values, repeated over the horizon."""
    w = Window.partitionBy("series").orderBy(F.col("ds").desc())
    tail = series.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= window)
    m = tail.groupBy("series").agg(F.avg("y").alias("yhat"))
    return horizon(series, h).join(m, "series").select("series", "step", "ds", "yhat")


def forecast_seasonal(series: DataFrame, h: int = 48, period: int = 24) -> DataFrame:
    """Repeat the last full season: step s gets the value at ``n - period + (s-1) mod period``;
    series shorter than a season get no rows."""
    r = index_rows(series).filter(F.col("n") >= period)
    season = r.filter(F.col("i") >= F.col("n") - period).select(
        "series", (F.col("i") - (F.col("n") - period)).alias("pos"), F.col("y").cast("double").alias("yhat")
    )
    hz = horizon(r.select("series", "ds", "y"), h).withColumn("pos", (F.col("step") - 1) % period)
    return hz.join(season, ["series", "pos"]).select("series", "step", "ds", "yhat")


def forecast_errors(pairs: DataFrame, keys=("series", "model")) -> DataFrame:
    """MAE, root of MAE (not an RMSE), MAPE over non-zero actuals with the count of
    zero actuals left out, and MAPE with the forecast as denominator."""
    err = F.abs(F.col("y") - F.col("yhat"))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        F.sqrt(F.avg(err)).alias("rmae"),
        (F.lit(100.0) * F.avg(F.when(F.col("y") != 0, err / F.abs(F.col("y"))))).alias("mape"),
        F.count_if(F.col("y") == 0).alias("zero_actuals"),
        (F.lit(100.0) * F.avg(F.when(F.col("yhat") != 0, err / F.abs(F.col("yhat"))))).alias("mape_on_forecast"),
    )


def baseline_forecasts(split: DataFrame, h: int = 48, window: int = 48, period: int = 24) -> DataFrame:
    """Naive, window-mean and seasonal-naive forecasts from the training rows of a
    split, as (series, model, step, yhat)."""
    train = split.filter(F.col("role") == "train").select("series", "ds", "y")
    parts = [
        forecast_last(train, h).withColumn("model", F.lit("naive")),
        forecast_mean(train, h, window).withColumn("model", F.lit("mean")),
        forecast_seasonal(train, h, period).withColumn("model", F.lit("seasonal")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series", "model", "step", "yhat")


def score_on_test(split: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Errors per (series, model): step s of a forecast predicts the test row with step s."""
    test = split.filter(F.col("role") == "test").select("series", "step", F.col("y").cast("double").alias("y"))
    return forecast_errors(test.join(forecasts, ["series", "step"]))
