"""Demand forecasting jobs over every series of the daily sales panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import baselines, drivers, models, series as S, smoothing
from sellerlens.sources.tables import Tables

HOLDOUT = 48
SEASON = 24


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.demand_series(Tables(spark, data_dir).daily_sales)


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net units per subcategory on a gap-free calendar."""
    return _series(spark, data_dir)


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level derived demand measures."""
    return S.sales_metrics(Tables(spark, data_dir).daily_sales)


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How price and advertising move daily net units, per subcategory."""
    return drivers.demand_drivers(Tables(spark, data_dir).daily_sales)


def stock_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product stock rolled forward by daily movements, floored at zero."""
    return S.stock_rollforward(Tables(spark, data_dir).daily_sales)


def series_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """First difference of every demand series."""
    return S.difference(_series(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Trailing n-day mean of every demand series."""
    return S.rolling_mean(_series(spark, data_dir), n)


def undifference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels rebuilt from first differences plus each series' first value."""
    s = _series(spark, data_dir)
    return S.undifference(S.difference(s), S.first_values(s))


def split_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip / train / test roles of the 90/10 split that drops the first three rows."""
    return S.split_fraction(_series(spark, data_dir))


def split_last(spark: SparkSession, data_dir: str, h: int = HOLDOUT) -> DataFrame:
    """Train / test roles with the last h rows as the test set."""
    return S.split_last(_series(spark, data_dir), h)


def forecast_horizon(spark: SparkSession, data_dir: str, h: int = HOLDOUT) -> DataFrame:
    """Daily dates to forecast after each series ends."""
    return S.horizon(_series(spark, data_dir), h)


def forecast_last(spark: SparkSession, data_dir: str, h: int = HOLDOUT) -> DataFrame:
    """Naive forecast: the last value repeated."""
    return baselines.forecast_last(_series(spark, data_dir), h)


def forecast_mean(spark: SparkSession, data_dir: str, h: int = HOLDOUT, window: int = 48) -> DataFrame:
    """Mean of the last window values, repeated."""
    return baselines.forecast_mean(_series(spark, data_dir), h, window)


def forecast_seasonal(spark: SparkSession, data_dir: str, h: int = HOLDOUT, period: int = SEASON) -> DataFrame:
    """Seasonal naive forecast: the last full season repeated."""
    return baselines.forecast_seasonal(_series(spark, data_dir), h, period)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, mean and seasonal-naive forecasts scored on each series' last 48 days."""
    split = S.split_last(_series(spark, data_dir), HOLDOUT)
    return baselines.score_on_test(split, baselines.baseline_forecasts(split, HOLDOUT, 48, SEASON))


def acf(spark: SparkSession, data_dir: str, lags: int = 10) -> DataFrame:
    """Autocorrelation of every differenced series with Bartlett bands."""
    return models.acf(S.difference(_series(spark, data_dir)), lags)


def pacf(spark: SparkSession, data_dir: str, lags: int = 10) -> DataFrame:
    """Yule-Walker partial autocorrelation of every differenced series."""
    d = S.difference(_series(spark, data_dir))
    n = d.groupBy("series").agg(F.count(F.lit(1)).alias("n"))
    return models.pacf(models.acf(d, lags), n)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF unit-root test with a constant for every series."""
    return models.adf_test(_series(spark, data_dir))


def holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend and 24-day season with fitted weights, forecasting each series' last 48 days."""
    split = S.split_last(_series(spark, data_dir), HOLDOUT)
    return smoothing.forecasts(split, smoothing.fitted(split, SEASON)).drop("lower", "upper")


def auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error, trend and damping form with the least BIC per series, forecasting its last 48 days."""
    split = S.split_last(_series(spark, data_dir), HOLDOUT)
    return smoothing.forecasts(split, smoothing.fitted(split)).drop("lower", "upper")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive smoothing with a 24-day season: 48-day mean forecast with 95% bounds."""
    split = S.split_last(_series(spark, data_dir), HOLDOUT)
    return smoothing.forecasts(split, smoothing.fitted(split, SEASON))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, information criteria and error diagnostics of both smoothing fits per series."""
    split = S.split_last(_series(spark, data_dir), HOLDOUT)
    return smoothing.summaries(smoothing.fitted(split, SEASON)).unionByName(smoothing.summaries(smoothing.fitted(split)))


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, mean, seasonal naive, Holt-Winters and automatic ETS scored on the same
    48-day hold-out of every series."""
    split = S.split_last(_series(spark, data_dir), HOLDOUT)
    parts = [baselines.baseline_forecasts(split, HOLDOUT, 48, SEASON)]
    for name, season in (("holt_winters", SEASON), ("auto_ets", None)):
        found = smoothing.forecasts(split, smoothing.fitted(split, season))
        parts.append(found.select("series", F.lit(name).alias("model"), "step", "yhat"))
    return baselines.score_on_test(split, parts[0].unionByName(parts[1]).unionByName(parts[2]))
