"""Per-series diagnostics: autocorrelation in DataFrame functions, partial autocorrelation
and the unit-root test as grouped-map jobs over one short series at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.operators import regression as fit
from sellerlens.session import ship_package

Z95 = fit.Z95


def acf(diffs: DataFrame, lags: int = 10, value: str = "dy") -> DataFrame:
    """Autocorrelation for lags 0..``lags`` with Bartlett 95% half-widths.

    Whole-series mean and denominator; lag products come from ``lag`` windows keyed
    by series and are summed in one aggregate. Lags beyond n - 1 are left out; a
    constant series gets NULLs.
    """
    w = Window.partitionBy("series").orderBy("ds")
    x = diffs.withColumn("_xc", F.col(value) - F.avg(value).over(Window.partitionBy("series")))
    for k in range(1, lags + 1):
        x = x.withColumn(f"_l{k}", F.lag("_xc", k).over(w))
    sums = x.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_xc") * F.col("_xc")).alias("_d"),
        *[F.sum(F.col("_xc") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, lags + 1)],
    )
    r = F.array(F.lit(1.0), *[F.try_divide(F.col(f"_s{k}"), F.col("_d")) for k in range(1, lags + 1)])
    long = sums.select("series", "n", "_d", F.posexplode(r).alias("lag", "acf")).filter(F.col("lag") <= F.col("n") - 1)
    long = long.withColumn("acf", F.when(F.col("_d") > 0, F.col("acf")))
    prev = Window.partitionBy("series").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(prev), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(F.lit(Z95) * F.sqrt((1 + 2 * sq) / F.col("n")))
    return long.select("series", F.col("lag").cast("int").alias("lag"), "acf",
                       F.when(F.col("acf").isNotNull(), band).alias("band"))


def pacf(acf_rows: DataFrame, n_rows: DataFrame) -> DataFrame:
    """Partial autocorrelation from each series' acf by the Durbin-Levinson recursion,
    with the 95% half-width ``1.96 / sqrt(n)``. The groups are the (at most 11) acf
    rows of one series, so the grouped map moves almost nothing."""
    rows = acf_rows.join(n_rows, "series")

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        n = float(pdf["n"].iloc[0])
        if np.any(np.isnan(r)):
            vals = np.full(len(r), np.nan)
        else:
            vals = fit.durbin_levinson(r)
        band = np.where(pdf["lag"].to_numpy() == 0, 0.0, Z95 / math.sqrt(n))
        band = np.where(np.isnan(vals), np.nan, band)
        return pd.DataFrame({"series": pdf["series"], "lag": pdf["lag"].astype("int32"), "pacf": vals, "band": band})

    ship_package(rows.sparkSession)
    return rows.groupBy("series").applyInPandas(one, "series string, lag int, pacf double, band double")


def _series_values(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values("ds")["y"].to_numpy(dtype=float)


def adf_test(series: DataFrame) -> DataFrame:
    """ADF unit-root test with a constant per series: statistic, p-value, lag, rows."""

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        r = fit.adf(_series_values(pdf))
        s = pdf["series"].iloc[0]
        if r is None:
            return pd.DataFrame({"series": [s], "statistic": [None], "p_value": [None], "used_lag": [None],
                                 "n_obs": [None]}).astype({"statistic": float, "p_value": float})
        return pd.DataFrame({"series": [s], "statistic": [r[0]], "p_value": [r[1]], "used_lag": [r[2]],
                             "n_obs": [r[3]]})

    ship_package(series.sparkSession)
    return series.select("series", "ds", "y").groupBy("series").applyInPandas(
        one, "series string, statistic double, p_value double, used_lag int, n_obs bigint"
    )
