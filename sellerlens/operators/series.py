"""Daily demand series over many series at once: series building, row metrics,
stock roll-forward, differences, rolling means and train/test splits.

A series is (series, ds, y). Windows are keyed by series, so work spreads over
as many tasks as there are series; one series (a few hundred days) fits a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(key: str = "series", order: str = "ds"):
    return Window.partitionBy(key).orderBy(order)


def demand_series(sales: DataFrame, key: str = "subcategory") -> DataFrame:
    """Daily net units (sales - returns) per series on a gap-free calendar.

    Rows equal in (date, sku) are copies, so one is kept. Each series runs from its
    first to its last date with rows; dates without rows get 0.
    """
    daily = (
        sales.select("date", "sku", key, "sales_count", "return_count")
        .dropDuplicates(["date", "sku"])
        .groupBy(key, "date")
        .agg(F.sum(F.col("sales_count") - F.col("return_count")).alias("y"))
    )
    span = daily.groupBy(key).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    cal = span.select(F.col(key), F.explode(F.sequence("lo", "hi")).alias("date"))
    return cal.join(daily, [key, "date"], "left").select(
        F.col(key).alias("series"), F.col("date").alias("ds"), F.coalesce("y", F.lit(0).cast("bigint")).alias("y")
    )


def sales_metrics(sales: DataFrame) -> DataFrame:
    """Row-level demand measures. ``price_spp = price * spp`` is the discount amount per
    unit, not the discounted price; the commission rate is ``0.25 - spp``."""
    c = F.col
    swr = c("sales_count") - c("return_count")
    price_spp = c("price") * c("spp")
    return sales.select(
        "date", "sku", swr.alias("sales_with_return"), price_spp.alias("price_spp"),
        (c("price") * c("sales_count")).alias("sales"), (c("price") * c("return_count")).alias("return"),
        (price_spp * c("sales_count")).alias("sales_spp"), (price_spp * c("return_count")).alias("return_spp"),
        (swr * c("price")).alias("revenue"), (swr * price_spp).alias("revenue_spp"),
        (F.lit(0.25) - c("spp")).alias("real_commission"), F.weekofyear("date").alias("week"),
    )


def stock_rollforward(sales: DataFrame) -> DataFrame:
    """Stock per sku and date rolled forward from the first counted level by
    ``orders - sales + returns``, floored at zero.

    With ``S`` the opening level plus the running sum of movements, the floored
    balance is ``S - min(0, running min of S)``: two running windows with one sort,
    no iteration.
    """
    rows = sales.select("sku", "date", "stock", "orders", "sales_count", "return_count").dropDuplicates(["sku", "date"])
    w = Window.partitionBy("sku").orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    delta = F.col("orders") - F.col("sales_count") + F.col("return_count")
    first = F.row_number().over(w) == 1
    step = F.when(first, F.col("stock")).otherwise(delta)
    s = rows.withColumn("_s", F.sum(step).over(run))
    return s.withColumn("balance", F.col("_s") - F.least(F.lit(0), F.min("_s").over(run))).select(
        "sku", "date", F.col("balance").cast("bigint").alias("balance")
    )


def difference(series: DataFrame) -> DataFrame:
    """First difference per series; the first date has none and is dropped."""
    return (
        series.withColumn("dy", F.col("y") - F.lag("y").over(_w()))
        .filter(F.col("dy").isNotNull())
        .select("series", "ds", "dy")
    )


def rolling_mean(series: DataFrame, n: int = 12) -> DataFrame:
    """Trailing mean of the row and the ``n - 1`` before it; NULL until n rows exist."""
    frame = _w().rowsBetween(-(n - 1), 0)
    full = F.count("y").over(frame) == n
    return series.select("series", "ds", F.when(full, F.avg("y").over(frame)).alias("mean"))


def undifference(diffs: DataFrame, base: DataFrame) -> DataFrame:
    """Levels rebuilt from differences: a base level plus the running sum of ``dy``."""
    run = _w().rowsBetween(Window.unboundedPreceding, 0)
    return diffs.join(base, "series").select(
        "series", "ds", (F.col("base") + F.sum("dy").over(run)).cast("bigint").alias("level")
    )


def first_values(series: DataFrame) -> DataFrame:
    """Each series' first value, as ``base``."""
    return series.groupBy("series").agg(F.min_by("y", "ds").alias("base"))


def index_rows(series: DataFrame) -> DataFrame:
    """Add ``i`` (0-based position in ds order) and ``n`` (series length)."""
    return series.withColumn("i", (F.row_number().over(_w()) - 1).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("series"))
    )


def split_fraction(series: DataFrame, frac: float = 0.9, skip: int = 3) -> DataFrame:
    """Roles for a fractional split: 'skip' for the first rows, 'train' up to
    ``floor(frac * n)``, 'test' after."""
    r = index_rows(series)
    cut = F.floor(F.lit(frac) * F.col("n"))
    role = F.when(F.col("i") < skip, "skip").when(F.col("i") < cut, "train").otherwise("test")
    return r.select("series", "ds", "y", "i", role.alias("role"))


def split_last(series: DataFrame, h: int = 48) -> DataFrame:
    """The last ``h`` rows of each series are 'test' with step 1..h; series with at
    most ``h`` rows are left out."""
    r = index_rows(series).filter(F.col("n") > h)
    first_test = F.col("n") - h
    test = F.col("i") >= first_test
    return r.select(
        "series", "ds", "y", F.when(test, "test").otherwise("train").alias("role"),
        F.when(test, F.col("i") - first_test + 1).cast("int").alias("step"),
    )


def horizon(series: DataFrame, h: int = 48) -> DataFrame:
    """Dates to forecast: step 1..h after each series' last date."""
    last = series.groupBy("series").agg(F.max("ds").alias("_last"))
    return last.select(
        "series", F.posexplode(F.sequence(F.lit(1), F.lit(h))).alias("_p", "step"), "_last"
    ).select("series", F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias("ds"))
