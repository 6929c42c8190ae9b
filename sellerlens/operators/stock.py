"""Stock snapshots: last collection run per product and day, daily stock,
gap-filled daily calendar, closing and average stock (both channels)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import org_label
from sellerlens.functions.rules import EXCLUDED_WAREHOUSE, TRANSIT_WEIGHT
from sellerlens.periods import STOCK_CALENDAR_START, Period

_RUN_MINUTES = 5
EXACT = "decimal(28,4)"
_QTY = ["quantity", "quantity_full", "in_way_from_client", "in_way_to_client"]


def _same_run(ts, latest):
    """True when ``ts``, on the same day as ``latest``, lies in the same hour and fewer than
    five minute boundaries before it. Hours and minutes are compared as numbers, which no
    clock change of the session's time zone can move."""
    return (F.hour(ts) == F.hour(latest)) & (F.minute(ts) > F.minute(latest) - _RUN_MINUTES)


def latest_snapshot(snapshots: DataFrame, excluded_warehouse: str = EXCLUDED_WAREHOUSE) -> DataFrame:
    """Rows of each product's last collection run of the day.

    For every (nm_id, day) the latest ``created_at`` over all its rows sets the run;
    rows in the same hour and under five minute boundaries before it are kept. The
    excluded warehouse is dropped only afterwards, so it still sets the run time.

    The latest time comes from a partial aggregate joined back on (nm_id, day)
    rather than a window over raw rows: AQE broadcasts the small side when it is
    small, and splits a hot (nm_id, day) partition with its skew-join handling when
    one product dominates, which a window could not do.
    """
    rows = snapshots.withColumn("day", F.to_date("created_at"))
    latest = rows.groupBy("nm_id", "day").agg(F.max("created_at").alias("_latest"))
    return (
        rows.join(latest, ["nm_id", "day"])
        .filter(_same_run(F.col("created_at"), F.col("_latest")))
        .filter(~F.col("warehouse_name").eqNullSafe(F.lit(excluded_warehouse)))
        .select(*snapshots.columns, "day")
    )


def snapshot_partials(snapshots: DataFrame, transit_weight: float = TRANSIT_WEIGHT) -> DataFrame:
    """Pre-aggregate snapshot rows to (nm_id, day, minute, subject, org id, warehouse).

    The last-run test depends only on the minute-truncated timestamp, so sums per
    minute give the same totals as filtering raw rows while shipping one row per
    minute and warehouse instead of one per barcode. Partials of different inputs
    (for example stream batches) can be unioned and summed again.
    """
    # A decimal sum is exact, so partial sums give the same total in any order.
    eff = (F.col("quantity") + F.col("in_way_from_client") + F.lit(Decimal(str(transit_weight))) * F.col("in_way_to_client")).cast(EXACT)
    return (
        snapshots.select(
            "nm_id", "subject", "organization_id", "warehouse_name", *_QTY,
            F.to_date("created_at").alias("day"), F.expr("created_at - make_dt_interval(0, 0, 0, extract(SECOND FROM created_at))").alias("minute"),
            eff.alias("eff"),
        )
        .groupBy(*PARTIAL_KEYS)
        .agg(
            *[F.sum(c).alias(c) for c in _QTY],
            F.sum("eff").cast(EXACT).alias("effective_stock"),
        )
    )


PARTIAL_KEYS = ["nm_id", "day", "minute", "subject", "organization_id", "warehouse_name"]


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials with equal keys (sums of sums)."""
    return partials.groupBy(*PARTIAL_KEYS).agg(
        *[F.sum(c).alias(c) for c in _QTY],
        F.sum("effective_stock").cast(EXACT).alias("effective_stock"),
    )


def daily_from_partials(partials: DataFrame, excluded_warehouse: str = EXCLUDED_WAREHOUSE) -> DataFrame:
    """Daily stock rows from minute partials: keep the minutes of each (nm_id, day)'s
    last run, drop the excluded warehouse, label organisations and sum."""
    w = Window.partitionBy("nm_id", "day")
    kept = (
        partials.withColumn("_latest", F.max("minute").over(w))
        .filter(_same_run(F.col("minute"), F.col("_latest")))
        .filter(~F.col("warehouse_name").eqNullSafe(F.lit(excluded_warehouse)))
    )
    return (
        kept.withColumn("organization", org_label("organization_id"))
        .groupBy("day", "nm_id", "subject", "organization", "warehouse_name")
        .agg(*[F.sum(c).alias(c) for c in _QTY], F.sum("effective_stock").cast("double").alias("effective_stock"))
    )


def wb_stock_daily(
    snapshots: DataFrame,
    excluded_warehouse: str = EXCLUDED_WAREHOUSE,
    transit_weight: float = TRANSIT_WEIGHT,
) -> DataFrame:
    """Daily WB stock per (day, nm_id, subject, organisation label, warehouse) over the
    rows of the day's last collection run.

    ``effective_stock`` adds on-hand, returning and ``transit_weight`` of outbound units.
    Pre-aggregation runs map-side before the only wide shuffle; hash partitioning on
    (nm_id, day) from the run window then already clusters the final group.
    """
    return daily_from_partials(snapshot_partials(snapshots, transit_weight), excluded_warehouse)


def observed_stock(stock_daily: DataFrame) -> DataFrame:
    """Observed stock per (nm_id, day): on-hand plus returning units over all rows."""
    return stock_daily.groupBy("nm_id", "day").agg(
        F.sum(F.col("quantity") + F.col("in_way_from_client")).cast("double").alias("stock")
    )


def interpolate_daily(
    observed: DataFrame,
    key: str,
    through: dt.date,
    start: dt.date = STOCK_CALENDAR_START,
    value: str = "stock",
) -> DataFrame:
    """Gap-filled daily calendar per key from ``start`` through ``through``.

    Linear between observed days, NULL before the first observed day, the last value
    after the last one. Each observed day becomes a segment reaching to the next
    observed day (a ``lead`` over observed rows only) and is expanded with
    ``sequence``, so no window ever runs over the dense calendar. Observed days after
    ``through`` still anchor earlier gaps.
    """
    lo, hi = F.lit(start), F.lit(through)
    w = Window.partitionBy(key).orderBy("day")
    seg = (
        observed.select(key, "day", F.col(value).cast("double").alias("v"))
        .withColumn("next_day", F.lead("day").over(w))
        .withColumn("next_v", F.lead("v").over(w))
        .withColumn("is_first", F.row_number().over(w) == 1)
    )
    seg_start = F.greatest(F.when(F.col("is_first"), lo).otherwise(F.col("day")), lo)
    seg_end = F.least(F.coalesce(F.date_sub("next_day", 1), hi), hi)
    days = F.when(seg_start <= seg_end, F.sequence(seg_start, seg_end)).otherwise(F.array().cast("array<date>"))
    out = seg.select(key, "day", "v", "next_day", "next_v", F.explode(days).alias("d"))
    span = F.datediff("next_day", "day").cast("double")
    interp = F.when(F.col("d") < F.col("day"), F.lit(None).cast("double")).when(
        F.col("next_day").isNull(), F.col("v")
    ).otherwise(F.col("v") + (F.col("next_v") - F.col("v")) * F.datediff("d", "day").cast("double") / span)
    return out.select(
        key,
        F.col("d").alias("day"),
        (F.col("d") == F.col("day")).alias("observed"),
        interp.alias(value),
    )


def stock_segments(observed: DataFrame, key: str, value: str = "stock") -> DataFrame:
    """Each observed day with the next observed day and value of its key: the
    pieces of the gap-filled series (linear up to the next observation, flat after
    the last one)."""
    w = Window.partitionBy(key).orderBy("day")
    return (
        observed.select(key, "day", F.col(value).cast("double").alias("v"))
        .withColumn("next_day", F.lead("day").over(w))
        .withColumn("next_v", F.lead("v").over(w))
    )


def closing_and_average(observed: DataFrame, key: str, period: Period,
                        start: dt.date = STOCK_CALENDAR_START) -> DataFrame:
    """Closing stock on the period's last day and mean daily stock over every
    calendar day of the period, per key, equal to aggregating the gap-filled
    calendar of :func:`interpolate_daily` with ``through = date_to``.

    Each piece is summed in closed form over its overlap with the period (a linear
    piece over k days sums to ``k * (v + slope * mean offset)``), so the dense
    key-by-day calendar is never built. Days before a key's first observation and
    before ``start`` count as 0.
    """
    seg = stock_segments(observed, key)
    day, nxt = F.col("day"), F.col("next_day")
    slope = F.when(nxt.isNotNull(), (F.col("next_v") - F.col("v")) / F.datediff(nxt, day).cast("double")).otherwise(
        F.lit(0.0)
    )
    lo = F.greatest(day, F.lit(period.date_from), F.lit(start))
    hi_ = F.least(F.coalesce(F.date_sub(nxt, 1), F.lit(period.date_to)), F.lit(period.date_to))
    k = F.datediff(hi_, lo) + 1
    mean_offset = (F.datediff(lo, day) + F.datediff(hi_, day)).cast("double") / 2.0
    piece_sum = F.when(k > 0, k.cast("double") * (F.col("v") + slope * mean_offset)).otherwise(F.lit(0.0))
    to = F.lit(period.date_to)
    covers = (day <= to) & (nxt.isNull() | (nxt > to)) & (to >= F.lit(start))
    closing_piece = F.when(covers, F.col("v") + slope * F.datediff(to, day).cast("double"))
    return seg.groupBy(key).agg(
        F.coalesce(F.sum(closing_piece), F.lit(0.0)).alias("closing_stock"),
        (F.sum(piece_sum) / F.lit(float(period.n_days))).alias("average_stock"),
    )


def wb_stock_interpolated(stock_daily: DataFrame, through: dt.date) -> DataFrame:
    """Per-product daily WB stock on the full calendar, gaps filled linearly."""
    return interpolate_daily(observed_stock(stock_daily), "nm_id", through)


def closing_stock(interpolated: DataFrame, key: str, day: dt.date) -> DataFrame:
    """Stock on exactly ``day`` per key; a NULL (not yet observed) value counts as 0."""
    return interpolated.groupBy(key).agg(
        F.coalesce(F.sum(F.when(F.col("day") == F.lit(day), F.col("stock"))), F.lit(0.0)).alias("closing_stock")
    )


def average_stock_calendar(interpolated: DataFrame, key: str, period: Period) -> DataFrame:
    """Mean daily stock per key over every calendar day of the period (NULL as 0)."""
    in_period = F.when(period.contains("day"), F.coalesce(F.col("stock"), F.lit(0.0))).otherwise(F.lit(0.0))
    return interpolated.groupBy(key).agg((F.sum(in_period) / F.lit(float(period.n_days))).alias("average_stock"))


# --- OZ -----------------------------------------------------------------------------


def oz_stock_daily(stock: DataFrame, date_from: dt.date) -> DataFrame:
    """Daily OZ stock per (day, organization_id, article): promised + free + reserved,
    over every snapshot of the day (snapshots are not deduplicated). The day filter
    is on the raw timestamp so the parquet reader can skip row groups."""
    remains = F.col("promised_amount") + F.col("free_to_sell_amount") + F.col("reserved_amount")
    return (
        stock.filter(F.col("created_at") >= F.lit(dt.datetime.combine(date_from, dt.time())))
        .select(F.to_date("created_at").alias("day"), "organization_id", F.col("item_code").alias("article"),
                remains.alias("remains"))
        .groupBy("day", "organization_id", "article")
        .agg(F.sum("remains").alias("remains"))
    )


def oz_closing_stock(stock_daily: DataFrame, day: dt.date) -> DataFrame:
    """OZ stock per article on exactly ``day``, over all organisations."""
    return (
        stock_daily.filter(F.col("day") == F.lit(day))
        .groupBy("article")
        .agg(F.sum("remains").alias("closing_stock"))
    )


def oz_average_stock(stock_daily: DataFrame, period: Period) -> DataFrame:
    """Mean daily OZ stock per article over the observed days of the period only."""
    return (
        stock_daily.filter(period.contains("day"))
        .groupBy("day", "article")
        .agg(F.sum("remains").alias("remains"))
        .groupBy("article")
        .agg(F.avg("remains").alias("average_stock"))
    )
