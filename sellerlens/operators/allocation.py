"""Cost allocation: weekly fee invoices to day rates, the as-of week lookup,
stock-share allocation with its unallocated remainder, penalty spreading and
pool reallocation.

Totals that every row needs (grand totals, per-organisation totals) are computed
with an aggregate and joined back, never with a window over an empty or
low-cardinality partition, which would put all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import share
from sellerlens.periods import Period

_FEES = ("transit", "intake", "storage")
_ONE = "_one_row"


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting it is
    bounded; the equi-join on a constant key keeps ``df`` where it is, no shuffle.
    """
    return df.withColumn(_ONE, F.lit(1)).join(
        F.broadcast(scalars.withColumn(_ONE, F.lit(1))), on=_ONE, how="left"
    ).drop(_ONE)


def daily_fee_rates(weekly_fees: DataFrame, days_per_week: int = 7) -> DataFrame:
    """Transit, intake and storage per day by (week_start, organisation): weekly sums
    divided by seven whatever ``week_end`` says; missing amounts count as 0."""
    return weekly_fees.groupBy("week_start", "organization").agg(
        *[
            (F.coalesce(F.sum(c), F.lit(0.0)) / F.lit(float(days_per_week))).alias(f"{c}_day")
            for c in _FEES
        ]
    )


def fee_week_lookup(weekly_fees: DataFrame, period: Period) -> DataFrame:
    """For each day of the period, the latest week start on or before it, across all
    organisations, with no tolerance (a backward as-of lookup).

    Distinct week starts become intervals ``[start, next start)`` with a ``lead``, the
    intervals are expanded to days and the period's days are equi-joined to them. The
    start list holds one row per calendar week, so its size is bounded by the calendar,
    not by the data.
    """
    days = period_days(weekly_fees.sparkSession, period)
    starts = weekly_fees.select("week_start").where(F.col("week_start").isNotNull()).distinct()
    w = Window.orderBy("week_start")
    intervals = starts.withColumn("next_start", F.lead("week_start").over(w))
    lo = F.greatest(F.col("week_start"), period.lo())
    hi = F.least(F.coalesce(F.date_sub("next_start", 1), period.hi()), period.hi())
    spans = intervals.select(
        F.col("week_start").alias("fee_week_start"),
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))).alias("day"),
    )
    return days.join(F.broadcast(spans), on="day", how="left").select("day", "fee_week_start")


def period_days(spark, period: Period) -> DataFrame:
    """One row per calendar day of the period."""
    return spark.range(1).select(F.explode(F.sequence(period.lo(), period.hi())).alias("day"))


def _day_rates(weekly_fees: DataFrame, period: Period) -> DataFrame:
    """Rates in force per (day, organisation) over the period: as-of week, then rates."""
    rates = daily_fee_rates(weekly_fees)
    lookup = fee_week_lookup(weekly_fees, period)
    return lookup.join(rates, (lookup.fee_week_start == rates.week_start), "inner").select(
        "day", "organization", *[f"{c}_day" for c in _FEES]
    )


def allocation_rows(observed_org: DataFrame, weekly_fees: DataFrame, period: Period) -> DataFrame:
    """Per observed (day, nm_id, organisation) row of the period: its share of the
    organisation's stock that day times the day's rates.

    Day totals per organisation come from an aggregate joined back; organisation
    labels are the five mapped accounts, so that table has at most five rows per day
    and is broadcast. The day-rate table is keyed by the invoices' own organisation
    text, whose size is not fixed by construction, so its join is left to AQE, which
    broadcasts it only when its measured size is under the threshold and sort-merges
    otherwise.
    """
    obs = observed_org.filter(period.contains("day") & F.col("organization").isNotNull())
    totals = obs.groupBy("day", "organization").agg(F.sum("stock").alias("org_day_stock"))
    rates = _day_rates(weekly_fees, period)
    joined = obs.join(F.broadcast(totals), ["day", "organization"], "inner").join(
        rates, ["day", "organization"], "inner"
    )
    s = share(F.col("stock"), F.col("org_day_stock"))
    return joined.select(
        "day", "nm_id", "organization", *[(s * F.col(f"{c}_day")).alias(c) for c in _FEES]
    )


def fee_allocation(observed_org: DataFrame, products: DataFrame, weekly_fees: DataFrame, period: Period) -> DataFrame:
    """Transit, intake and storage allocated to each product over the period; every
    product of ``products`` appears, with 0 when nothing was allocated."""
    alloc = allocation_rows(observed_org, weekly_fees, period).groupBy("nm_id").agg(
        *[F.sum(c).alias(c) for c in _FEES]
    )
    return products.join(alloc, "nm_id", "left").select(
        "nm_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in _FEES]
    )


def unallocated_fees(observed_org: DataFrame, weekly_fees: DataFrame, period: Period) -> DataFrame:
    """Per organisation label of the invoices: the period's fee pool, the part
    allocated to product stock and the remainder, so allocated + unallocated = pool.

    The pool sums, over the period's days that have an as-of week, the day rates of
    that week for the label: an equi-join of the day lookup to the rates on the week
    start. A label without a rate that week adds nothing (a missing rate is 0).
    """
    rates = daily_fee_rates(weekly_fees)
    lookup = fee_week_lookup(weekly_fees, period).where(F.col("fee_week_start").isNotNull())
    labels = weekly_fees.select("organization").distinct()
    pool = (
        lookup.join(rates, lookup.fee_week_start == rates.week_start, "inner")
        .groupBy("organization")
        .agg(*[F.sum(f"{c}_day").alias(f"pool_{c}") for c in _FEES])
    )
    alloc = allocation_rows(observed_org, weekly_fees, period).groupBy("organization").agg(
        *[F.sum(c).alias(f"allocated_{c}") for c in _FEES]
    )
    out = labels.join(pool, "organization", "left").join(alloc, "organization", "left")
    pool_c = {c: F.coalesce(F.col(f"pool_{c}"), F.lit(0.0)) for c in _FEES}
    alloc_c = {c: F.coalesce(F.col(f"allocated_{c}"), F.lit(0.0)) for c in _FEES}
    return out.select(
        "organization",
        *[pool_c[c].alias(f"pool_{c}") for c in _FEES],
        *[alloc_c[c].alias(f"allocated_{c}") for c in _FEES],
        *[(pool_c[c] - alloc_c[c]).alias(f"unallocated_{c}") for c in _FEES],
    )


def penalty_allocation(rows: DataFrame, key: str = "sku", unassigned=0, penalty: str = "penalty",
                       weight: str = "revenue_spp", out: str = "penalties") -> DataFrame:
    """Add the unassigned row's penalties to every other row by its share of ``weight``.

    Pool P = penalties of rows with ``key == unassigned``; share = weight / total weight
    over all rows, the unassigned rows included (0 when the total is 0). Rows of the
    unassigned key are dropped afterwards, so their own share of P is lost.
    """
    scalars = rows.agg(
        F.coalesce(F.sum(F.when(F.col(key) == F.lit(unassigned), F.coalesce(F.col(penalty), F.lit(0.0)))), F.lit(0.0)).alias("_pool"),
        F.coalesce(F.sum(F.coalesce(F.col(weight), F.lit(0.0))), F.lit(0.0)).alias("_total"),
    )
    s = share(F.coalesce(F.col(weight), F.lit(0.0)), F.col("_total"))
    return (
        attach_scalars(rows, scalars)
        .withColumn(out, F.coalesce(F.col(penalty), F.lit(0.0)) + s * F.col("_pool"))
        .filter(~F.col(key).eqNullSafe(F.lit(unassigned)))
        .drop("_pool", "_total")
    )


def reallocate_pools(rows: DataFrame) -> DataFrame:
    """Replace five OZ cost measures by their pool total times a share.

    reviews by revenue share; storage by average-stock share within the organisation
    times that organisation's storage; other services, return and inbound logistics by
    average-stock share overall. Zero totals give share 0, so pools may leak.
    """
    grand = rows.agg(
        F.sum("revenue_op").alias("_rev"), F.sum("average_stock").alias("_stock"),
        F.sum("reviews").alias("_reviews"), F.sum("other_services").alias("_other"),
        F.sum("return_logistics").alias("_ret"), F.sum("inbound_logistics").alias("_inb"),
    )
    per_org = rows.groupBy("organization").agg(
        F.sum("average_stock").alias("_org_stock"), F.sum("storage").alias("_org_storage")
    )
    j = attach_scalars(rows, grand)
    j = j.join(per_org, j.organization.eqNullSafe(per_org.organization), "left").drop(per_org.organization)
    by_rev = share(F.col("revenue_op"), F.col("_rev"))
    by_stock = share(F.col("average_stock"), F.col("_stock"))
    by_org_stock = share(F.col("average_stock"), F.col("_org_stock"))
    return j.withColumns(
        {
            "reviews": by_rev * F.col("_reviews"),
            "storage": by_org_stock * F.col("_org_storage"),
            "other_services": by_stock * F.col("_other"),
            "return_logistics": by_stock * F.col("_ret"),
            "inbound_logistics": by_stock * F.col("_inb"),
        }
    ).drop("_rev", "_stock", "_reviews", "_other", "_ret", "_inb", "_org_stock", "_org_storage")
