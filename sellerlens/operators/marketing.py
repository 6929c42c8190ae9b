"""Ad statistics and marketing spend: WB on-platform ads per day and product,
WB external spend with its seven-day lag, OZ on-platform ads from the sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import org_label, parse_day_first
from sellerlens.functions.rules import SHEET_OZ_ADS, WB_EXTERNAL_SHEETS
from sellerlens.periods import Period


def parse_sheet_dates(spend: DataFrame) -> DataFrame:
    """Every sheet row with ``run_day`` parsed day-first and a ``valid`` flag.

    The OZ ads sheet only accepts ``dd.MM.yyyy``; the other sheets also take
    ``dd/MM/yy`` and ISO dates, in that order.
    """
    run_day = parse_day_first("run_date", F.col("sheet").eqNullSafe(F.lit(SHEET_OZ_ADS)))
    return spend.withColumn("run_day", run_day).withColumn("valid", F.col("run_day").isNotNull())


def ad_stats_daily(stats: DataFrame, adverts: DataFrame, date_from: dt.date) -> DataFrame:
    """Daily WB ad spend, clicks and views by (date, organisation, campaign, product).

    A campaign's organisation comes from the campaign list; unlisted campaigns and
    unmapped ids get label ``'0'``. A campaign listed on several pages joins once per
    listing, as the list says. Spend is summed as an exact decimal.
    """
    listing = adverts.select("external_id", F.col("organization_id").alias("campaign_org_id"))
    return (
        stats.filter(F.col("stat_date") >= F.lit(date_from))
        .join(listing, "external_id", "left")
        .select(
            "stat_date", "external_id", F.col("article").alias("nm_id"), "stat_sum", "clicks", "views",
            org_label("campaign_org_id", "0").alias("organization"),
        )
        .groupBy("stat_date", "organization", "external_id", "nm_id")
        .agg(
            F.sum("stat_sum").cast("decimal(24,2)").alias("internal_ads_sum"),
            F.sum("clicks").alias("clicks_sum"),
            F.sum("views").alias("views_sum"),
        )
    )


def wb_ad_spend(ad_daily: DataFrame, period: Period) -> DataFrame:
    """WB on-platform ad spend per product within the period, all labels."""
    return (
        ad_daily.filter(period.contains("stat_date"))
        .groupBy("nm_id")
        .agg(F.sum("internal_ads_sum").cast("double").alias("internal_ads"))
    )


def wb_external_spend(sheet_rows: DataFrame, period: Period, lag_days: int = 7) -> DataFrame:
    """External ads, blogger deals and giveaways per sku: each dated ``lag_days`` after
    its run date, and only then limited to the period."""
    eff = F.date_add("run_day", lag_days)
    rows = sheet_rows.filter(
        F.col("sheet").isin(*WB_EXTERNAL_SHEETS) & F.col("valid") & F.col("sku").isNotNull() & period.contains(eff)
    )
    per_sheet = {
        s: F.coalesce(F.sum(F.when(F.col("sheet") == s, F.col("amount"))), F.lit(0.0)) for s in WB_EXTERNAL_SHEETS
    }
    out = rows.groupBy("sku").agg(*[v.alias(k) for k, v in per_sheet.items()])
    return out.withColumn("external_total", F.col("external_ads") + F.col("bloggers") + F.col("giveaways"))


def oz_ad_spend(sheet_rows: DataFrame, period: Period) -> DataFrame:
    """OZ on-platform ad spend per OZ sku within the period, no date shift."""
    return (
        sheet_rows.filter(
            (F.col("sheet") == SHEET_OZ_ADS) & F.col("valid") & F.col("sku").isNotNull() & period.contains("run_day")
        )
        .groupBy("sku")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("internal_ads"))
    )


def sheet_load_summary(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet: all rows, rows loaded, bad dates, missing skus and the loaded amount."""
    loaded = F.col("valid") & F.col("sku").isNotNull()
    return sheet_rows.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(~F.col("valid")).alias("bad_date"),
        F.count_if(F.col("valid") & F.col("sku").isNull()).alias("no_sku"),
        F.coalesce(F.sum(F.when(loaded, F.col("amount"))), F.lit(0.0)).alias("amount_loaded"),
    )
