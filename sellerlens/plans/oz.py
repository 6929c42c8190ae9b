"""OZ channel jobs: ledger measures, stock, ads, pool reallocation and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.columns import parent_article, share, tax_rate
from sellerlens.functions.rules import OZ_TAX_RATES, PACKAGING_COST
from sellerlens.operators import allocation, ledger, marketing, stock
from sellerlens.periods import CURRENT, Period
from sellerlens.sources import api_pages
from sellerlens.sources.sinks import staged
from sellerlens.sources.tables import Tables

ARTICLE_MEASURES = [
    "orders", "sales_count", "return_count", "sales_with_return", "sales_op", "return_op", "revenue_op",
    "sales_spp", "return_spp", "revenue_spp", "commission", "discount", "inbound_logistics", "return_logistics",
    "sales_logistics", "other_services", "storage", "reviews", "promotion", "internal_ads", "closing_stock",
    "average_stock",
]

OZ_REPORT_COLUMNS = [
    "channel", "organization", "colour_article", "orders", "sales_count", "sales_with_return", "return_count",
    "sales_spp", "revenue_spp", "return_spp", "discount", "revenue_op", "sales_op", "return_op", "commission",
    "storage", "other_services", "return_logistics", "inbound_logistics", "sales_logistics", "reviews",
    "promotion", "internal_ads", "closing_stock", "average_stock",
]


def oz_ledger_revenue_measures(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Ten signed sales, return and revenue measures per (article, sku, organisation)."""
    return ledger.ledger_measures(Tables(spark, data_dir).oz_ledger, period, ledger.REVENUE_MEASURES)


def oz_ledger_cost_measures(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Nine cost measures, as positive costs, per (article, sku, organisation)."""
    return ledger.ledger_measures(Tables(spark, data_dir).oz_ledger, period, ledger.COST_MEASURES)


def oz_stock_daily(spark: SparkSession, data_dir: str, date_from=CURRENT.date_from) -> DataFrame:
    """Daily OZ stock per organisation and seller article."""
    return stock.oz_stock_daily(Tables(spark, data_dir).oz_stock, date_from)


def oz_closing_stock(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """OZ stock per seller article on the period's last day."""
    daily = stock.oz_stock_daily(Tables(spark, data_dir).oz_stock, period.date_from)
    return stock.oz_closing_stock(daily, period.date_to)


def oz_average_stock(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Mean daily OZ stock per seller article over its observed days."""
    daily = stock.oz_stock_daily(Tables(spark, data_dir).oz_stock, period.date_from)
    return stock.oz_average_stock(daily, period)


def oz_ad_spend(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """OZ on-platform ad spend per OZ sku within the period."""
    rows = marketing.parse_sheet_dates(Tables(spark, data_dir).marketing_spend)
    return marketing.oz_ad_spend(rows, period)


def flatten_oz_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """OZ product catalogue from the landed list and detail pages."""
    return api_pages.flatten_oz_products(Tables(spark, data_dir).api_pages)


def oz_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase price and full packaging cost per manager and seller article."""
    c = Tables(spark, data_dir).oz_unit_costs
    return (
        c.select(
            F.coalesce("manager", F.lit("0")).alias("manager"), "seller_article",
            (F.coalesce("cost", F.lit(0.0)) - F.lit(PACKAGING_COST)).alias("purchase_price"),
            (F.lit(PACKAGING_COST) + F.coalesce("marking_fee", F.lit(0.0))).alias("package_full"),
        )
        .groupBy("manager", "seller_article")
        .agg(F.avg("purchase_price").alias("purchase_price"), F.avg("package_full").alias("package_full"))
    )


def _reallocated(t: Tables, period: Period) -> DataFrame:
    # Pools, totals and shares come from the same rows, so they are written first.
    return allocation.reallocate_pools(staged(article_rollup_rows(t, period), "oz_article_rows"))


def article_rollup_rows(t: Tables, period: Period) -> DataFrame:
    """OZ measures, stock and ads per (seller article, organisation) before pools.

    Ledger measures, then: full join closing stock on article (a stock-only row gets
    sku 0), left join average stock on article, full join ad spend on sku, left join
    the product catalogue's (article, organisation) pairs. Repeated keys repeat rows,
    as the joins say. The organisation is the row's own, else the catalogue's, else
    ``'0'``; missing numbers become 0 before the final sum.
    """
    base = ledger.ledger_measures(t.oz_ledger, period)
    daily = stock.oz_stock_daily(t.oz_stock, period.date_from)
    closing = stock.oz_closing_stock(daily, period.date_to)
    avg = stock.oz_average_stock(daily, period)
    ads = marketing.oz_ad_spend(marketing.parse_sheet_dates(t.marketing_spend), period)
    cat = (
        api_pages.flatten_oz_products(t.api_pages)
        .select(F.col("seller_article").alias("cat_article"), F.col("organization").alias("cat_org"))
        .distinct()
    )
    j = base.join(closing, "article", "full").withColumn("sku", F.coalesce("sku", F.lit(0).cast("bigint")))
    # Most rows can have sku 0. A full join would put them in one task; a left join lets Spark
    # split them, and the spend of skus without a row follows on its own.
    j = staged(j, "oz_articles")
    only_ads = ads.join(j.select("sku").distinct(), "sku", "left_anti")
    j = j.join(avg, "article", "left").join(ads, "sku", "left").unionByName(only_ads, allowMissingColumns=True)
    j = j.join(cat, j.article == cat.cat_article, "left")
    return (
        j.select(
            F.coalesce("article", F.lit("0")).alias("article"),
            F.coalesce("organization", "cat_org", F.lit("0")).alias("organization"),
            *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in ARTICLE_MEASURES],
        )
        .groupBy("article", "organization")
        .agg(*[F.sum(m).alias(m) for m in ARTICLE_MEASURES])
    )


def oz_article_rollup(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """OZ measures, stock and ad spend per seller article and organisation."""
    return article_rollup_rows(Tables(spark, data_dir), period)


def oz_pool_reallocation(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Five OZ cost pools spread over articles by revenue or average-stock share."""
    rows = _reallocated(Tables(spark, data_dir), period)
    return rows.select("article", "organization", "revenue_op", "average_stock", "reviews", "storage",
                       "other_services", "return_logistics", "inbound_logistics")


def oz_order_value(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Orders times the realised net unit price per seller article."""
    rows = article_rollup_rows(Tables(spark, data_dir), period)
    price = F.when(F.col("sales_with_return") > 0, share(F.col("revenue_op"), F.col("sales_with_return"))).otherwise(
        F.lit(0.0)
    )
    return rows.select("article", "organization", price.alias("price"), (F.col("orders") * price).alias("orders_value"))


def colour_rollup_rows(t: Tables, period: Period) -> DataFrame:
    """Reallocated article rows summed per (colour article, organisation); the
    colour article is the article cut at its last hyphen; ``нет`` is dropped."""
    rows = _reallocated(t, period)
    return (
        rows.withColumn("colour_article", parent_article("article"))
        .groupBy("colour_article", "organization")
        .agg(*[F.sum(m).alias(m) for m in ARTICLE_MEASURES])
        .filter(~F.col("colour_article").eqNullSafe(F.lit("нет")))
    )


def oz_colour_rollup(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Final OZ measures per colour article and organisation."""
    return colour_rollup_rows(Tables(spark, data_dir), period)


def oz_taxes(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Tax per colour article: after-discount revenue times the OZ rate + 5%."""
    rows = colour_rollup_rows(Tables(spark, data_dir), period)
    return rows.select(
        "colour_article", "organization", F.col("revenue_spp").alias("revenue_netto"),
        (F.col("revenue_spp") * tax_rate("organization", OZ_TAX_RATES)).alias("tax"),
    )


def oz_report_rows(t: Tables, period: Period) -> DataFrame:
    rows = colour_rollup_rows(t, period).withColumn("channel", F.lit("OZ"))
    return rows.select(*OZ_REPORT_COLUMNS)


def oz_unit_economics_report(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """The OZ channel report for a period, one row per colour article and organisation."""
    return oz_report_rows(Tables(spark, data_dir), period)
