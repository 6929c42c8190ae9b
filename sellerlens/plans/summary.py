"""Cross-channel jobs: the stacked channel summary, period comparison, revenue
reconciliation and duplicate-article checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.columns import tax_rate
from sellerlens.functions.rules import OZ_TAX_RATES, WB_TAX_RATES
from sellerlens.operators import finance, ledger, suppliers
from sellerlens.operators.ordering import numbered
from sellerlens.periods import CURRENT, PAST, Period
from sellerlens.plans.oz import OZ_REPORT_COLUMNS, oz_report_rows
from sellerlens.plans.wb import WB_REPORT_COLUMNS, wb_report_rows, with_unit_costs
from sellerlens.sources.sinks import staged
from sellerlens.sources.tables import Tables

SUMMARY_MEASURES = ["revenue_our_price", "revenue_netto", "net_units", "tax", "expenses", "ads"]


def summarize(wb: DataFrame, oz: DataFrame) -> DataFrame:
    """Both channel reports stacked in shared columns, WB rows first."""
    c = F.col
    wb_net = c("sales") - c("return")
    wb_rows = wb.select(
        "channel", "organization", "article",
        (wb_net + c("discount")).alias("revenue_our_price"),
        wb_net.alias("revenue_netto"),
        c("sales_with_return").alias("net_units"),
        (wb_net * tax_rate("organization", WB_TAX_RATES)).alias("tax"),
        (c("discount") + c("commission") + c("return_logistics") + c("inbound_logistics") + c("sales_logistics")
         + c("storage") + c("intake") + c("penalties")).alias("expenses"),
        c("internal_ads").alias("ads"),
    )
    oz_rows = oz.select(
        "channel", "organization", c("colour_article").alias("article"),
        c("revenue_op").alias("revenue_our_price"),
        c("revenue_spp").alias("revenue_netto"),
        c("sales_with_return").alias("net_units"),
        (c("revenue_spp") * tax_rate("organization", OZ_TAX_RATES)).alias("tax"),
        (c("commission") + c("storage") + c("other_services") + c("return_logistics") + c("inbound_logistics")
         + c("sales_logistics")).alias("expenses"),
        (c("internal_ads") + c("reviews") + c("promotion")).alias("ads"),
    )
    return wb_rows.unionByName(oz_rows)


def summary_rows(t: Tables, period: Period) -> DataFrame:
    return summarize(wb_report_rows(t, period), oz_report_rows(t, period))


def channel_summary_report(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Stacked WB and OZ summary: revenue, net units, tax, expenses and ads per article."""
    return summary_rows(Tables(spark, data_dir), period)


def compare_periods(current: DataFrame, past: DataFrame) -> DataFrame:
    """Each period's summary summed per (channel, organisation, article) and fully
    joined on those keys, NULL matching NULL."""
    keys = ["channel", "organization", "article"]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(m).alias(f"{prefix}_{m}") for m in SUMMARY_MEASURES])

    cur, past_ = side(current, "current"), side(past, "past")
    cond = [cur[k].eqNullSafe(past_[k]) for k in keys]
    j = cur.join(past_, cond, "full")
    return j.select(
        *[F.coalesce(cur[k], past_[k]).alias(k) for k in keys],
        *[F.col(f"current_{m}") for m in SUMMARY_MEASURES],
        *[F.col(f"past_{m}") for m in SUMMARY_MEASURES],
    )


def period_comparison_report(spark: SparkSession, data_dir: str, current: Period = CURRENT,
                             past: Period = PAST) -> DataFrame:
    """The current period's channel summary beside the past period's, per article."""
    t = Tables(spark, data_dir)
    return compare_periods(summary_rows(t, current), summary_rows(t, past))


def _exact_sum(c: str) -> F.Column:
    """Sum as a wide decimal so totals do not depend on row order or partitioning."""
    return F.coalesce(F.sum(F.col(c).cast("decimal(38,6)")), F.lit(0).cast("decimal(38,6)"))


def reconcile_channel(t: Tables, period: Period, channel: str, report: DataFrame) -> DataFrame:
    """Revenue conservation of one channel's ``report``: for WB the after-discount revenue of
    the finance roll-up, rounded half to even to whole roubles; for OZ the own-price revenue
    of the ledger, exactly."""
    if channel == "WB":
        source, revenue = finance.finance_rollup(t.wb_finance, period), "revenue_spp"
        conserved = F.bround("s", 0) == F.bround("r", 0)
    else:
        source, revenue = ledger.ledger_measures(t.oz_ledger, period, ledger.REVENUE_MEASURES), "revenue_op"
        conserved = F.col("s") == F.col("r")
    totals = _pair(source.agg(_exact_sum(revenue).alias("s")), report.agg(_exact_sum(revenue).alias("r")))
    return totals.select(
        F.lit(channel).alias("channel"), F.col("s").cast("double").alias("source_total"), F.col("r").cast("double").alias("report_total"),
        (F.col("r") - F.col("s")).cast("double").alias("difference"), conserved.alias("conserved"),
    )


def reconcile(t: Tables, period: Period) -> DataFrame:
    """Revenue conservation of both channel reports against their sources."""
    return reconcile_channel(t, period, "WB", wb_report_rows(t, period)).unionByName(
        reconcile_channel(t, period, "OZ", oz_report_rows(t, period)))


def _pair(one_row_a: DataFrame, one_row_b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side with an equi-join on a constant key."""
    return one_row_a.withColumn("_k", F.lit(1)).join(F.broadcast(one_row_b.withColumn("_k", F.lit(1))), "_k").drop("_k")


def revenue_reconciliation(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Check that each channel report conserves revenue against its source."""
    return reconcile(Tables(spark, data_dir), period)


def duplicates(report: DataFrame, channel: str, article: str, columns: list[str]) -> DataFrame:
    """Second and later rows of each article in a channel report, with occurrence.

    Rows of an article are ordered by organisation, then sku as text, then every other
    column, NULLs last. Articles are counted first with a partial aggregate and only
    articles that occur more than once are ordered, so unique articles (the usual case)
    never go through the sort. An article may hold most rows, as NULL can.
    """
    sku = F.col("sku").cast("string") if "sku" in columns else F.lit("")
    rest = [c for c in columns if c not in (article, "organization", "sku", "channel")]
    order = [F.col("organization").asc_nulls_last(), sku.asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]]
    repeated = report.groupBy(article).count().filter(F.col("count") > 1).select(F.col(article).alias("_a"))
    candidates = report.join(repeated, report[article].eqNullSafe(repeated["_a"]), "left_semi")
    return (
        numbered(candidates, [article], order, "occurrence")
        .filter(F.col("occurrence") > 1)
        .select(F.lit(channel).alias("channel"), F.col(article).alias("article"), "organization",
                sku.alias("sku"), F.col("occurrence").cast("int").alias("occurrence"))
    )


def duplicate_rows(t: Tables, period: Period) -> DataFrame:
    wb = duplicates(wb_report_rows(t, period), "WB", "article", WB_REPORT_COLUMNS)
    oz = duplicates(oz_report_rows(t, period), "OZ", "colour_article", OZ_REPORT_COLUMNS)
    return wb.unionByName(oz)


def duplicate_articles(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Report rows whose article already appeared earlier in the same channel report."""
    return duplicate_rows(Tables(spark, data_dir), period)


def margins(summary: DataFrame) -> DataFrame:
    """Per article and channel: what stays after expenses, ads and tax, and that
    margin as a share of net revenue (NULL when net revenue is 0)."""
    c = F.col
    margin = c("revenue_netto") - c("expenses") - c("ads") - c("tax")
    return summary.select(
        "channel", "organization", "article", "revenue_netto", "expenses", "ads", "tax",
        margin.alias("margin"), F.try_divide(margin, c("revenue_netto")).alias("margin_share"),
    )


def channel_margin_report(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Margin after expenses, ads and tax per article for both channels."""
    return margins(summary_rows(Tables(spark, data_dir), period))


#: Articles that hold this share of a channel's revenue are A, then B up to the second; the rest is C.
ABC_SHARES = (0.8, 0.95)


def classify_articles(articles: DataFrame) -> DataFrame:
    """``articles`` (channel, article, revenue_netto) with ``rank`` and ``abc_class``.

    A channel's articles are ranked from 1 by net revenue in whole kopecks, the largest first,
    equal ones in the order of their names, NULL last. The class depends on the share of the
    channel's positive revenue that the articles ranked above hold: A below the first limit,
    B below the second, else C. Articles without positive revenue are C.
    """
    kopecks, exact = F.round("revenue_netto", 2), "decimal(38,6)"
    rows = articles.withColumns({"_kopecks": kopecks, "_positive": F.greatest(F.coalesce("revenue_netto", F.lit(0.0)), F.lit(0.0)).cast(exact)})
    rows = numbered(rows, ["channel"], [F.col("_kopecks").desc_nulls_last(), F.col("article").asc_nulls_last()], "rank", {"_upto": "_positive"})
    totals = articles.groupBy(F.col("channel").alias("_channel")).agg(
        F.sum(F.greatest(F.coalesce("revenue_netto", F.lit(0.0)), F.lit(0.0)).cast(exact)).alias("_total"))
    above = (F.col("_upto") - F.col("_positive")).cast("double") / F.col("_total").cast("double")
    a, b = ABC_SHARES
    abc = F.when(~F.coalesce(F.col("_kopecks") > 0, F.lit(False)), "C").when(above < a, "A").when(above < b, "B").otherwise("C")
    return rows.join(F.broadcast(totals), rows.channel == F.col("_channel")).select(  # one row per channel
        *articles.columns, F.col("rank").cast("int").alias("rank"), abc.alias("abc_class"))


def abc_rows(wb: DataFrame, oz: DataFrame, wb_unit_costs: DataFrame, oz_unit_costs: DataFrame) -> DataFrame:
    """Both channel reports summed per article, with cost of goods, profit, rank and class."""
    c = F.col
    measures = ["revenue_our_price", "revenue_netto", "net_units", "tax", "expenses", "ads"]
    goods = with_unit_costs(wb, wb_unit_costs).groupBy("channel", "article").agg(F.sum(c("sales_with_return") * c("cost")).alias("_goods"))
    unit = oz_unit_costs.groupBy(c("colour_article").alias("article")).agg(
        F.avg(F.coalesce("cost", F.lit(0.0)) + F.coalesce("marking_fee", F.lit(0.0))).alias("_unit"))
    goods = goods.withColumn("_unit", F.lit(None).cast("double")).unionByName(unit.select(F.lit("OZ").alias("channel"), "article", F.lit(None).cast("double").alias("_goods"), "_unit"))
    sums = summarize(wb, oz).groupBy("channel", "article").agg(*[F.sum(m).alias(m) for m in measures])
    same = (sums.channel == goods.channel) & sums.article.eqNullSafe(goods.article)
    cost = F.coalesce("_goods", c("net_units") * c("_unit"), F.lit(0.0))
    rows = sums.join(goods, same, "left").select(sums.channel, sums.article, *measures, cost.alias("goods_cost"))
    profit = c("revenue_our_price") - c("expenses") - c("ads") - c("tax") - c("goods_cost")
    rows = staged(rows.select("channel", "article", "revenue_our_price", "revenue_netto", "net_units", "goods_cost", profit.alias("profit")), "abc_articles")
    return classify_articles(rows)


def abc_classification_report(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Articles of both channels classed A, B or C by revenue, with profit after cost of goods."""
    t = Tables(spark, data_dir)
    wb = staged(wb_report_rows(t, period), "wb_report")  # summed and costed
    return abc_rows(wb, oz_report_rows(t, period), t.wb_unit_costs, t.oz_unit_costs)


def supplier_results_report(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """What each supplier's goods earned on both channels: units, revenue and cost of goods."""
    t = Tables(spark, data_dir)
    return suppliers.supplier_results(
        finance.finance_rollup(t.wb_finance, period), ledger.ledger_measures(t.oz_ledger, period, ledger.REVENUE_MEASURES),
        suppliers.sku_suppliers(t.market_articles, t.supplier_products, t.counterparties), suppliers.unit_costs(t.wb_unit_costs, t.oz_unit_costs))
