"""WB channel jobs: stock, fees, ads, finance and the per-product report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.columns import org_label
from sellerlens.functions.rules import NO_MANAGER
from sellerlens.operators import allocation, catalog, finance, marketing, stock
from sellerlens.periods import CURRENT, Period
from sellerlens.sources import api_pages
from sellerlens.sources.sinks import staged
from sellerlens.sources.tables import Tables

# Intake fees are the actual charges for periods shorter than this many days and
# the stock-share allocation of weekly invoices from it on.
ALLOCATE_INTAKE_FROM_DAYS = 31


# --- stock ----------------------------------------------------------------------------


def wb_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of each product's last collection run per day."""
    return stock.latest_snapshot(Tables(spark, data_dir).wb_stock_snapshots)


def wb_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily WB stock per (day, product, subject, organisation, warehouse)."""
    return stock.wb_stock_daily(Tables(spark, data_dir).wb_stock_snapshots)


def wb_stock_interpolated(spark: SparkSession, data_dir: str, through=CURRENT.date_to) -> DataFrame:
    """Per-product daily WB stock on the full calendar, gaps filled linearly."""
    daily = stock.wb_stock_daily(Tables(spark, data_dir).wb_stock_snapshots)
    return stock.wb_stock_interpolated(daily, through)


def _stock_summary(t: Tables, period: Period) -> DataFrame:
    daily = stock.wb_stock_daily(t.wb_stock_snapshots)
    return stock.closing_and_average(stock.observed_stock(daily), "nm_id", period)


def wb_closing_stock(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """WB stock per product on the last day of the period (gap-filled series)."""
    return _stock_summary(Tables(spark, data_dir), period).select("nm_id", "closing_stock")


def wb_average_stock(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Mean daily WB stock per product over every calendar day of the period."""
    return _stock_summary(Tables(spark, data_dir), period).select("nm_id", "average_stock")


# --- fees -------------------------------------------------------------------------------


def _observed_by_org(daily: DataFrame) -> DataFrame:
    return daily.groupBy("day", "nm_id", "organization").agg(
        F.sum(F.col("quantity") + F.col("in_way_from_client")).cast("double").alias("stock")
    )


def wb_daily_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly transit, intake and storage invoices as per-day rates."""
    return allocation.daily_fee_rates(Tables(spark, data_dir).weekly_fees)


def wb_fee_week_lookup(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Per day of the period, the latest invoice week start on or before it."""
    return allocation.fee_week_lookup(Tables(spark, data_dir).weekly_fees, period)


def _fee_allocation(t: Tables, period: Period) -> DataFrame:
    daily = stock.wb_stock_daily(t.wb_stock_snapshots)
    by_org = _observed_by_org(daily)
    products = by_org.select("nm_id").distinct()
    return allocation.fee_allocation(by_org, products, t.weekly_fees, period)


def wb_fee_allocation(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Daily transit, intake and storage fees allocated to products by stock share."""
    return _fee_allocation(Tables(spark, data_dir), period)


def wb_unallocated_fees(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Per organisation: fee pool, allocated part and the remainder no stock absorbed."""
    t = Tables(spark, data_dir)
    daily = stock.wb_stock_daily(t.wb_stock_snapshots)
    return allocation.unallocated_fees(_observed_by_org(daily), t.weekly_fees, period)


# --- intake -----------------------------------------------------------------------------


def _acceptance_by_sku(t: Tables, period: Period) -> DataFrame:
    acc = api_pages.flatten_wb_acceptance(t.api_pages)
    return (
        acc.filter(period.contains("gi_create_date"))
        .select("nm_id", org_label("organization_id").alias("organization"), "total")
        .groupBy("nm_id", "organization")
        .agg(F.sum("total").alias("intake_actual"))
    )


def wb_acceptance_by_sku(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Actual paid-acceptance charges per product and organisation in the period."""
    return _acceptance_by_sku(Tables(spark, data_dir), period)


def wb_acceptance_cost(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Intake cost for the report: actual charges for short periods, allocated
    weekly invoices for periods of 31 days or more. The branch is chosen while the
    plan is built, so only one of the two inputs is ever read."""
    t = Tables(spark, data_dir)
    if period.diff_days < ALLOCATE_INTAKE_FROM_DAYS:
        return _acceptance_by_sku(t, period).select(
            "nm_id", "organization", F.lit("actual").alias("basis"), F.col("intake_actual").alias("intake")
        )
    return _fee_allocation(t, period).select(
        "nm_id", F.lit(None).cast("string").alias("organization"), F.lit("allocated").alias("basis"), "intake"
    )


# --- ads ------------------------------------------------------------------------------


def _ad_daily(t: Tables, date_from) -> DataFrame:
    return marketing.ad_stats_daily(t.wb_ad_stats, api_pages.flatten_wb_adverts(t.api_pages), date_from)


def wb_ad_stats_daily(spark: SparkSession, data_dir: str, date_from=CURRENT.date_from) -> DataFrame:
    """Daily WB ad spend, clicks and views by date, organisation, campaign and product."""
    return _ad_daily(Tables(spark, data_dir), date_from)


def wb_ad_spend(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """WB on-platform ad spend per product within the period."""
    return marketing.wb_ad_spend(_ad_daily(Tables(spark, data_dir), period.date_from), period)


def wb_external_spend(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """External ads, blogger deals and giveaways per product, lagged seven days."""
    rows = marketing.parse_sheet_dates(Tables(spark, data_dir).marketing_spend)
    return marketing.wb_external_spend(rows, period)


# --- catalogue --------------------------------------------------------------------------


def flatten_wb_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per WB card of the landed card pages."""
    return api_pages.flatten_wb_cards(Tables(spark, data_dir).api_pages)


def flatten_wb_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per entry of the landed paid-acceptance reports."""
    return api_pages.flatten_wb_acceptance(Tables(spark, data_dir).api_pages)


def flatten_wb_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign to organisation list from the landed campaign pages."""
    return api_pages.flatten_wb_adverts(Tables(spark, data_dir).api_pages)


def supplier_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which supplier delivers which article of which marketplace."""
    t = Tables(spark, data_dir)
    return catalog.supplier_articles(t.market_articles, t.supplier_products, t.counterparties)


def wb_card_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct WB catalogue with manager and keyword subcategory."""
    return catalog.wb_card_catalog(api_pages.flatten_wb_cards(Tables(spark, data_dir).api_pages))


# --- finance --------------------------------------------------------------------------


def wb_finance_rollup(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """26 finance measures per organisation label and product for the period."""
    return finance.finance_rollup(Tables(spark, data_dir).wb_finance, period)


def _rollup_zero(t: Tables, period: Period) -> DataFrame:
    r = finance.finance_rollup(t.wb_finance, period)
    return r.fillna(0.0, subset=finance.ROLLUP_MEASURES)


def wb_penalty_allocation(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Unassigned penalties spread over products by after-discount revenue share."""
    r = _rollup_zero(Tables(spark, data_dir), period)
    return allocation.penalty_allocation(r).select("organization_id", "sku", "revenue_spp", "penalties")


def wb_taxes(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Tax per organisation label and product."""
    return finance.wb_taxes(_rollup_zero(Tables(spark, data_dir), period))


def product_period_earnings(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """What each product earned after its share of unassigned penalties and its tax.

    Penalties and tax come from the same roll-up rows, so no join is needed between
    them; the catalogue is reduced to one row per product before the lookup join.
    """
    t = Tables(spark, data_dir)
    r = _rollup_zero(t, period)
    rows = _earnings_rows(r)
    cat = catalog.catalog_per_product(catalog.wb_card_catalog(api_pages.flatten_wb_cards(t.api_pages)))
    return rows.join(cat, rows.sku == cat.nm_id, "left").select(
        "organization_id", "sku", "subject", "subcategory", "revenue_netto", "penalties", "tax",
        (F.col("revenue_netto") - F.col("penalties") - F.col("tax")).alias("earnings"),
    )


def _earnings_rows(rollup: DataFrame) -> DataFrame:
    alloc = allocation.penalty_allocation(rollup)
    return finance.taxes(
        alloc, "organization_id", F.col("sales") - F.col("return")
    ).select("organization_id", "sku", "revenue_netto", "penalties", "tax")


# --- report -----------------------------------------------------------------------------

WB_REPORT_COLUMNS = [
    "channel", "organization", "subject", "subcategory", "article", "sku", "manager", "orders", "sales_count",
    "sales_with_return", "return_count", "revenue_spp", "sales", "return", "discount", "commission", "penalties",
    "return_logistics", "inbound_logistics", "sales_logistics", "storage", "intake", "internal_ads",
    "closing_stock", "revenue_op", "average_stock", "external_ads",
]

_SIDE_COLUMNS = ["transit", "intake_allocated", "storage", "internal_ads", "external_total", "closing_stock",
                 "average_stock"]


def _product_sides(t: Tables, period: Period, daily: DataFrame | None = None) -> DataFrame:
    """Every per-product input of the report merged into one row per sku.

    Each input has one row per product, so a chain of outer joins on sku equals one
    grouped union: products present in the fee allocation, ad spend or closing stock
    define the keys (the outer-joined inputs), external spend and average stock only
    attach (the left-joined ones). One shuffle of small per-product rows replaces a
    shuffle per join.
    """
    daily = daily if daily is not None else stock.wb_stock_daily(t.wb_stock_snapshots)
    by_org = _observed_by_org(daily)
    # Closing and average stock in one aggregate, one row per observed product, which
    # is also the product list the fee allocation reports on.
    stock_summary = stock.closing_and_average(
        by_org.groupBy("nm_id", "day").agg(F.sum("stock").alias("stock")), "nm_id", period
    )
    fees = allocation.fee_allocation(by_org, stock_summary.select("nm_id"), t.weekly_fees, period)
    ads = marketing.wb_ad_spend(_ad_daily(t, period.date_from), period)
    ext = marketing.wb_external_spend(marketing.parse_sheet_dates(t.marketing_spend), period)

    def side(df: DataFrame, key: str, cols: dict[str, str], core: bool) -> DataFrame:
        return df.select(
            F.col(key).alias("sku"),
            *[(F.col(cols[c]) if c in cols else F.lit(None).cast("double")).alias(c) for c in _SIDE_COLUMNS],
            F.lit(core).alias("_core"),
        )

    parts = [
        side(fees, "nm_id", {"transit": "transit", "intake_allocated": "intake", "storage": "storage"}, True),
        side(ads, "nm_id", {"internal_ads": "internal_ads"}, True),
        side(ext, "sku", {"external_total": "external_total"}, False),
        side(stock_summary, "nm_id", {"closing_stock": "closing_stock"}, True),
        side(stock_summary, "nm_id", {"average_stock": "average_stock"}, False),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("sku").agg(*[F.max(c).alias(c) for c in _SIDE_COLUMNS], F.max("_core").alias("_core"))


def z(c) -> F.Column:
    """A number column with NULL read as 0."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))


def wb_report_rows(t: Tables, period: Period, daily: DataFrame | None = None) -> DataFrame:
    """The WB report for a period, one row per finance row and catalogue match.

    Starts from the finance roll-up; products known only from fees, ads or stock
    join in with empty finance; products with only external spend are lost. The
    organisation is the finance label, else the catalogue's. Unassigned penalties
    are spread by revenue share over these joined rows, then the unassigned sku 0
    is dropped. ``daily`` may pass an already materialised daily stock table.
    """
    fin = finance.finance_rollup(t.wb_finance, period).withColumn("_fin", F.lit(True))
    sides = _product_sides(t, period, daily)
    # One outer join; rows of attach-only products without finance rows are dropped.
    j = fin.join(sides, "sku", "full").filter(F.coalesce("_fin", F.lit(False)) | F.coalesce("_core", F.lit(False)))
    j = j.drop("_fin", "_core")
    if period.diff_days < ALLOCATE_INTAKE_FROM_DAYS:
        acc = _acceptance_by_sku(t, period)
        j = j.join(acc, (j.sku == acc.nm_id) & j.organization_id.eqNullSafe(acc.organization), "left").drop(
            "nm_id", "organization"
        )
        intake = F.col("intake_actual")
    else:
        intake = F.col("intake_allocated")
    cat = catalog.wb_card_catalog(api_pages.flatten_wb_cards(t.api_pages)).select(
        "nm_id", F.col("organization").alias("cat_org"), "subject", "subcategory", "vendor_code", "manager"
    )
    j = j.join(cat, j.sku == cat.nm_id, "left").drop("nm_id")
    rows = j.select(
        F.col("sku"),
        F.coalesce(F.col("organization_id"), F.col("cat_org")).alias("organization"),
        "subject", "subcategory", F.col("vendor_code").alias("article"),
        F.coalesce(F.col("manager"), F.lit(NO_MANAGER)).alias("manager"),
        *[z(c).alias(c) for c in ["orders", "sales_count", "sales_with_return", "return_count", "revenue_spp",
                                  "sales", "return", "storage", "internal_ads", "closing_stock", "revenue_op",
                                  "average_stock", "penalty"]],
        z("spp").alias("discount"), z("comission").alias("commission"),
        z("log_to_seller").alias("return_logistics"),
        (z("log_to_wb") + z("transit")).alias("inbound_logistics"),
        z("log_sales").alias("sales_logistics"),
        z(intake).alias("intake"), z("external_total").alias("external_ads"),
    )
    # The penalty pool and the totals come from these very rows, so they are written first.
    rows = allocation.penalty_allocation(staged(rows, "wb_report_rows"))
    return rows.select(
        F.lit("WB").alias("channel"),
        *[F.col(c).cast("string").alias(c) if c == "sku" else F.col(c) for c in WB_REPORT_COLUMNS[1:]],
    )


def wb_unit_economics_report(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """The WB channel report for a period (see :func:`wb_report_rows`)."""
    return wb_report_rows(Tables(spark, data_dir), period)


def with_unit_costs(report: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """``report`` with purchase price, packaging, unit cost and retail prices per product.

    Every amount is the mean over the product's rows in the cost sheet, a missing amount
    counting as 0; products that are not in the sheet get 0, and the sheet adds no rows.
    """
    cost = unit_costs.groupBy(F.col("nm_id").cast("string").alias("_sku")).agg(
        F.avg(z("purchase_price")).alias("purchase_price"), F.avg(z("packaging") + z("marking_fee")).alias("package_full"),
        F.avg(z("rrp")).alias("rrp"), F.avg(z("mrp")).alias("mrp"))
    price, package = z("purchase_price"), z("package_full")
    return report.join(cost, report.sku == cost["_sku"], "left").select(
        *report.columns, price.alias("purchase_price"), package.alias("package_full"), (price + package).alias("cost"),
        z("rrp").alias("rrp"), z("mrp").alias("mrp"))


def wb_report_costs(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """The WB channel report with the unit costs and retail prices of the cost sheet."""
    t = Tables(spark, data_dir)
    return with_unit_costs(wb_report_rows(t, period), t.wb_unit_costs)


def stock_cover(report: DataFrame, period: Period) -> DataFrame:
    """Days the closing stock lasts at the period's average daily net sales; NULL
    when nothing was sold net."""
    daily_units = F.col("sales_with_return") / F.lit(float(period.n_days))
    return report.select(
        "organization", "article", "sku", "closing_stock", "average_stock", daily_units.alias("daily_units"),
        F.when(daily_units > 0, F.col("closing_stock") / daily_units).alias("cover_days"),
    )


def wb_stock_cover(spark: SparkSession, data_dir: str, period: Period = CURRENT) -> DataFrame:
    """Days of stock cover per WB product at the period's net sales rate."""
    return stock_cover(wb_report_rows(Tables(spark, data_dir), period), period)
