"""WB realisation-report roll-up, taxes and per-product earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import tax_rate
from sellerlens.functions.rules import WB_TAX_RATES
from sellerlens.periods import Period
from sellerlens.sources.schemas import WB_FINANCE_MEASURES

# Column order of the finance roll-up: inputs summed as they are, interleaved with
# the eight derived measures.
ROLLUP_MEASURES = [
    "sales_spp", "return_spp", "sales", "return", "revenue_spp", "sales_op", "return_op", "revenue_op",
    "sales_count", "return_count", "sales_with_return", "logistics_full", "log_to_wb", "log_to_seller",
    "log_to_wb_count", "log_to_seller_count", "log_to_client_sales", "log_to_client_cancel",
    "log_from_client_return", "log_from_client_cancel", "log_sales", "spp", "orders", "penalty",
    "wb_compensations", "comission",
]


def _derived_terms() -> dict[str, F.Column]:
    c = F.col
    return {
        "sales": c("sales_spp"),
        "return": c("return_spp"),
        "revenue_spp": c("sales_spp") - c("return_spp"),
        "revenue_op": c("sales_op") - c("return_op"),
        "sales_with_return": c("sales_count") - c("return_count"),
        "log_sales": c("logistics_full") - c("log_to_wb") - c("log_to_seller"),
        "spp": (c("sales_op") - c("return_op")) - (c("sales_spp") - c("return_spp")),
        "orders": c("log_to_client_sales") + c("log_to_client_cancel"),
    }


def finance_rollup(finance: DataFrame, period: Period) -> DataFrame:
    """26 finance measures per (organisation label, sku) over lines dated in the period."""
    return rollup_lines(finance.filter(period.contains("date_sales")), "organization_id", "sku")


def rollup_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """The 26 finance measures of ``lines`` per ``keys``.

    Row-level terms are NULL when an operand is NULL and ``sum`` skips them, so a
    measure with no complete line is NULL. Partial aggregation runs map-side; only one
    row per key and map task is shuffled.
    """
    terms = {m: F.col(m) for m in WB_FINANCE_MEASURES} | _derived_terms()
    return lines.groupBy(*keys).agg(*[F.sum(terms[m]).alias(m) for m in ROLLUP_MEASURES])


def taxes(rows: DataFrame, org: str, revenue: F.Column, rates=WB_TAX_RATES) -> DataFrame:
    """Add ``revenue_netto`` and ``tax = revenue_netto * (rate + surcharge)``."""
    return rows.withColumn("revenue_netto", revenue).withColumn(
        "tax", F.col("revenue_netto") * tax_rate(F.col(org), rates)
    )


def wb_taxes(rollup: DataFrame) -> DataFrame:
    """Tax per (organisation label, sku): (sales - return) times the WB rate + 5%."""
    net = F.coalesce(F.col("sales"), F.lit(0.0)) - F.coalesce(F.col("return"), F.lit(0.0))
    return taxes(rollup, "organization_id", net).select("organization_id", "sku", "revenue_netto", "tax")
