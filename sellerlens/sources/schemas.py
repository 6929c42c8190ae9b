"""Declared schemas of the landed tables. Reading with a declared schema keeps
types stable across loads and lets the parquet reader prune columns."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WB_STOCK_SNAPSHOTS = _schema(
    ("created_at", _TS), ("nm_id", _L), ("organization_id", _I), ("barcode", _S),
    ("warehouse_name", _S), ("subject", _S), ("quantity", _L), ("quantity_full", _L),
    ("in_way_from_client", _L), ("in_way_to_client", _L),
)

# The eighteen numeric measures of a WB realisation-report line, in report order.
WB_FINANCE_MEASURES = [
    "sales_spp", "return_spp", "sales_op", "return_op", "sales_count", "return_count",
    "logistics_full", "log_to_wb", "log_to_seller", "log_to_wb_count", "log_to_seller_count",
    "log_to_client_sales", "log_to_client_cancel", "log_from_client_return",
    "log_from_client_cancel", "penalty", "wb_compensations", "comission",
]

WB_FINANCE = _schema(
    ("rrd_id", _L), ("organization_id", _S), ("sku", _L), ("date_sales", _DATE), ("loaded_at", _TS),
    *[(m, _D) for m in WB_FINANCE_MEASURES],
)

WB_AD_STATS = _schema(
    ("stat_date", _DATE), ("external_id", _L), ("article", _L), ("stat_sum", T.DecimalType(14, 2)),
    ("clicks", _L), ("views", _L),
)

WEEKLY_FEES = _schema(
    ("week_start", _DATE), ("week_end", _DATE), ("organization", _S), ("transit", _D), ("intake", _D),
    ("storage", _D), ("wb_ads", _D), ("promotion", _D), ("media", _D),
)

MARKETING_SPEND = _schema(
    ("sheet", _S), ("organization", _S), ("run_date", _S), ("sku", _L), ("amount", _D), ("note", _S),
)

API_PAGES = _schema(
    ("page_id", _L), ("endpoint", _S), ("organization_id", _I), ("fetched_at", _TS), ("body", _S),
)

OZ_LEDGER = _schema(
    ("operation_id", _L), ("accrual_date", _DATE), ("accrual_type", _S), ("service_group", _S),
    ("article", _S), ("organization", _S), ("sku", _L), ("quantity", _L), ("amount", _D),
)

OZ_STOCK = _schema(
    ("created_at", _TS), ("organization_id", _I), ("item_code", _S), ("promised_amount", _L),
    ("free_to_sell_amount", _L), ("reserved_amount", _L),
)

WB_UNIT_COSTS = _schema(
    ("nm_id", _L), ("purchase_price", _D), ("packaging", _D), ("marking_fee", _D), ("rrp", _D), ("mrp", _D),
)

OZ_UNIT_COSTS = _schema(
    ("seller_article", _S), ("colour_article", _S), ("oz_sku", _L), ("manager", _S), ("cost", _D),
    ("marking_fee", _D),
)

N_RULES = 170
RULES = [f"rule_{i}" for i in range(1, N_RULES + 1)]

APPLICATIONS = _schema(
    ("application_id", _L), ("application_date", _DATE), *[(r, _I) for r in RULES], ("score", _I),
)

LOAN_OUTCOMES = _schema(
    ("id", _L), ("date_time", _TS), ("loan_serial_number", _I), ("issued_date", _TS), ("user_id", _S),
    ("main_debt", _D), ("status", _S), ("ext_score", _D), ("ext_score_issued", _D), ("fpd_30", _I),
    ("surplus_60", _D), ("ltv_60", _D), ("dpd_20_75", _I), ("is_issued", _I),
)

DAILY_SALES = _schema(
    ("date", _DATE), ("sku", _S), ("subject", _S), ("subcategory", _S), ("marketplace", _S), ("spp", _D),
    ("paid_reception_sum", _D), ("orders", _L), ("sales_count", _L), ("return_count", _L), ("price", _D),
    ("storage_sum", _D), ("logistics_sum", _D), ("penalties_sum", _D), ("ad_cost_sum", _D), ("stock", _L),
)

SUPPLIER_PRODUCTS = _schema(("product_id", _L), ("counterparty_id", _L), ("supplier_article", _S))
MARKET_ARTICLES = _schema(("marketplace_article", _L), ("product_id", _L), ("marketplace", _S))
COUNTERPARTIES = _schema(("counterparty_id", _L), ("name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "wb_stock_snapshots": WB_STOCK_SNAPSHOTS,
    "wb_finance": WB_FINANCE,
    "wb_ad_stats": WB_AD_STATS,
    "weekly_fees": WEEKLY_FEES,
    "marketing_spend": MARKETING_SPEND,
    "api_pages": API_PAGES,
    "oz_ledger": OZ_LEDGER,
    "oz_stock": OZ_STOCK,
    "oz_unit_costs": OZ_UNIT_COSTS,
    "wb_unit_costs": WB_UNIT_COSTS,
    "supplier_products": SUPPLIER_PRODUCTS,
    "market_articles": MARKET_ARTICLES,
    "counterparties": COUNTERPARTIES,
    "applications": APPLICATIONS,
    "loan_outcomes": LOAN_OUTCOMES,
    "daily_sales": DAILY_SALES,
}
