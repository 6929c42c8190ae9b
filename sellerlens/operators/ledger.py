"""OZ accrual ledger: classify each accrual into signed measures and sum them.

One aggregate of ``sum(when(rule, sign * value))`` replaces a pass per measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions import rules as R
from sellerlens.periods import Period

REVENUE_MEASURES = [
    "orders", "sales_count", "return_count", "sales_with_return", "sales_op", "return_op", "revenue_op",
    "sales_spp", "return_spp", "revenue_spp",
]
COST_MEASURES = [
    "commission", "discount", "inbound_logistics", "return_logistics", "sales_logistics", "other_services",
    "storage", "reviews", "promotion",
]


def _is(c: Column, *values: str) -> Column:
    """Equality with NULL treated as false."""
    return F.coalesce(c.isin(*values), F.lit(False))


def _not(c: Column, *values: str) -> Column:
    """'Not one of' with NULL treated as true."""
    return ~_is(c, *values)


def ledger_measure_terms() -> dict[str, Column]:
    """Row-level value of every ledger measure; 0 when the rule does not fire."""
    T, G = F.col("accrual_type"), F.col("service_group")
    q, a = F.col("quantity").cast("double"), F.col("amount")
    V, RR, B, P = R.T_REVENUE, R.T_REVENUE_RETURN, R.T_DISCOUNT_POINTS, R.T_PARTNER_PROGRAMS
    rules: dict[str, tuple[Column, Column]] = {
        "orders": (_is(T, R.T_LOGISTICS, R.T_RETURN_LOGISTICS), q),
        "sales_count": (_is(T, V), q),
        "return_count": (_is(T, RR), q),
        "sales_op": (_is(T, V) | (_is(G, R.G_SALES) & _is(T, B, P)), a),
        "return_op": (_is(T, RR) | (_is(G, R.G_RETURNS) & _is(T, B, P)), -a),
        "revenue_op": (_is(T, V, RR, B, P), a),
        "sales_spp": (_is(T, V) | (_is(G, R.G_SALES) & _is(T, P)), a),
        "return_spp": (_is(T, RR) | (_is(G, R.G_RETURNS) & _is(T, P)), -a),
        "revenue_spp": (_is(T, V, RR, P), a),
        "commission": (_is(G, R.G_OZ_FEE) | _is(T, R.T_ACQUIRING), -a),
        "discount": (_is(T, B), a),
        "inbound_logistics": (_is(T, R.T_CROSSDOCK), -a),
        "return_logistics": (_is(T, R.T_COURIER_PICKUP, R.T_RETURNS_TO_SELLER), -a),
        "sales_logistics": (_is(G, R.G_DELIVERY) | (_is(G, R.G_AGENTS) & _is(T, R.T_LAST_MILE, R.T_LAST_MILE_CANCEL)), -a),
        "other_services": (
            _is(G, R.G_OTHER, R.G_COMPENSATIONS, R.G_OTHER_ACCRUALS)
            | (_is(G, R.G_AGENTS) & _not(T, R.T_ACQUIRING, R.T_LAST_MILE, R.T_LAST_MILE_CANCEL)),
            -a,
        ),
        "storage": (_is(G, R.G_FBO) & _not(T, R.T_CROSSDOCK, R.T_COURIER_PICKUP, R.T_RETURNS_TO_SELLER), -a),
        "reviews": (_is(T, R.T_REVIEW_POINTS, R.T_REVIEW_PURCHASE), -a),
        "promotion": (
            _is(G, R.G_PROMOTION)
            & _not(T, R.T_REVIEW_POINTS, R.T_REVIEW_PURCHASE, R.T_STENCILS, R.T_SEARCH_PROMOTION, R.T_TOP_PLACEMENT),
            -a,
        ),
    }
    terms = {m: F.when(cond, v).otherwise(F.lit(0.0)) for m, (cond, v) in rules.items()}
    terms["sales_with_return"] = F.when(_is(T, V), q).when(_is(T, RR), -q).otherwise(F.lit(0.0))
    return terms


def ledger_measures(ledger: DataFrame, period: Period, measures: list[str] | None = None) -> DataFrame:
    """Ledger measures of the period summed by (article, sku, organisation).

    A NULL article becomes ``'0'`` and a NULL sku 0; a NULL organisation stays its own
    group. Repeated accruals count each time.
    """
    measures = measures or (REVENUE_MEASURES + COST_MEASURES)
    terms = ledger_measure_terms()
    return (
        ledger.filter(period.contains("accrual_date"))
        .select(
            F.coalesce(F.col("article"), F.lit("0")).alias("article"),
            F.coalesce(F.col("sku"), F.lit(0).cast("bigint")).alias("sku"),
            "organization",
            *[terms[m].alias(m) for m in measures],
        )
        .groupBy("article", "sku", "organization")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])
    )
