"""Laws the jobs keep on the landed tables: allocations reconcile with their pools,
roll-ups conserve revenue, IV is never negative, and results do not depend on the
number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from sellerlens.plans import demand, oz, scoring, wb
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fee_allocation_reconciles_with_pool(spark, folder):
    d = data_dir(folder)
    alloc = wb.wb_fee_allocation(spark, d).agg(*[F.sum(c).alias(c) for c in ("transit", "intake", "storage")]).first()
    un = wb.wb_unallocated_fees(spark, d).agg(
        *[F.sum(f"allocated_{c}").alias(c) for c in ("transit", "intake", "storage")],
        *[F.sum(F.col(f"pool_{c}") - F.col(f"allocated_{c}") - F.col(f"unallocated_{c}")).alias(f"gap_{c}")
          for c in ("transit", "intake", "storage")],
    ).first()
    for c in ("transit", "intake", "storage"):
        assert alloc[c] == pytest.approx(un[c], rel=1e-9, abs=1e-6)
        assert un[f"gap_{c}"] == pytest.approx(0.0, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_oz_rollups_conserve_revenue(spark, folder):
    d = data_dir(folder)
    art = oz.oz_article_rollup(spark, d)
    colour = oz.oz_colour_rollup(spark, d)
    dropped = art.filter(F.regexp_replace("article", r"-[^-]*\z", "") == "нет")
    assert total(colour, "revenue_op") == pytest.approx(total(art, "revenue_op") - total(dropped, "revenue_op"), abs=1e-6)
    realloc = oz.oz_pool_reallocation(spark, d)
    # Reviews follow revenue share, so their pool is kept whenever revenue is not zero.
    if abs(total(art, "revenue_op")) > 0:
        assert total(realloc, "reviews") == pytest.approx(total(art, "reviews"), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_penalties_spread_over_products(spark, folder):
    d = data_dir(folder)
    rollup = wb.wb_finance_rollup(spark, d).fillna(0.0)
    pool = rollup.filter("sku = 0").agg(F.coalesce(F.sum("penalty"), F.lit(0.0))).first()[0]
    rev = rollup.agg(F.sum("revenue_spp")).first()[0]
    own0 = rollup.filter("sku = 0").agg(F.coalesce(F.sum("revenue_spp"), F.lit(0.0))).first()[0]
    pen = wb.wb_penalty_allocation(spark, d).agg(F.sum("penalties")).first()[0]
    base = rollup.filter("sku <> 0").agg(F.sum("penalty")).first()[0]
    lost = pool * own0 / rev if rev else pool
    assert pen == pytest.approx(base + pool - lost, rel=1e-9, abs=1e-6)


def test_information_value_is_not_negative(spark):
    iv = scoring.information_value(spark, data_dir("sf0.001"))
    assert iv.filter(F.col("iv") < 0).count() == 0
    assert iv.filter(F.col("strong") & F.col("iv").isNull()).count() == 0


def test_stock_balance_never_negative(spark):
    assert demand.stock_rollforward(spark, data_dir("odd")).filter(F.col("balance") < 0).count() == 0


@pytest.mark.parametrize("query", [wb.wb_stock_daily, wb.wb_fee_allocation, oz.oz_unit_economics_report,
                                   scoring.woe_table, demand.baseline_backtest])
def test_results_do_not_depend_on_partitioning(spark, query):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rounded(query(spark, d)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rounded(query(spark, d)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(one, key=_key) == sorted(many, key=_key)


def total(df, c):
    return df.agg(F.coalesce(F.sum(c), F.lit(0.0))).first()[0]


def rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _key(row):
    return tuple((v is None, str(v)) for v in row)
