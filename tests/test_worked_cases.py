"""Small hand-built inputs with known answers, for edges the landed tables never reach."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerlens.functions.columns import classify_keywords, parent_article, tax_rate
from sellerlens.functions.rules import OZ_TAX_RATES, WB_TAX_RATES
from sellerlens.operators import allocation, baselines, ledger, marketing, scoring, series, stock
from sellerlens.periods import Period
from sellerlens.sources.schemas import WB_STOCK_SNAPSHOTS

D = dt.date
T = dt.datetime


def snaps(spark, rows):
    full = [(ts, 1, 12, "b", "W", "s", q, q, 0, 0) for ts, q in rows]
    return spark.createDataFrame(full, WB_STOCK_SNAPSHOTS)


def test_latest_run_keeps_minute_boundaries(spark):
    df = snaps(spark, [(T(2024, 1, 1, 10, 58, 10), 5), (T(2024, 1, 1, 10, 54, 0), 7), (T(2024, 1, 1, 10, 53, 59), 9)])
    assert stock.latest_snapshot(df).agg(F.sum("quantity")).first()[0] == 12
    assert stock.wb_stock_daily(df).first()["quantity"] == 12


def test_latest_run_needs_same_hour(spark):
    df = snaps(spark, [(T(2024, 1, 1, 11, 1), 5), (T(2024, 1, 1, 10, 59), 7)])
    assert stock.latest_snapshot(df).agg(F.sum("quantity")).first()[0] == 5
    assert stock.wb_stock_daily(df).first()["quantity"] == 5


def test_excluded_warehouse_still_sets_the_run(spark):
    rows = [(T(2024, 1, 1, 12, 0), 1, 12, "b", "Санкт-Петербург Шушары", "s", 3, 3, 0, 0),
            (T(2024, 1, 1, 10, 0), 1, 12, "b", "W", "s", 7, 7, 0, 0)]
    df = spark.createDataFrame(rows, WB_STOCK_SNAPSHOTS)
    assert stock.latest_snapshot(df).count() == 0


def test_week_lookup_is_backward_asof(spark):
    fees = spark.createDataFrame([(D(2024, 1, 6), "X"), (D(2024, 1, 13), "Y")], "week_start date, organization string")
    got = {r.day: r.fee_week_start for r in allocation.fee_week_lookup(fees, Period.of("2024-01-05", "2024-01-31")).collect()}
    assert got[D(2024, 1, 5)] is None
    assert got[D(2024, 1, 12)] == D(2024, 1, 6)
    assert got[D(2024, 1, 13)] == D(2024, 1, 13)
    assert got[D(2024, 1, 31)] == D(2024, 1, 13)


def test_interpolation_linear_leading_null_trailing_flat(spark):
    obs = spark.createDataFrame([(1, D(2024, 1, 2), 10.0), (1, D(2024, 1, 5), 40.0), (2, D(2024, 1, 1), 7.0)],
                                "nm_id bigint, day date, stock double")
    out = stock.interpolate_daily(obs, "nm_id", D(2024, 1, 6), start=D(2024, 1, 1))
    one = [r.stock for r in out.filter("nm_id = 1").orderBy("day").collect()]
    assert one == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    two = [r.stock for r in out.filter("nm_id = 2").orderBy("day").collect()]
    assert two == [7.0] * 6
    assert out.filter("observed").count() == 3


def test_fee_allocation_by_stock_share(spark):
    fees = spark.createDataFrame([(D(2024, 1, 1), "A", 0.0, 0.0, 700.0)],
                                 "week_start date, organization string, transit double, intake double, storage double")
    obs = spark.createDataFrame([(D(2024, 1, 1), 1, "A", 30.0), (D(2024, 1, 1), 2, "A", 10.0)],
                                "day date, nm_id bigint, organization string, stock double")
    products = spark.createDataFrame([(1,), (2,), (3,)], "nm_id bigint")
    p = Period.of("2024-01-01", "2024-01-01")
    got = {r.nm_id: r.storage for r in allocation.fee_allocation(obs, products, fees, p).collect()}
    assert got == {1: 75.0, 2: 25.0, 3: 0.0}
    u = allocation.unallocated_fees(obs, fees, p).first()
    assert u.pool_storage == pytest.approx(100.0) and u.unallocated_storage == pytest.approx(0.0)


def test_penalty_allocation(spark):
    schema = "organization_id string, sku bigint, revenue_spp double, penalty double"
    rows = spark.createDataFrame([("o", 0, 0.0, 100.0), ("o", 1, 300.0, 10.0), ("o", 2, 100.0, 0.0)], schema)
    got = {r.sku: r.penalties for r in allocation.penalty_allocation(rows).collect()}
    assert got == {1: pytest.approx(85.0), 2: pytest.approx(25.0)}
    rows = spark.createDataFrame([("o", 0, 100.0, 100.0), ("o", 1, 300.0, 10.0), ("o", 2, 100.0, 0.0)], schema)
    got = {r.sku: r.penalties for r in allocation.penalty_allocation(rows).collect()}
    assert got == {1: pytest.approx(70.0), 2: pytest.approx(20.0)}


def test_pool_reallocation_storage_leaks_without_stock(spark):
    cols = ["article", "organization", "revenue_op", "average_stock", "reviews", "storage", "other_services",
            "return_logistics", "inbound_logistics"]
    rows = spark.createDataFrame([("a", "X", 1.0, 3.0, 0.0, 80.0, 0.0, 0.0, 0.0),
                                  ("b", "X", 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
                                  ("c", "Y", 1.0, 0.0, 0.0, 50.0, 0.0, 0.0, 0.0)], cols)
    got = {r.article: r.storage for r in allocation.reallocate_pools(rows).collect()}
    assert got == {"a": 60.0, "b": 20.0, "c": 0.0}


def test_stock_rollforward_floors_at_zero(spark):
    rows = [("s", D(2024, 1, d), st, o, sc, 0) for d, st, o, sc in [(1, 5, 0, 0), (2, 0, 0, 2), (3, 0, 0, 6), (4, 0, 4, 0)]]
    df = spark.createDataFrame(rows, "sku string, date date, stock bigint, orders bigint, sales_count bigint, return_count bigint")
    got = [r.balance for r in series.stock_rollforward(df).orderBy("date").collect()]
    assert got == [5, 3, 0, 4]


def test_external_spend_shifts_then_filters(spark):
    rows = [("external_ads", None, "01.01.2024", 7, 10.0, None), ("bloggers", None, "07/01/24", 7, 20.0, None),
            ("giveaways", None, "2024-01-08", 7, 40.0, None)]
    df = spark.createDataFrame(rows, "sheet string, organization string, run_date string, sku bigint, amount double, note string")
    out = marketing.wb_external_spend(marketing.parse_sheet_dates(df), Period.of("2024-01-08", "2024-01-14")).first()
    assert out.external_total == 30.0 and out.giveaways == 0.0


def test_ledger_measures_worked_case(spark):
    rows = [("Выручка", "Продажи", 1000.0), ("Баллы за скидки", "Продажи", 200.0),
            ("Возврат выручки", "Возвраты", -300.0), ("Эквайринг", "Услуги агентов", -15.0),
            (None, "Услуги агентов", -5.0)]
    df = spark.createDataFrame([(i, D(2024, 1, 1), t, g, "a", "o", 1, 1, a) for i, (t, g, a) in enumerate(rows)],
                               "operation_id bigint, accrual_date date, accrual_type string, service_group string, "
                               "article string, organization string, sku bigint, quantity bigint, amount double")
    r = ledger.ledger_measures(df, Period.of("2024-01-01", "2024-01-01")).first()
    assert (r.sales_op, r.return_op, r.revenue_op, r.revenue_spp) == (1200.0, 300.0, 900.0, 700.0)
    assert (r.discount, r.commission, r.other_services) == (200.0, 15.0, 5.0)


def test_keyword_rules_and_article_cut(spark):
    df = spark.createDataFrame([("Куртка зимняя стеганая", "Куртки"), ("Куртка кожаная", "Жилеты"),
                                ("Пальто", "Пальто")], "title string, subject string")
    got = [r.c for r in df.select(classify_keywords("title", "subject").alias("c")).collect()]
    assert got == ["Куртки стеганные", "Жилеты", "Пальто"]
    arts = spark.createDataFrame([("a-b-42",), ("ab",), ("a-",)], "a string")
    assert [r.c for r in arts.select(parent_article("a").alias("c")).collect()] == ["a-b", "ab", "a"]


def test_tax_rates_per_channel(spark):
    df = spark.createDataFrame([(f"Организация {i}",) for i in (1, 3, 4, 5)], "org string")
    wb = [round(r.t, 6) for r in df.select((F.lit(1000.0) * tax_rate("org", WB_TAX_RATES)).alias("t")).collect()]
    oz = [round(r.t, 6) for r in df.select((F.lit(1000.0) * tax_rate("org", OZ_TAX_RATES)).alias("t")).collect()]
    assert wb == [120.0, 90.0, 70.0, 160.0]
    assert oz == [70.0, 90.0, 120.0, 160.0]


def test_scorecard_rescale(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (3, 1, 1)], "application_id bigint, r1 int, r2 int")
    got = [r.new_score for r in scoring.scorecard(df, [1.0, 1.0], ["r1", "r2"]).orderBy("application_id").collect()]
    assert got == [999, 550, 100]


def _counts(spark, groups):
    rows = []
    for value, ys in groups.items():
        for y in ys:
            rows.append(("all", "rule_1", value, y, 1))
    return spark.createDataFrame(rows, "population string, rule string, value int, y int, c bigint")


def test_welch_worked_case(spark):
    r = scoring.welch_tests(_counts(spark, {0: [1, 2, 3, 4], 1: [2, 4, 6, 8]})).first()
    assert r.t == pytest.approx(-1.732051, abs=1e-6)
    assert r.df == pytest.approx(4.411765, abs=1e-6)
    assert r.p_value == pytest.approx(0.151581, abs=1e-6)


def test_kruskal_worked_case(spark):
    r = scoring.kruskal_tests(_counts(spark, {0: [0, 0, 1], 1: [0, 1, 1], 2: [1, 1, 1]})).first()
    assert r.h == pytest.approx(2.666667, abs=1e-6)
    assert r.p_value == pytest.approx(0.263597, abs=1e-6)


def test_information_value_worked_case(spark):
    counts = _counts(spark, {0: [0] * 8 + [1], 1: [0, 0] + [1] * 4}).drop("population")
    woe = {r.value: r.woe for r in scoring.woe_table(counts).collect()}
    assert woe[0] == pytest.approx(1.386294, abs=1e-6) and woe[1] == pytest.approx(-1.386294, abs=1e-6)
    iv = scoring.information_value(scoring.woe_table(counts)).first()
    assert iv.iv == pytest.approx(1.663553, abs=1e-6) and iv.strong and iv.rank == 1


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (4.0, 3.0), (5.0, 9.0)], "x double, y double")
    got = {(r.x, r.y): (r.n, r.corr) for r in scoring.correlation_pairs(df, ["x", "y"]).collect()}
    assert got[("x", "y")][0] == 3 and got[("x", "y")][1] == pytest.approx(0.846154, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert {(r.x, r.y): r.corr for r in scoring.correlation_pairs(const, ["x", "y"]).collect()}[("x", "y")] is None


def test_baseline_forecasts(spark):
    s = spark.createDataFrame([("s", D(2024, 1, i), i) for i in range(1, 7)], "series string, ds date, y bigint")
    last = [r.yhat for r in baselines.forecast_last(s, 3).orderBy("step").collect()]
    mean = [r.yhat for r in baselines.forecast_mean(s, 3, 4).orderBy("step").collect()]
    seas = [r.yhat for r in baselines.forecast_seasonal(s, 3, 2).orderBy("step").collect()]
    assert last == [6.0] * 3 and mean == [4.5] * 3 and seas == [5.0, 6.0, 5.0]
    assert [r.ds for r in series.horizon(s, 2).orderBy("step").collect()] == [D(2024, 1, 7), D(2024, 1, 8)]


def test_forecast_errors(spark):
    pairs = spark.createDataFrame([("s", "m", 100.0, 110.0), ("s", "m", 200.0, 180.0), ("s", "m", 0.0, 5.0)],
                                  "series string, model string, y double, yhat double")
    r = baselines.forecast_errors(pairs.limit(2)).first()
    assert (r.mae, r.mape) == (15.0, pytest.approx(10.0))
    assert r.rmae == pytest.approx(3.872983, abs=1e-6)
    assert r.mape_on_forecast == pytest.approx(10.101010, abs=1e-6)
    z = baselines.forecast_errors(pairs).first()
    assert z.zero_actuals == 1 and z.n == 3


def test_sheet_dates_are_day_first_and_strict(spark):
    rows = [("bloggers", "03.02.2025"), ("bloggers", " 13/02/25 "), ("bloggers", "2024-06-14"), ("bloggers", "31.02.2024"),
            ("bloggers", "1.2.2024"), ("oz_ads", "13/02/25"), ("oz_ads", "03.02.2025"), ("bloggers", None)]
    df = spark.createDataFrame([(s, None, d, 1, 1.0, None) for s, d in rows],
                               "sheet string, organization string, run_date string, sku bigint, amount double, note string")
    got = [r.run_day for r in marketing.parse_sheet_dates(df).collect()]
    assert got == [D(2025, 2, 3), D(2025, 2, 13), D(2024, 6, 14), None, None, None, D(2025, 2, 3), None]


def test_series_difference_roundtrip(spark):
    s = spark.createDataFrame([("s", D(2024, 1, i), v) for i, v in enumerate([3, 5, 4, 9, 9], 1)],
                              "series string, ds date, y bigint")
    d = series.difference(s)
    levels = [r.level for r in series.undifference(d, series.first_values(s)).orderBy("ds").collect()]
    assert levels == [5, 4, 9, 9]
    assert [r.mean for r in series.rolling_mean(s, 2).orderBy("ds").collect()] == [None, 4.0, 4.5, 6.5, 9.0]


def test_row_for_made_up_demand(spark):
    # Made-up demand rows for the test: one product with a missing price.
    df = spark.createDataFrame([(D(2024, 1, 1), "p", 3, 1, None, 0.2)],
                               "date date, sku string, sales_count bigint, return_count bigint, price double, spp double")
    r = series.sales_metrics(df).first()
    assert r.sales_with_return == 2 and r.revenue is None and r.real_commission == pytest.approx(0.05)
