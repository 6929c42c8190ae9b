"""Global numbering, sheet exports and the risk model against plain versions."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.operators import default_risk, ordering
from sellerlens.operators.ordering import numbered
from sellerlens.periods import CURRENT
from sellerlens.plans import oz, scoring
from sellerlens.plans.summary import classify_articles, duplicates
from sellerlens.sources.schemas import RULES
from sellerlens.sources.sheets import SHEETS, load_sheet, load_sheet_exports
from tests.conftest import data_dir


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_numbering_over_ranges_equals_one_sorted_list(spark, many_ranges):
    draw = np.random.default_rng(1)
    rows = [(None if g == 0 else f"g{g}", int(v), None if a == 3 else int(a)) for g, v, a in
            zip(draw.integers(0, 3, 500) * (draw.random(500) < 0.2), draw.integers(0, 40, 500), draw.integers(0, 9, 500))]
    df = spark.createDataFrame(rows, "g string, v int, a int").repartition(5)
    out = numbered(df, ["g"], [F.col("v").desc()], "place", {"upto": "a"}).collect()
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in out if r.g == g), key=lambda r: r.place)
        assert [r.place for r in mine] == list(range(1, len(mine) + 1))
        assert [r.v for r in mine] == sorted((r[1] for r in rows if r[0] == g), reverse=True)
        assert [r.upto or 0 for r in mine] == list(itertools.accumulate(r.a or 0 for r in mine))
    assert numbered(df.limit(0), ["g"], [F.col("v")], "place").count() == 0


def test_one_article_with_most_rows_is_dealt_out(spark, many_ranges, monkeypatch):
    ranges, staged = [], ordering.staged
    monkeypatch.setattr(ordering, "staged", lambda *args: ranges.append(staged(*args)) or ranges[-1])
    rows = [(None, f"o{i % 7}", float(i % 50)) for i in range(3000)] + [("a", "o1", 1.0), ("b", "o1", 1.0), ("b", "o2", 1.0)]
    report = spark.createDataFrame(rows, "article string, organization string, x double").repartition(4)
    found = duplicates(report, "WB", "article", ["article", "organization", "x"])
    assert sorted(r.occurrence for r in found.filter("article IS NULL").collect()) == list(range(2, 3001))
    assert [(r.organization, r.occurrence) for r in found.filter("article = 'b'").collect()] == [("o2", 2)]
    assert ranges[0].groupBy("_range").count().agg(F.max("count")).first()[0] < 1500  # no task has most of the rows


def test_classes_follow_the_share_above(spark):
    rows = [("WB", n, v) for n, v in (("a", 70.0), ("b", 20.0), ("c", 8.0), ("d", 2.0), ("e", 0.001), ("f", -5.0), (None, 0.002))] + [("OZ", "z", None)]
    found = classify_articles(spark.createDataFrame(rows, "channel string, article string, revenue_netto double")).orderBy("channel", "rank").collect()
    assert [(r.article, r.rank, r.abc_class) for r in found] == [
        ("z", 1, "C"), ("a", 1, "A"), ("b", 2, "A"), ("c", 3, "B"), ("d", 4, "C"), ("e", 5, "C"), (None, 6, "C"), ("f", 7, "C")]


def _write(spark, folder, name, header, *rows):
    # Made-up cells; a CSV export is one text line per row.
    spark.createDataFrame([(line,) for line in (header, *rows)], "line string").coalesce(1).write.text(f"{folder}/{name}.csv")


def test_sheets_load_by_header(spark, scratch):
    _write(spark, scratch, "giveaways", 'note,сумма+комис.,артикул,дата выплаты', 'x,10.5,7,01.02.2025', '"a, ""b""",bad,,2025-02-03', 'x,1,8,soon')
    found = load_sheet(spark, f"{scratch}/giveaways.csv", SHEETS["giveaways"]).collect()
    assert [(str(r.run_date), r.sku, r.amount) for r in found] == [("2025-02-01", 7, 10.5), ("2025-02-03", None, None), ("None", 8, 1.0)]
    _write(spark, scratch, "bloggers", "артикул,Цена", "1,2")
    with pytest.raises(ValueError, match="Дата выхода"):
        load_sheet(spark, f"{scratch}/bloggers.csv", SHEETS["bloggers"])


def test_all_exports_become_typed_tables(spark, scratch):
    for name, sheet in SHEETS.items():
        header = ",".join(f'"{h}"' for h in sorted(sheet.columns))
        _write(spark, f"{scratch}/in", name, header, ",".join("4" for _ in sheet.columns), "," * (len(sheet.columns) - 1))
    found = load_sheet_exports(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert {(r.sheet, r.rows, r.amount) for r in found} == {(name, 2, 4.0) for name in SHEETS}
    assert dict(spark.read.parquet(f"{scratch}/out/oz_costs").dtypes)["oz_sku"] == "bigint"


def _newton(x, y, penalty):
    """The same minimum by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), 2 * penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return w


def test_risk_model_is_the_penalised_minimum(spark, scratch):
    scored = scoring.default_risk_model(spark, data_dir("sf0.01"), scratch)
    rows = default_risk.labelled_applications(
        *[spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("applications", "loan_outcomes")]).toPandas()
    train = rows[rows["sample"] == "train"]
    w = _newton(train[RULES].to_numpy(float), train.label.to_numpy(float), default_risk.PENALTY)
    weights = {r.term: r.weight for r in spark.read.parquet(f"{scratch}/default_risk_weights").collect()}
    assert np.allclose([weights["intercept"], *[weights[r] for r in RULES]], w, atol=1e-6)
    found = scored.toPandas().set_index("application_id").loc[rows.application_id]
    assert np.allclose(found.probability, 1 / (1 + np.exp(-w[0] - rows[RULES].to_numpy(float) @ w[1:])), atol=1e-7)
    assert found[(found["sample"] == "train").to_numpy()].probability.mean() == pytest.approx(train.label.mean(), abs=1e-8)
    test, quality = found[(found["sample"] == "test").to_numpy()], spark.read.parquet(f"{scratch}/default_risk_quality").first()
    bad, good = (test.probability[test.label == k].to_numpy()[:, None] for k in (1, 0))
    assert quality.roc_auc == pytest.approx(((bad > good.T) + (bad == good.T) / 2).mean())
    assert sum(quality[1:]) == len(test)


def test_risk_model_without_both_labels(spark):
    rows = spark.createDataFrame([(1, "train", 0, *[0] * 170), (2, "unlabelled", None, *[1] * 170)],
                                 "application_id long, sample string, label int, " + ", ".join(f"{r} int" for r in RULES))
    model = default_risk.fit_risk_model(rows.filter("sample = 'train'"))
    assert [r.probability for r in model.score(rows).collect()] == [None, None] and model.weights(spark).count() == 0


def test_one_sku_on_most_rows_is_split(spark, tmp_path):
    """Copies of stock-only articles, all with sku 0, change no other article."""
    source = data_dir("sf0.001")
    for name in ("oz_ledger", "marketing_spend", "api_pages"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    real = spark.read.parquet(f"{source}/oz_stock.parquet")
    # Made-up articles that were never sold.
    idle = spark.range(20_000).select(F.concat(F.lit("idle-"), "id").alias("item_code"), F.lit(CURRENT.date_to).cast("timestamp_ntz").alias("created_at"),
                                      F.lit(12).alias("organization_id"), *[F.lit(1).cast("bigint").alias(c) for c in real.columns[3:]])
    real.unionByName(idle).write.parquet(f"{tmp_path}/oz_stock.parquet")
    found, want = oz.oz_article_rollup(spark, str(tmp_path)), oz.oz_article_rollup(spark, source)
    new = found.filter(F.col("article").startswith("idle-"))
    assert (new.count(), new.agg(F.sum("closing_stock")).first()[0]) == (20_000, 60_000)
    rest = found.filter(~F.col("article").startswith("idle-"))
    assert rest.count() == want.count() and rest.agg(F.sum("internal_ads")).first() == want.agg(F.sum("internal_ads")).first()
