"""Credit-scoring analysis: band reports, score distributions, cross-tabs, a
scorecard, rule significance tests, weight of evidence and correlations.

Rule-level statistics unpivot the 170 rule columns once and aggregate with
partial (map-side) aggregation, so the shuffle carries one row per
(population, rule, value, target) and map task instead of one per application
and rule; the number of scans does not grow with the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import bucket
from sellerlens.functions.distributions import chi2_upper_p, student_t_two_sided_p
from sellerlens.functions.rules import ISSUED_STATUSES
from sellerlens.sources.schemas import RULES

# Ranks compare statistics rounded to this many decimals, and p-values to as many
# significant digits, so values equal up to floating-point summation noise tie and fall
# back to the name order.
RANK_DIGITS = 12


def _significant(p: Column, digits: int = RANK_DIGITS) -> Column:
    """``p`` rounded to significant digits, which keeps the smallest p-values apart."""
    return F.when(p.isNotNull(), F.format_string(f"%.{digits - 1}e", p).cast("double"))


OUTCOME_METRICS = ["main_debt", "ext_score", "is_issued", "fpd_30", "surplus_60", "ltv_60", "dpd_20_75"]


def scoring_base(applications: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Applications with their outcome, if any (left join on the application id)."""
    return applications.join(outcomes, applications.application_id == outcomes.id, "left")


def mask_outcomes(outcomes: DataFrame) -> DataFrame:
    """``outcomes`` with repayment outcomes kept only for issued loans, and ``is_issued``
    set by the loan's status."""
    issued = F.coalesce(F.col("status").isin(*ISSUED_STATUSES), F.lit(False))
    masked = {c: F.when(issued, F.col(c)) for c in ("fpd_30", "surplus_60", "ltv_60", "dpd_20_75")}
    return outcomes.withColumns(masked | {"is_issued": issued.cast("int")})


def first_loan() -> Column:
    return F.col("loan_serial_number") == 0


def repeat_loan() -> Column:
    """Not a first loan; a missing serial number counts as repeat."""
    return ~F.col("loan_serial_number").eqNullSafe(F.lit(0))


def with_populations(base: DataFrame, populations: Sequence[str] = ("all", "first", "repeat")) -> DataFrame:
    """One row per application and population it belongs to, in column ``population``."""
    members = []
    for p in populations:
        cond = {"all": F.lit(True), "first": F.coalesce(first_loan(), F.lit(False)), "repeat": repeat_loan()}[p]
        members.append(F.when(cond, F.lit(p)))
    return base.withColumn("population", F.explode(F.array_compact(F.array(*members))))


def outcome_metrics() -> list[Column]:
    return [
        F.count("id").alias("applications"),
        F.count("issued_date").alias("issued_dates"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m in OUTCOME_METRICS],
    ]


def band_metrics(df: DataFrame, value: Column, step: float, keys: Sequence[str] = ()) -> DataFrame:
    """Outcome metrics per band of ``value`` (width ``step``); NULL bands are dropped."""
    return (
        df.withColumn("band", bucket(value, step))
        .filter(F.col("band").isNotNull())
        .groupBy(*keys, "band")
        .agg(*outcome_metrics())
    )


def score_histogram(base: DataFrame, bins: int = 100) -> DataFrame:
    """Counts of the in-house and external score on ``bins`` shared equal-width bins,
    empty bins included; the maximum falls in the last bin."""
    spark = base.sparkSession
    values = base.select(
        F.explode(F.array(
            F.struct(F.lit("score").alias("score_type"), F.col("score").cast("double").alias("v")),
            F.struct(F.lit("ext_score").alias("score_type"), F.col("ext_score").cast("double").alias("v")),
        )).alias("s")
    ).select("s.*").filter(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    from sellerlens.operators.allocation import attach_scalars

    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor(F.try_divide(F.col("v") - F.col("lo"), w)), F.lit(bins - 1))
    ).cast("int")
    counts = attach_scalars(values, bounds).withColumn("bin", b).groupBy("score_type", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn(
        "score_type", F.explode(F.array(F.lit("score"), F.lit("ext_score")))
    )
    grid = attach_scalars(grid, bounds)
    out = grid.join(counts, ["score_type", "bin"], "left")
    return out.select(
        "score_type", "bin",
        (F.col("lo") + F.col("bin") * w).alias("bin_lower"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
    )


def score_flip(base: DataFrame, width: int = 100) -> DataFrame:
    """Flip the in-house score onto the external score's direction
    (``max + min - score`` over rows with an external score) and band both."""
    from sellerlens.operators.allocation import attach_scalars

    rows = base.filter(F.col("ext_score").isNotNull())
    mm = rows.agg(F.max("score").alias("_mx"), F.min("score").alias("_mn"))
    flipped = (F.col("_mx") + F.col("_mn") - F.col("score")).cast("int")
    return attach_scalars(rows, mm).withColumn("score_flipped", flipped).withColumns(
        {"ext_band": bucket("ext_score", width), "flipped_band": bucket("score_flipped", width)}
    ).drop("_mx", "_mn")


def score_crosstab(flipped: DataFrame) -> DataFrame:
    """Band-by-band matrix in long form: non-issued application counts, first-loan
    default rate and first-loan LTV. A NULL band is its own cell."""
    not_issued = F.col("loan_serial_number").isNotNull() & ~F.coalesce(
        F.col("status").isin(*ISSUED_STATUSES), F.lit(False)
    )
    first = F.coalesce(first_loan(), F.lit(False))
    keys = ["ext_band", "flipped_band"]
    apps = flipped.filter(not_issued).groupBy(*keys).agg(F.count("id").cast("double").alias("value")).withColumn(
        "measure", F.lit("applications"))
    firsts = flipped.filter(first).groupBy(*keys).agg(
        F.avg(F.col("dpd_20_75").cast("double")).alias("default_rate"), F.avg("ltv_60").alias("ltv")
    )
    dr = firsts.select(*keys, F.lit("default_rate").alias("measure"), F.col("default_rate").alias("value"))
    ltv = firsts.select(*keys, F.lit("ltv").alias("measure"), F.col("ltv").alias("value"))
    return apps.unionByName(dr).unionByName(ltv).select("measure", *keys, "value")


def scorecard(applications: DataFrame, weights: Sequence[float] | None = None, rules: Sequence[str] = RULES,
              best: int = 999, worst: int = 100) -> DataFrame:
    """Weighted rule sum rescaled so the lowest raw score gets ``best`` and the highest
    ``worst``, rounded half to even; all equal raw scores get ``best``."""
    from sellerlens.operators.allocation import attach_scalars

    weights = list(weights) if weights is not None else [1.0] * len(rules)
    if len(weights) != len(rules):
        raise ValueError("one weight per rule")
    raw = sum(F.lit(float(w)) * F.coalesce(F.col(r).cast("double"), F.lit(0.0)) for w, r in zip(weights, rules))
    scored = applications.select("application_id", raw.alias("raw_score"))
    mm = scored.agg(F.min("raw_score").alias("_lo"), F.max("raw_score").alias("_hi"))
    scale = F.try_divide(F.col("raw_score") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    new = F.when(F.col("_hi") == F.col("_lo"), F.lit(float(best))).otherwise(
        F.lit(float(best)) + scale * F.lit(float(worst - best))
    )
    return attach_scalars(scored, mm).select("application_id", "raw_score", F.bround(new, 0).cast("int").alias("new_score"))


# --- rule statistics ------------------------------------------------------------------


def rule_number(rule: Column) -> Column:
    return F.regexp_extract(rule, r"(\d+)$", 1).cast("int")


def unpivot_rules(df: DataFrame, ids: Sequence[str], rules: Sequence[str] = RULES) -> DataFrame:
    """Long form (ids..., rule, value) of the rule columns, NULL values kept."""
    return df.select(*ids, *rules).unpivot(list(ids), list(rules), "rule", "value")


def rule_target_counts(base: DataFrame, target: str, populations: Sequence[str],
                       rules: Sequence[str] = RULES) -> DataFrame:
    """Rows per (population, rule, value, target), non-NULL values only; the target
    may be NULL.

    The only wide step. Each application is unpivoted once with ``posexplode`` over
    an array of its rule values and counted per loan segment (first or repeat) with
    map-side partial aggregation; populations are then sums of segments ('all' is
    both), computed on the small count table rather than by repeating rows.
    """
    segment = F.when(F.coalesce(first_loan(), F.lit(False)), F.lit("first")).otherwise(F.lit("repeat"))
    long = base.select(
        segment.alias("segment"), F.col(target).alias("y"),
        F.posexplode(F.array(*[F.col(r).cast("int") for r in rules])).alias("pos", "value"),
    ).filter(F.col("value").isNotNull())
    seg_counts = long.groupBy("segment", "pos", "value", "y").agg(F.count(F.lit(1)).alias("c"))
    member = []
    for p in populations:
        cond = {"all": F.lit(True), "first": F.col("segment") == "first", "repeat": F.col("segment") == "repeat"}[p]
        member.append(F.when(cond, F.lit(p)))
    names = F.array(*[F.lit(r) for r in rules])
    return (
        seg_counts.withColumn("population", F.explode(F.array_compact(F.array(*member))))
        .groupBy("population", "pos", "value", "y")
        .agg(F.sum("c").alias("c"))
        .select("population", F.element_at(names, F.col("pos") + 1).alias("rule"), "value", "y", "c")
    )


def welch_tests(counts: DataFrame) -> DataFrame:
    """Welch t-test of the target between the two values of two-valued rules."""
    per_value = counts.groupBy("population", "rule", "value").agg(
        F.sum(F.when(F.col("y").isNotNull(), F.col("c"))).alias("n"),
        F.sum(F.col("c") * F.col("y")).alias("s1"),
        F.sum(F.col("c") * F.col("y") * F.col("y")).alias("s2"),
    ).withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    cats = per_value.groupBy("population", "rule").agg(
        F.count(F.lit(1)).alias("k"), F.min("value").alias("value0"), F.max("value").alias("value1")
    ).filter(F.col("k") == 2)

    def side(i: int) -> DataFrame:
        n, s1, s2 = F.col("n").cast("double"), F.col("s1").cast("double"), F.col("s2").cast("double")
        mean = F.try_divide(s1, n)
        var = F.try_divide(s2 - s1 * s1 / F.when(n > 0, n), n - 1)
        return per_value.select(
            "population", "rule", F.col("value").alias(f"value{i}"), F.col("n").alias(f"n{i}"),
            mean.alias(f"mean{i}"), F.when(F.col("n") >= 2, F.greatest(var, F.lit(0.0))).alias(f"var{i}"),
        )

    j = cats.join(side(0), ["population", "rule", "value0"]).join(side(1), ["population", "rule", "value1"])
    a, b = F.col("var0") / F.col("n0"), F.col("var1") / F.col("n1")
    se = F.sqrt(a + b)
    t = F.when(F.col("var0").isNotNull() & F.col("var1").isNotNull(), F.try_divide(F.col("mean0") - F.col("mean1"), se))
    dof = F.try_divide((a + b) * (a + b), a * a / (F.col("n0") - 1) + b * b / (F.col("n1") - 1))
    return j.select(
        "population", "rule", "value0", "value1", "n0", "n1", "mean0", "mean1",
        t.alias("t"), F.when(t.isNotNull(), dof).alias("df"),
    ).withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))


def kruskal_tests(counts: DataFrame) -> DataFrame:
    """Kruskal-Wallis H test of the target across the values of rules with three or
    more values, with mid-ranks for ties and the tie correction."""
    cats = counts.groupBy("population", "rule").agg(F.count_distinct("value").alias("num_categories")).filter(
        F.col("num_categories") >= 3
    )
    c = counts.filter(F.col("y").isNotNull()).join(cats.select("population", "rule"), ["population", "rule"])
    ties = c.groupBy("population", "rule", "y").agg(F.sum("c").alias("t"))
    w = Window.partitionBy("population", "rule").orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.withColumn("mid", F.coalesce(F.sum("t").over(w), F.lit(0)) + (F.col("t") + 1) / 2.0)
    ranks = c.join(ties, ["population", "rule", "y"]).groupBy("population", "rule", "value").agg(
        F.sum(F.col("c") * F.col("mid")).alias("r"), F.sum("c").alias("n")
    )
    per_rule = ranks.groupBy("population", "rule").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"), F.sum(F.col("r") * F.col("r") / F.col("n")).alias("srn")
    )
    tie_term = ties.groupBy("population", "rule").agg(
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tt")
    )
    j = cats.join(per_rule, ["population", "rule"], "left").join(tie_term, ["population", "rule"], "left")
    N = F.col("N").cast("double")
    h_raw = F.lit(12.0) / (N * (N + 1)) * F.col("srn") - 3 * (N + 1)
    corr = F.lit(1.0) - F.try_divide(F.col("tt"), N * N * N - N)
    h = F.when((F.col("k") >= 2) & (corr > 0), F.try_divide(h_raw, corr))
    return j.select(
        "population", "rule", F.col("num_categories").cast("int").alias("num_categories"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n"), h.alias("h"),
        chi2_upper_p(h, F.col("k") - 1).alias("p_value"),
    )


def screen_rules(counts: DataFrame, min_n: dict[str, int], alpha: float = 0.05) -> DataFrame:
    """Pick Welch for two-valued rules and Kruskal-Wallis for more; skip rules with one
    value or a value with fewer than ``min_n[population]`` non-NULL targets; rank by
    p-value within the population, ties by rule number."""
    sizes = counts.groupBy("population", "rule", "value").agg(
        F.sum(F.when(F.col("y").isNotNull(), F.col("c"))).alias("n")
    )
    limit = None
    for p, n in min_n.items():
        limit = F.when(F.col("population") == p, F.lit(n)) if limit is None else limit.when(F.col("population") == p, F.lit(n))
    eligible = sizes.groupBy("population", "rule").agg(
        F.count(F.lit(1)).alias("num_categories"),
        F.min(F.coalesce(F.col("n"), F.lit(0))).alias("min_n"),
    ).filter((F.col("num_categories") >= 2) & (F.col("min_n") >= limit))
    welch = welch_tests(counts).select("population", "rule", F.lit("t-test").alias("test"),
                                      F.col("t").alias("statistic"), "p_value")
    kw = kruskal_tests(counts).select("population", "rule", F.lit("Kruskal-Wallis").alias("test"),
                                     F.col("h").alias("statistic"), "p_value")
    tests = welch.unionByName(kw)
    j = eligible.join(tests, ["population", "rule"])
    w = Window.partitionBy("population").orderBy(_significant(F.col("p_value")).asc_nulls_last(),
                                                 rule_number(F.col("rule")))
    return j.select(
        "population", "rule", F.col("num_categories").cast("int").alias("num_categories"), "test", "statistic",
        "p_value", F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"),
        F.row_number().over(w).alias("rank"),
    )


def woe_table(counts: DataFrame, floor: float = 1e-6) -> DataFrame:
    """Weight of evidence per rule value: good (0) and bad (1) shares, a zero share
    floored at ``floor``, ``woe = ln(good/bad)`` and the value's IV part."""
    per_value = counts.groupBy("rule", "value").agg(
        F.coalesce(F.sum(F.when(F.col("y").isNotNull(), F.col("c"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("y") == 0, F.col("c"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("y") == 1, F.col("c"))), F.lit(0)).alias("bad"),
    )
    totals = per_value.groupBy("rule").agg(F.sum("good").alias("_g"), F.sum("bad").alias("_b"))
    j = per_value.join(totals, "rule")
    both = (F.col("_g") > 0) & (F.col("_b") > 0)

    def dist(c: str, tot: str) -> Column:
        d = F.col(c) / F.col(tot)
        return F.when(both, F.when(d == 0, F.lit(floor)).otherwise(d))

    j = j.withColumn("good_dist", dist("good", "_g")).withColumn("bad_dist", dist("bad", "_b"))
    woe = F.log(F.col("good_dist") / F.col("bad_dist"))
    return j.select(
        "rule", F.col("value").cast("int").alias("value"), F.col("total").cast("bigint").alias("total"),
        F.col("good").cast("bigint").alias("good"), F.col("bad").cast("bigint").alias("bad"), "good_dist",
        "bad_dist", woe.alias("woe"), ((F.col("good_dist") - F.col("bad_dist")) * woe).alias("iv_part"),
    )


def information_value(woe: DataFrame, strong_above: float = 0.2) -> DataFrame:
    """IV per rule with a strong flag and a rank (IV descending, NULL last)."""
    iv = woe.groupBy("rule").agg(
        F.when(F.count("iv_part") > 0, F.sum("iv_part")).alias("iv")
    )
    w = Window.orderBy(F.round("iv", RANK_DIGITS).desc_nulls_last(), rule_number(F.col("rule")))
    return iv.select(
        "rule", "iv", F.coalesce(F.col("iv") > strong_above, F.lit(False)).alias("strong"),
        F.row_number().over(w).alias("rank"),
    )


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Pairwise-complete Pearson correlation and the count of complete rows; NULL when
    fewer than two complete rows or a constant side."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), r), F.regr_count(y, x)


def correlation_pairs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``names`` (diagonal included) with n and Pearson r, from one
    aggregate pass."""
    aggs = []
    for a in names:
        for b in names:
            r, n = pearson(F.col(a).cast("double"), F.col(b).cast("double"))
            aggs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"), r.alias("corr")))
    return df.agg(F.array(*aggs).alias("pairs")).select(F.explode("pairs").alias("p")).select("p.*")


def target_correlations(base: DataFrame, features: Sequence[str], rank_target: str, other_target: str,
                        k: int = 15) -> DataFrame:
    """Features ranked by their signed correlation with ``rank_target`` (NULL last, ties
    by name), the first ``k`` kept, with the correlation with ``other_target`` beside."""
    names = F.array(*[F.lit(f) for f in features])
    long = base.select(
        rank_target, other_target, F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("_p", "v")
    ).withColumn("feature", F.element_at(names, F.col("_p") + 1)).drop("_p")
    r1, _ = pearson(F.col("v"), F.col(rank_target).cast("double"))
    r2, _ = pearson(F.col("v"), F.col(other_target).cast("double"))
    corr = long.groupBy("feature").agg(r2.alias(f"corr_{other_target}"), r1.alias(f"corr_{rank_target}"))
    key = F.round(f"corr_{rank_target}", RANK_DIGITS).desc_nulls_last()
    top = corr.orderBy(key, F.col("feature")).limit(k)
    w = Window.orderBy(key, F.col("feature"))
    return top.withColumn("rank", F.row_number().over(w))
