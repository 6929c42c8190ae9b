"""How far the score and the decision rules of new applications have moved from earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.sources.schemas import RULES
from sellerlens.sources.sinks import staged

#: Width of the score's bands, and the share that stands for a value one side lacks.
SCORE_BAND, NO_SHARE = 50, 0.000001
#: Stability index above which a feature has drifted, in months with enough applications to tell.
DRIFTED_ABOVE, MIN_APPLICATIONS = 0.2, 100


def application_drift(applications: DataFrame, test_from: dt.date) -> DataFrame:
    """Population stability index of ``score`` and every rule for each calendar month from
    ``test_from`` on, against all applications before it.

    NULL is a value like any other, so missing data shows as drift. Without earlier
    applications the index is NULL. Applications are read once and counted by value.
    """
    month = F.when(F.col("application_date") >= F.lit(test_from), F.trunc("application_date", "month"))
    features = ["score", *RULES]
    values = F.array((F.floor(F.col("score") / SCORE_BAND) * SCORE_BAND).cast("long"), *[F.col(r).cast("long") for r in RULES])
    long = applications.filter("application_date IS NOT NULL").select(month.alias("month"), F.posexplode(values).alias("at", "value"))
    counts = staged(long.groupBy("month", "at", "value").agg(F.count("*").alias("n")), "drift_counts")

    earlier, later = counts.filter("month IS NULL"), counts.filter("month IS NOT NULL")
    total = earlier.filter("at = 0").agg(F.sum("n")).first()[0]
    sizes = later.groupBy("at", "month").agg(F.sum("n").alias("applications"))
    none = F.lit(0).cast("long")
    # Every month meets all earlier values, also those it lacks.
    both = earlier.select("at", "value", F.col("n").alias("before")).join(sizes.select("at", "month"), "at").select("at", "month", "value", "before", none.alias("now"))
    both = both.unionByName(later.select("at", "month", "value", none.alias("before"), F.col("n").alias("now")))
    shares = both.groupBy("at", "month", "value").agg(F.sum("before").alias("before"), F.sum("now").alias("now")).join(sizes, ["at", "month"])
    share = lambda n, of: F.when(F.col(n) == 0, NO_SHARE).otherwise(F.col(n) / of)
    b, m = share("before", F.lit(total).cast("double")), share("now", F.col("applications"))
    psi = F.when(F.lit(total is not None), F.sum((m - b) * F.log(m / b)))
    found = shares.groupBy("at", "month").agg(F.first("applications").alias("applications"), psi.alias("psi"))
    drifted = F.coalesce((F.col("psi") > DRIFTED_ABOVE) & (F.col("applications") >= MIN_APPLICATIONS), F.lit(False))
    return found.select(F.get(F.array(*map(F.lit, features)), F.col("at")).alias("feature"), "month", "applications", "psi", drifted.alias("drifted"))
