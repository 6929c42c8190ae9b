"""Segments of low and high delinquency: a decision tree on the rules of issued loans.

The tree has at most 15 splits, so it lives on Spark's driver, while every level of it takes
one pass that counts loans by segment, rule and value. No loan is moved or sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.sources.schemas import RULES

MAX_CONDITIONS, MIN_LOANS = 4, 100
#: Impurities closer than this are equal.
EQUAL = 1e-12


@dataclass
class Segment:
    """Applications that meet ``conditions``; a split one has two parts, at most and above ``value``."""

    number: int
    conditions: tuple[str, ...] = ()
    rule: str | None = None
    value: int | None = None
    parts: tuple[Segment, ...] = ()

    def split(self, rule: str, value: int) -> tuple[Segment, ...]:
        self.rule, self.value = rule, value
        self.parts = tuple(Segment(2 * self.number + k, (*self.conditions, f"{rule}{sign}{value}")) for k, sign in enumerate(("<=", ">")))
        return self.parts

    def final(self) -> list[Segment]:
        return [x for part in self.parts for x in part.final()] if self.parts else [self]

    def place(self) -> Column:
        """The number of the final segment that a row belongs to."""
        if not self.parts:
            return F.lit(self.number)
        low, high = self.parts
        return F.when(F.col(self.rule) <= self.value, low.place()).otherwise(high.place())


def _impurity(n: Column, bad: Column) -> Column:
    return 2 * (bad / n) * (1 - bad / n)


def best_splits(loans: DataFrame, min_loans: int = MIN_LOANS) -> DataFrame:
    """(segment, at, value): the split of each segment of ``loans`` (segment, label, rules) that most
    lowers the Gini impurity, if one does; ``at`` is the rule's place. Ties go to the first rule and value."""
    long = loans.select("segment", "label", F.posexplode(F.array(*[F.col(r).cast("long") for r in RULES])).alias("at", "value"))
    counts = long.groupBy("segment", "at", "value").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    rule = Window.partitionBy("segment", "at")
    upto = rule.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = counts.select("segment", "at", "value", F.sum("n").over(upto).alias("n"), F.sum("bad").over(upto).alias("bad"),
                         F.sum("n").over(rule).alias("all_n"), F.sum("bad").over(rule).alias("all_bad"))
    n, bad, rest, rest_bad = F.col("n"), F.col("bad"), F.col("all_n") - F.col("n"), F.col("all_bad") - F.col("bad")
    sums = sums.filter((n >= min_loans) & (rest >= min_loans))
    after = (n * _impurity(n, bad) + rest * _impurity(rest, rest_bad)) / F.col("all_n")
    sums = sums.select("segment", "at", "value", (_impurity(F.col("all_n"), F.col("all_bad")) - after).alias("gain")).filter(F.col("gain") >= EQUAL)
    most = sums.groupBy("segment").agg(F.max("gain").alias("most"))  # one row per segment
    first = F.min(F.struct("at", "value")).alias("split")
    return sums.join(F.broadcast(most), "segment").filter(F.col("most") - F.col("gain") < EQUAL).groupBy("segment").agg(first).select("segment", "split.*")


def risk_segments(rows: DataFrame, min_loans: int = MIN_LOANS) -> DataFrame:
    """Final segments of ``rows`` (label, NULL for unlabelled applications, and the rules without
    NULL) with their applications, loans and share of bad loans. Reads ``rows`` once per level."""
    root = Segment(1)
    level = {1: root}
    for _ in range(MAX_CONDITIONS):
        loans = rows.filter("label IS NOT NULL").withColumn("segment", root.place()).filter(F.col("segment").isin(list(level)))
        splits = best_splits(loans, min_loans).collect()  # at most one per segment
        level = {part.number: part for s in splits for part in level[s.segment].split(RULES[s.at], s.value)}
        if not level:
            break
    names = rows.sparkSession.createDataFrame([(x.number, " & ".join(x.conditions)) for x in root.final()], "segment int, conditions string")
    counts = rows.groupBy(root.place().alias("segment")).agg(F.count("*").alias("applications"), F.count("label").alias("loans"), F.sum("label").alias("bad"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return names.join(counts, "segment", "left").select("conditions", zero("applications").alias("applications"), zero("loans").alias("loans"),
                                                       zero("bad").alias("bad_loans"), F.when(F.col("loans") > 0, F.col("bad") / F.col("loans")).alias("bad_rate"))
