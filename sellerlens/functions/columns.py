"""Scalar Column expressions shared by the jobs. All stay JVM-side."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlens.functions.rules import DEFAULT_TAX_RATE, KEYWORD_RULES, ORG_LABELS, TAX_SURCHARGE


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_labels(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Map values through a small literal table with a ``when`` chain; others get ``default``."""
    c = col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def org_label(c: Column | str, default: str | None = None) -> Column:
    """Organisation label of an account id; unmapped ids get ``default``."""
    return map_labels(c, ORG_LABELS, default).cast("string")


def share(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def strip_all(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def parent_article(c: Column | str) -> Column:
    """The article up to, not including, its last ``-``; unchanged without one."""
    return F.regexp_replace(col(c), r"-[^-]*\z", "")


def bucket(c: Column | str, step: float) -> Column:
    """``floor(x / step) * step`` as an int band; NULL stays NULL."""
    return (F.floor(col(c).cast("double") / F.lit(float(step))) * F.lit(int(step))).cast("int")


def tax_rate(org: Column | str, rates: Mapping[str, float]) -> Column:
    """Organisation tax rate plus the surcharge; unknown and NULL labels pay the default rate."""
    return map_labels(org, rates, DEFAULT_TAX_RATE).cast("double") + F.lit(TAX_SURCHARGE)


def classify_keywords(title: Column | str, subject: Column | str, rules=KEYWORD_RULES) -> Column:
    """First matching keyword rule on the lower-cased title; otherwise the subject as stored."""
    t = F.lower(col(title))
    s_low = F.lower(col(subject))
    expr = None
    for label, all_of, any_of, none_of, subject_has in rules:
        cond = F.lit(True)
        for w in all_of:
            cond = cond & t.contains(w)
        if any_of:
            alt = F.lit(False)
            for w in any_of:
                alt = alt | t.contains(w)
            cond = cond & alt
        for w in none_of:
            cond = cond & ~t.contains(w)
        if subject_has:
            cond = cond & s_low.contains(subject_has)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(col(subject))


def _iso_date(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def parse_day_first(text: Column | str, dotted_only: Column | bool = False) -> Column:
    """Parse a sheet date with ordered, day-first formats.

    ``dd.MM.yyyy``, else ``dd/MM/yy`` (year 2000 + yy), else ``yyyy-MM-dd``; each field
    must have exactly the digits shown and form a real calendar date. With
    ``dotted_only`` only ``dd.MM.yyyy`` is accepted. Anything else gives NULL.
    """
    t = strip_all(text)
    dotted = r"^(\d{2})\.(\d{2})\.(\d{4})$"
    slashed = r"^(\d{2})/(\d{2})/(\d{2})$"
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    d1 = F.when(t.rlike(dotted), _iso_date(F.regexp_extract(t, dotted, 3), F.regexp_extract(t, dotted, 2),
                                           F.regexp_extract(t, dotted, 1)))
    d2 = F.when(t.rlike(slashed), _iso_date(F.concat(F.lit("20"), F.regexp_extract(t, slashed, 3)),
                                            F.regexp_extract(t, slashed, 2), F.regexp_extract(t, slashed, 1)))
    d3 = F.when(t.rlike(iso), _iso_date(F.regexp_extract(t, iso, 1), F.regexp_extract(t, iso, 2),
                                        F.regexp_extract(t, iso, 3)))
    only = dotted_only if isinstance(dotted_only, Column) else F.lit(bool(dotted_only))
    return F.when(only, d1).otherwise(F.coalesce(d1, d2, d3))
