"""Distribution tails as Column expressions, evaluated in the JVM by the special
functions of commons-math3, which ships with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    ok = F.lit(True)
    for a in args:
        ok = ok & a.isNotNull() & ~F.isnan(a)
    return F.when(ok, F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t tail: ``I_{df/(df+t^2)}(df/2, 1/2)``."""
    x = F.try_divide(df, df + t * t)
    return _call(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))


def chi2_upper_p(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: ``Q(dof/2, stat/2)``."""
    return _call(_GAMMA, "regularizedGammaQ", dof / F.lit(2.0), stat / F.lit(2.0))
