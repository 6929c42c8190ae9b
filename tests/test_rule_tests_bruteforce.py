"""Welch and Kruskal-Wallis statistics of every rule against a brute-force pandas
and NumPy computation on the same joined rows."""

import numpy as np
import pandas as pd
import pytest

from sellerlens.plans import scoring as P
from sellerlens.sources.schemas import RULES
from tests.conftest import data_dir


def _populations(base: pd.DataFrame):
    first = base["loan_serial_number"] == 0
    return {"all": base, "first": base[first.fillna(False)], "repeat": base[~first.fillna(False)]}


def _midranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="mergesort")
    ranks = np.empty(len(values))
    sv = values[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2.0 + 1
        i = j + 1
    return ranks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_statistics(spark, folder):
    d = data_dir(folder)
    base = P._base(spark, d).select(*RULES, "loan_serial_number", "dpd_20_75").toPandas()
    welch = P.welch_rule_tests(spark, d).toPandas().set_index(["population", "rule"])
    kw = P.kruskal_rule_tests(spark, d).toPandas().set_index(["population", "rule"])
    n_welch = n_kw = 0
    for pop, df in _populations(base).items():
        for r in RULES:
            vals = sorted(df[r].dropna().unique())
            if len(vals) == 2:
                n_welch += 1
                a = df.loc[df[r] == vals[0], "dpd_20_75"].dropna().astype(float).to_numpy()
                b = df.loc[df[r] == vals[1], "dpd_20_75"].dropna().astype(float).to_numpy()
                row = welch.loc[(pop, r)]
                if len(a) < 2 or len(b) < 2 or (a.var(ddof=1) == 0 and b.var(ddof=1) == 0):
                    assert pd.isna(row["t"])
                    continue
                va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
                t = (a.mean() - b.mean()) / np.sqrt(va + vb)
                dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
                assert row["t"] == pytest.approx(t, rel=1e-9, abs=1e-12)
                assert row["df"] == pytest.approx(dof, rel=1e-9)
                assert 0 <= row["p_value"] <= 1
            elif len(vals) >= 3:
                n_kw += 1
                sub = df[df[r].notna() & df["dpd_20_75"].notna()]
                row = kw.loc[(pop, r)]
                assert row["num_categories"] == len(vals)
                y = sub["dpd_20_75"].astype(float).to_numpy()
                groups = sub[r].to_numpy()
                N = len(y)
                ranks = _midranks(y)
                k = len(np.unique(groups))
                _, tcounts = np.unique(y, return_counts=True)
                corr = 1 - (tcounts**3 - tcounts).sum() / (N**3 - N) if N > 1 else 0
                if k < 2 or corr <= 0:
                    assert pd.isna(row["h"])
                    continue
                h = 12 / (N * (N + 1)) * sum(ranks[groups == g].sum() ** 2 / (groups == g).sum()
                                             for g in np.unique(groups)) - 3 * (N + 1)
                assert row["h"] == pytest.approx(h / corr, rel=1e-9)
    assert len(welch) == n_welch and len(kw) == n_kw
