"""The segment tree against a plain search through all splits, on made-up applications."""

import numpy as np
import pytest

from sellerlens.operators import risk_segments
from sellerlens.sources.schemas import RULES


def plain_tree(x, y, least, conditions=()):
    def impurity(z):
        return 2 * z.mean() * (1 - z.mean())

    best = (1e-12, None)
    for r in range(x.shape[1]) if len(conditions) < 4 and len(y) else ():
        for v in sorted(set(x[:, r].tolist())):
            low = x[:, r] <= v
            if min(low.sum(), (~low).sum()) >= least:
                gain = impurity(y) - (low.sum() * impurity(y[low]) + (~low).sum() * impurity(y[~low])) / len(y)
                if gain >= best[0] + (1e-12 if best[1] else 0):
                    best = (gain, (r, v))
    if best[1] is None:
        return {" & ".join(conditions): (len(y), int(y.sum()))}
    r, v = best[1]
    low = x[:, r] <= v
    return (plain_tree(x[low], y[low], least, (*conditions, f"rule_{r + 1}<={v}"))
            | plain_tree(x[~low], y[~low], least, (*conditions, f"rule_{r + 1}>{v}")))


def table(spark, x, y):
    rows = [(None if label < 0 else int(label), *map(int, row), *[0] * (len(RULES) - len(row))) for row, label in zip(x, y)]
    return spark.createDataFrame(rows, "label int, " + ", ".join(f"{r} int" for r in RULES))


def test_tree_matches_a_plain_search(spark):
    draw = np.random.default_rng(5)
    x = draw.integers(-1, 4, (600, 5))
    x[:, 4] = x[:, 1]  # a tie between two rules in every split
    y = (draw.random(600) < 0.1 + 0.15 * (x[:, 1] > 1) + 0.3 * ((x[:, 0] > 0) & (x[:, 2] < 2))).astype(int)
    y[:40] = -1
    found = {r.conditions: r for r in risk_segments.risk_segments(table(spark, x, y), min_loans=30).collect()}
    want = plain_tree(x[40:], y[40:], 30)
    assert {k: (r.loans, r.bad_loans) for k, r in found.items()} == want and len(want) > 4
    assert sum(r.applications for r in found.values()) == 600
    assert all(r.bad_rate == pytest.approx(r.bad_loans / r.loans) for r in found.values())


@pytest.mark.parametrize("labels", [[], [-1, -1], [0] * 300])
def test_without_a_useful_split_all_stay_together(spark, labels):
    rows = table(spark, np.arange(5 * len(labels)).reshape(-1, 5) % 3, np.array(labels))
    loans = sum(y >= 0 for y in labels)
    assert [tuple(r) for r in risk_segments.risk_segments(rows).collect()] == [("", len(labels), loans, 0, 0.0 if loans else None)]
