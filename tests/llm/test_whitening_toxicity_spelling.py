"""Whitening, toxicity and spelling groups against brute force, on rows made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sellerlens.llm import spelling, toxicity, whitening

VECTORS = "vec_id long, embedding array<float>, whitened string"


def scaled(rows):
    return np.floor(64 * np.array(rows, np.float32).astype(float)).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("shift", [0, 50])
def test_whitening_equals_eigenvectors(spark, shift):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) + shift).astype(np.float32).tolist()
    good += good[:20]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + odd)] + [(None, good[0], None)], VECTORS).repartition(4)
    x = scaled(good + [good[0]])
    centred = x - x.mean(0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    e, v = e[::-1], v[:, ::-1]
    model = whitening.fit_whitening(df, 3)
    assert (model.n, model.components.shape) == (len(x), (5, 3))
    assert np.allclose(np.abs((model.components * v[:, :3]).sum(0)), 1, atol=1e-9)
    assert np.allclose(model.explained, e[:3] / e.sum(), rtol=1e-9)
    assert whitening.identity_error(df, model) < 1e-9
    found = {r.vec_id: r for r in model.apply(df).collect()}
    assert set(found) == {*range(len(good)), None}
    want = centred @ model.components / np.sqrt(e[:3])
    sums = [int(s) for s in x.sum(0)]
    for i in range(len(good)):
        assert np.allclose(found[i].whitened, want[i], atol=1e-9)
        assert found[i].deviation == sum((len(x) * int(c) - s) ** 2 for c, s in zip(x[i], sums))


def test_whitening_of_dependent_equal_and_missing_vectors(spark):
    make = lambda rows: spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], VECTORS)
    draw = np.random.default_rng(4)
    flat = [[a, 2 * a, b, 0.0] for a, b in draw.integers(-9, 9, (50, 2)).astype(float).tolist()]
    model = whitening.fit_whitening(make(flat), 9)
    assert (model.variances > 0).tolist() == [True, True, False, False]
    assert whitening.identity_error(make(flat), model) < 1e-9
    assert model.apply(make(flat)).first().whitened[2:] == [None, None]
    one = whitening.fit_whitening(make([[1.0, 2.0]]), 2)
    assert whitening.identity_error(make([[1.0, 2.0]]), one) == 0
    assert [(r.deviation, r.whitened) for r in one.apply(make([[1.0, 2.0]])).collect()] == [(0, [None, None])]
    assert whitening.fit_whitening(make([None, []]), 2) is None
    far = make([[2e9, 0.0], [-2e9, 1.0]])  # the exact sum does not fit a long
    assert [r.deviation for r in whitening.fit_whitening(far, 2).apply(far).collect()] == [None, None]


def _insults(draw, n, insults):
    """Made-up texts of nonsense words; every other one holds made-up insults."""
    plain = ["".join(draw.choice(list("bcdfglmnprst"), 3)) + "a" + "".join(draw.choice(list("eiouvz"), 3)) for _ in range(300)]
    for i in range(n):
        words = draw.choice(plain, 80).tolist()
        if i % 2:
            for at in draw.integers(0, 80, 3):
                words[at] = str(draw.choice(insults))
        yield i, " ".join(words), i % 2


def test_toxicity_finds_unseen_misspellings_in_held_out_texts(spark):
    draw = np.random.default_rng(5)
    rows = list(_insults(draw, 600, ["grumblewort", "snotgoblin", "muckbrain"]))
    docs = spark.createDataFrame([(i, t, "kept") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(1, 0), (None, 1), (10_000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    test = list(_insults(np.random.default_rng(6), 200, ["grumblwort", "snotgobblin", "muckbrian", "SnotGoblin!"]))
    odd = [(1000, None, 0), (1001, "", 0), (1002, "word " * 200_000, 0), (1003, "x" * 300_000, 0), (None, "no id", 0)]
    scored = model.apply(spark.createDataFrame([(i, t, 1.0) for i, t, _ in test + odd], "doc_id long, text string, toxicity double"))
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    assert len(found) == len(test) + len(odd) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= toxicity.THRESHOLD) == bool(x) for i, _, x in test]) > 0.95


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert len({model.score(t) for t in ("a b", "", None, "c")}) == 1
    assert model.apply(docs.limit(0)).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _groups(rows):
    """The same result from all pairs of words."""
    total = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            total[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    n = {w: c for w, c in total.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return out


@pytest.mark.parametrize("task_words", [12, 50_000])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    draw = np.random.default_rng(7)
    letters = list("abÀé")
    words = ["".join(draw.choice(letters, draw.integers(4, 8))) for _ in range(150)]
    weights = 1 / np.arange(1, 151)
    rows = [(i, " ".join(draw.choice(words, 60, p=weights / weights.sum()))) for i in range(60)]
    rows += [(None, "aaaaaa aaaaaa, AAAAAA 9aaaaa_aaaaa-aaaaa"), (70, None), (71, ""), (72, "日本語 ÀÀÀÀÀ×ÀÀÀÀÀ÷ ÀÀÀÀÀ ÀÀÀÀÀ")]
    rows += rows[:5] + [(73, "z" * 5000 + " " + "z" * 5000 + " " + "z" * 4999 + " " + "z" * 5000 + (" " + "z" * 4999) * 2)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, word int").repartition(3)
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == _groups(rows) and len(found) == len({r.word for r in found})
    assert {r.form for r in found} > {None}


def test_spelling_groups_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
