"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling that
no training text holds still lies near the word it stands for. A text's vector is the
average over its words, repeats damped, and a linear softmax tells clean from toxic. Vectors
and softmax are trained together, in numpy, on a bounded sample of labelled texts.

The softmax is linear, so a trained model comes down to one number per n-gram bucket: 2^17
numbers whatever the corpus, which go to every worker. Texts are scored whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged
from sellerlens.session import ship_package

BUCKET_BITS = 17
#: Labelled documents that a model is fitted on, and distinct words read of each.
SAMPLE_ROWS = 10_000
SAMPLE_WORDS = 2_000
DIMENSIONS = 8
STEPS = 200
#: Weight of the neutral words that every average holds, so that a few words prove little.
NEUTRAL_WORDS = 20
#: A text scoring this or more is predicted toxic.
THRESHOLD = 0.3

_WORD = re.compile(r"\w{1,40}")  # longer runs are read in pieces
_SCALE = 300  # single words are a small part of an average
_CACHED_WORDS = 500_000


def word_weights(text: str | None):
    """(distinct words of ``text``, their weights): a word found n times weighs 1 + ln n."""
    from collections import Counter

    import numpy as np

    counts = Counter(_WORD.findall(text.lower())) if text else {}
    return list(counts), 1 + np.log(np.fromiter(counts.values(), float, len(counts)))


def subwords(word: str) -> list[int]:
    """Buckets of the word and of its character n-grams of length 3 to 5, ends marked."""
    marked = f"<{word}>"
    grams = dict.fromkeys([marked, *[marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]])
    return [crc32(g.encode()) >> (32 - BUCKET_BITS) for g in grams]


_known: dict = {}


def _remembered(model: ToxicityModel) -> dict:
    """The word values that this worker has computed for ``model``, also in earlier tasks."""
    name = model.bias, sum(model.values)
    if name not in _known:
        _known.clear()
        _known[name] = {}
    return _known[name]


@dataclass
class ToxicityModel:
    """What each n-gram bucket adds to the toxic side, and the bias towards it."""

    values: list[float]
    bias: float

    def word_value(self, word: str) -> float:
        buckets = subwords(word)
        return sum(map(self.values.__getitem__, buckets)) / len(buckets)

    def score(self, text: str | None, known: dict | None = None) -> float:
        """Probability of the toxic class; a text without words has what the bias gives.
        ``known`` keeps the values of words for the next texts."""
        import numpy as np

        words, weights = word_weights(text)
        known = {} if known is None else known
        if len(known) > _CACHED_WORDS:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = self.word_value(w)
        value = np.fromiter(map(known.__getitem__, words), float, len(words)) @ weights / (weights.sum() + NEUTRAL_WORDS)
        return float(1 / (1 + np.exp(-np.clip(value + self.bias, -700, 700))))

    def apply(self, docs: DataFrame, column: str = "toxicity") -> DataFrame:
        """``docs`` with the score of its column ``text``; a null text counts as empty. A
        column that already has the name is replaced."""
        from collections.abc import Iterator

        import pandas as pd

        ship_package(docs.sparkSession)

        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _remembered(self)
            for texts in batches:
                yield pd.Series([self.score(t, known) for t in texts], dtype=float)

        scored.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return docs.withColumn(column, F.pandas_udf(scored, "double")(F.col("text").cast("string")))


def train(words, text, weight, toxic, steps: int = STEPS) -> ToxicityModel:
    """Fit vectors and softmax: ``words`` (an Arrow dictionary array), the number of each
    one's ``text`` and its ``weight`` there; ``toxic`` says which texts are toxic.

    Full-batch Adam on the mean log-loss. Since the softmax is linear, every gradient passes
    through one number per bucket, so a step costs a few sums over the words. Words of a
    single text teach nothing about others and are left out.
    """
    import numpy as np

    size, toxic = 1 << BUCKET_BITS, np.asarray(toxic, float)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = np.array([np.log(rate / (1 - rate))])
    if not 0 < toxic.sum() < len(toxic):  # nothing to tell apart
        return ToxicityModel([0.0] * size, float(bias[0]))
    share = weight / (np.bincount(text, weight, len(toxic)) + NEUTRAL_WORDS)[text]
    code = words.indices.to_numpy()
    common = np.bincount(code) > 1
    used = common[code]
    word, text, share = (np.cumsum(common) - 1)[code[used]], text[used], share[used] * _SCALE
    grams = [subwords(w) for w, c in zip(words.dictionary.to_pylist(), common) if c]
    n_grams = np.array([len(g) for g in grams])
    gram = np.array([b for g in grams for b in g], np.int64)
    holder = np.repeat(np.arange(len(grams)), n_grams)

    draw = np.random.default_rng(0)
    vectors, softmax = draw.normal(0, 0.01, (size, DIMENSIONS)), draw.normal(0, DIMENSIONS ** -0.5, DIMENSIONS)
    parameters = [vectors, softmax, bias]
    means, squares = [np.zeros_like(p) for p in parameters], [0.0, 0.0, 0.0]
    for step in range(1, steps + 1):
        word_value = np.bincount(holder, (vectors @ softmax)[gram], len(grams)) / n_grams
        value = np.bincount(text, share * word_value[word], len(toxic)) + bias
        error = (1 / (1 + np.exp(-np.clip(value, -700, 700))) - toxic) / len(toxic)
        by_word = np.bincount(word, share * error[text], len(grams)) / n_grams
        by_bucket = np.bincount(gram, by_word[holder], size)
        gradients = [np.outer(by_bucket, softmax) + 1e-5 * vectors, by_bucket @ vectors, error.sum(keepdims=True)]
        # One step size for all vectors: with one each, rare n-grams would be learnt by heart.
        for k, (p, g) in enumerate(zip(parameters, gradients)):
            means[k] += 0.1 * (g - means[k])
            squares[k] += 0.01 * ((g * g).mean() - squares[k])
            p -= 0.005 * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-12)
    return ToxicityModel((_SCALE * (vectors @ softmax)).tolist(), float(bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) covers.

    At most ``sample_rows`` labels are used, chosen by a hash of their id, and SAMPLE_WORDS
    distinct words of each text, spread over it. Labels with nulls or for absent documents
    are ignored; a document labelled twice is toxic if one label says so. Without labels of
    both kinds every text gets the same score.
    """
    import numpy as np

    ship_package(docs.sparkSession)
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)  # small enough to broadcast

    def bags(batches):
        import pyarrow as pa

        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                words, weights = word_weights(text)
                take = np.unique(np.linspace(0, len(words) - 1, min(len(words), SAMPLE_WORDS)).astype(int))
                found.append(([words[i] for i in take], weights[take].astype(np.float32)))
            yield pa.record_batch({"words": pa.array([f[0] for f in found], pa.list_(pa.string())),
                                   "weights": pa.array([f[1] for f in found], pa.list_(pa.float32())), "toxic": batch.column(1)})

    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = staged(sample.mapInArrow(bags, "words array<string>, weights array<float>, toxic int"), "toxicity-sample")
    rows = sample.toArrow().combine_chunks()
    lengths = rows["words"].combine_chunks().value_lengths().to_numpy() if len(rows) else np.zeros(0, int)
    words = rows["words"].combine_chunks().flatten().dictionary_encode()
    weights = rows["weights"].combine_chunks().flatten().to_numpy().astype(float)
    return train(words, np.repeat(np.arange(len(rows)), lengths), weights, rows["toxic"].to_numpy())
