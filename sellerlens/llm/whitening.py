"""Whitening of embeddings by shifted Cholesky QR.

The centred rows A of all vectors are orthogonalised in a few passes. Each pass sums the
Gram matrix of the rows over all partitions, takes its Cholesky factor and solves the rows
against it; a shift in front of the first factor keeps it well defined for vectors that are
nearly dependent. The factors compose to R of A = QR, and the SVD of R gives the components
and their variances. No pass moves rows: only d x d sums leave a partition.

Entries are scaled to whole numbers before anything is summed, so means are exact and the
result depends on neither order nor partitioning beyond the last digits of double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.session import ship_package

#: An entry c counts as floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Larger entries could not be summed exactly; vectors that hold one are unusable.
LARGEST = 2.0 ** 31
PASSES = 3


def whole_numbers(column, width: int | None = None):
    """(row numbers, whole entries) of an Arrow column of vectors, by length: a dict from
    length to both, only for ``width`` if it is given. Vectors that are null, empty or hold
    null, non-finite or too large entries are left out."""
    import numpy as np
    import pyarrow as pa

    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = {}
    for n in [width] if width else np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == n)
        rows = values[np.repeat(lengths == n, lengths)].reshape(-1, n)
        good = (np.abs(rows) < LARGEST).all(1)  # false for NaN too
        out[n] = at[good], np.floor(SCALE * rows[good]).astype(np.int64) + OFFSET
    return out


@dataclass
class Whitening:
    """``components`` (d x k, unit columns by falling variance) of ``n`` vectors of length
    ``width``, with ``variances`` and ``explained`` shares. The vectors' sums are kept as
    ``floor`` (per vector) and ``rest``, so that no product of large numbers overflows."""

    width: int
    n: int
    floor: object
    rest: object
    components: object
    variances: object
    explained: object

    def centred(self, x):
        """x minus the mean."""
        return (x - self.floor) - self.rest / self.n

    def project(self, x):
        """Whitened values of whole rows ``x``; NaN for components without variance."""
        import numpy as np

        with np.errstate(divide="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return self.centred(x) @ self.components * scale

    def apply(self, vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
        """One row per usable vector: its ``key``, ``deviation`` (the exact sum of
        (n x - sums)^2, NULL where a long cannot hold it) and ``whitened``, an array."""
        ship_package(vectors.sparkSession)
        rows = vectors.select(key, column)
        kind = rows.schema[key].dataType.simpleString()

        def run(batches):
            import numpy as np
            import pyarrow as pa

            for batch in batches:
                at, x = whole_numbers(batch.column(1), self.width)[self.width]
                values = self.project(x)
                arrays = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), from_pandas=True))
                yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(self._deviation(x), pa.int64()), arrays],
                                      ["key", "deviation", "whitened"])

        return rows.mapInArrow(run, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key)

    def _deviation(self, x):
        import numpy as np

        if ((self.centred(x) * self.n) ** 2).sum(1).max(initial=0) < 2.0 ** 62:
            return (((x - self.floor) * self.n - self.rest) ** 2).sum(1)
        exact = (((x - self.floor).astype(object) * self.n - self.rest) ** 2).sum(1)
        return [int(v) if v < 2 ** 63 else None for v in exact]


def _summed(vectors: DataFrame, width: int, rows_of):
    """The sum over all usable vectors of M'M for M = ``rows_of(whole entries)``, in numpy."""
    import numpy as np

    def gram(batches):
        import pyarrow as pa

        total = 0
        for batch in batches:
            m = rows_of(whole_numbers(batch.column(0), width)[width][1])
            total = total + m.T @ m
        if np.ndim(total):
            for i, row in enumerate(total):  # one row of the matrix at a time
                yield pa.record_batch({"i": pa.array(np.full(len(row), i)), "j": pa.array(np.arange(len(row))), "v": pa.array(row)})

    sums = vectors.mapInArrow(gram, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    found = sums.toPandas()  # d x d numbers
    size = int(found.i.max()) + 1
    out = np.zeros((size, size))
    out[found.i, found.j] = found.v
    return (out + out.T) / 2


def _sums(vectors: DataFrame):
    """(length, number of vectors, exact sums) of the commonest vector length; the longest of
    equally common ones. None without usable vectors."""
    def count(batches):
        import pyarrow as pa

        totals = {}
        for batch in batches:
            for width, (at, x) in whole_numbers(batch.column(0)).items():
                n, sums = totals.get(width, (0, 0))
                totals[width] = n + len(at), sums + x.sum(0)
        for width, (n, sums) in totals.items():
            yield pa.record_batch({"width": pa.array([width] * width), "i": pa.array(range(width)), "n": pa.array([n] * width), "s": pa.array(sums)})

    parts = vectors.mapInArrow(count, "width long, i long, n long, s long").groupBy("width", "i").agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    best = parts.filter("n > 0").groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "s"))).alias("s"))
    return best.orderBy(F.desc("n"), F.desc("width")).first()


def fit_whitening(vectors: DataFrame, components: int, column: str = "embedding") -> Whitening | None:
    """Fit on all usable vectors in ``column``: not null, without null or non-finite entries
    and as long as most others. At most ``components`` components come back, fewer if the
    vectors are shorter. None if no vector is usable."""
    import numpy as np

    ship_package(vectors.sparkSession)
    vectors = vectors.select(column)
    total = _sums(vectors)
    if total is None:
        return None
    width, n = total.width, total.n
    floor, rest = (np.array(v, np.int64) for v in zip(*(divmod(int(s.s), n) for s in total.s)))
    mean = Whitening(width, n, floor, rest, None, None, None)
    factors, tiny = [], np.finfo(float).eps

    def orthogonal(x):
        rows = mean.centred(x).T
        for lower in factors:
            rows = np.linalg.solve(lower, rows)
        return rows.T

    for step in range(PASSES):
        gram = _summed(vectors, width, orthogonal)
        shift = 11 * width * (width + 1 + (0 if step else n)) * tiny * np.trace(gram)
        if not shift:  # all vectors are equal
            factors = [np.zeros((width, width))]
            break
        if step == 0 or np.linalg.eigvalsh(gram)[0] < shift:  # dependent directions stay near zero
            gram = gram + shift * np.eye(width)
        factors.append(np.linalg.cholesky(gram))
    product = np.eye(width)
    for lower in factors:
        product = lower.T @ product
    _, spread, turned = np.linalg.svd(product)
    variances = spread ** 2 / n
    variances[variances < variances[0] * width * tiny] = 0
    turned = turned[:components].T
    signs = np.sign(turned[np.abs(turned).argmax(0), np.arange(turned.shape[1])])
    share = variances / variances.sum() if variances.sum() else np.full(width, np.nan)
    return Whitening(width, n, floor, rest, turned * signs, variances[:components], share[:components])


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over
    components with variance, measured by one more pass; 0 without such components."""
    import numpy as np

    used = model.variances > 0
    if not used.any():
        return 0.0
    ship_package(vectors.sparkSession)
    covariance = _summed(vectors.select(column), model.width, lambda x: model.project(x)[:, used]) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())
