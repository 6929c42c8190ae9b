"""Near-duplicate vectors through cells of the E8 lattice.

Each of several tables projects the unit vectors onto two random 8-dimensional spaces and
rounds both projections to E8, the densest lattice there. A vector is filed under its own
cell and under neighbouring ones, so that close vectors on two sides of a border meet.
Vectors that share a cell are compared by cosine, and verified links make components.
All links of a vector lie inside its component, so comparing its members once more gives
every vector's number of links.

Equal vectors are one class with a count. A cell or component of any size is compared in
square blocks, each a matrix product of bounded size, and only sums or a spanning set of
links leave a block, never its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.components import connected_components
from sellerlens.llm.staging import staged
from sellerlens.session import ship_package

TABLES = 4
#: Distance scale of the lattice for unit vectors; close ones lie within 0.2 at cosine 0.98.
CELL_SIZE = 0.6
BLOCK_ROWS = 1000
TASK_ROWS = 10_000


def lattice_points(y):
    """(the nearest E8 point of each row of ``y``, the nearest in the other half), doubled to
    whole numbers. E8 is the union of D8, whole coordinates of even sum, and D8 + 1/2."""
    import numpy as np

    def even(x):
        r = np.round(x)
        gap = x - r
        worst = np.abs(gap).argmax(-1)
        rows = np.flatnonzero(r.sum(-1) % 2)
        r[rows, worst[rows]] += np.where(gap[rows, worst[rows]] < 0, -1, 1)
        return r

    a, b = even(y), even(y - 0.5) + 0.5
    first = (((y - a) ** 2).sum(-1) <= ((y - b) ** 2).sum(-1))[:, None]
    return (2 * np.where(first, a, b)).astype(np.int64), (2 * np.where(first, b, a)).astype(np.int64)


def cells(unit, tables: int = TABLES, size: float = CELL_SIZE):
    """Cell numbers (rows, 4 x tables) of unit vectors: own and neighbouring cells."""
    import numpy as np

    out = []
    for table in range(tables):
        draw = np.random.default_rng(table)
        codes = []
        for _ in range(2):
            projection = draw.standard_normal((unit.shape[1], 8)) / np.sqrt(8)
            factors = draw.integers(1 << 62, size=8) * 2 + 1
            codes.append([p @ factors for p in lattice_points(unit @ projection / size)])
        out += [a * 31 + b + table for a in codes[0] for b in codes[1]]
    return np.stack(out, 1)


def unit_rows(vectors):
    """The vectors as rows of length 1; scaled first, so that squares neither overflow nor vanish."""
    import numpy as np

    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _blocks(rows: DataFrame) -> DataFrame:
    """(unit, part, id): members of a key dealt into parts of about BLOCK_ROWS, and every pair
    of a key's parts, or a part with itself, as one unit."""
    sizes = staged(rows.groupBy("key").count().filter("count > 1"), "cell-sizes")
    parts = F.ceil(F.col("count") / BLOCK_ROWS)
    dealt = rows.join(sizes, "key").select("key", "id", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return dealt.select("id", F.struct("key", low.alias("a"), high.alias("b")).alias("unit"), (F.col("part") == low).alias("low"))


def _compared(units: DataFrame, classes: DataFrame, compare, schema: str) -> DataFrame:
    """Run ``compare(ids, low, copies, unit vectors)`` for every unit, many units to a task."""
    units = staged(units, "units")
    tasks = 1 + units.count() // TASK_ROWS
    rows = units.join(classes.select("id", "embedding", "copies"), "id").select(
        "id", "low", "copies", "embedding", F.xxhash64("unit").alias("unit"), F.pmod(F.xxhash64("unit"), F.lit(tasks)).alias("task"))

    def run(frame):
        import numpy as np
        import pandas as pd

        order = np.argsort(frame.unit.to_numpy(), kind="stable")
        ids, low, copies = (frame[c].to_numpy()[order] for c in ("id", "low", "copies"))
        vectors, unit = frame.embedding.to_numpy()[order], frame.unit.to_numpy()[order]
        edges = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(unit)]
        found = [compare(ids[a:b], low[a:b], copies[a:b], unit_rows(vectors[a:b])) for a, b in zip(edges, edges[1:]) if b - a > 1]
        columns = [x.split()[0] for x in schema.split(", ")]
        return pd.DataFrame(np.concatenate([np.zeros((0, len(columns)), np.int64), *found]), columns=columns)

    return rows.groupBy("task").applyInPandas(run, schema)


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) as vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is ``threshold`` or more.
    Null labels, and vectors that are null, zero or hold null or non-finite numbers, link
    with nothing, and neither do vectors of different lengths. Repeated rows are vectors of
    their own. component_id is the smallest vec_id reachable; a vector is kept if it is its own.
    """
    import numpy as np

    ship_package(vectors.sparkSession)
    v = F.col("embedding").cast("array<double>")
    vectors = vectors.select("vec_id", "label", v.alias("embedding"), (_usable(v) & F.col("label").isNotNull()).alias("usable"))
    classes = vectors.filter("usable").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
    classes = staged(classes, "vector-classes")
    classes = staged(classes.withColumn("id", F.monotonically_increasing_id()), "vector-classes")

    def filed(batches):
        import pyarrow as pa

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                found = cells(unit_rows(lists.take(pa.array(rows)).to_numpy(zero_copy_only=False))) + int(n)
                yield pa.record_batch({"id": pa.array(np.repeat(ids[rows], found.shape[1])), "cell": pa.array(found.reshape(-1))})

    def link(ids, low, copies, unit):
        near = unit @ unit.T >= threshold
        left, links = np.ones(len(ids), bool), []
        while left.any():
            front = np.array([left.argmax()])
            left[front] = False
            while len(front):  # breadth first, so that the links span the block's components
                new = np.flatnonzero(near[front].any(0) & left)
                links.append(np.stack([ids[front[near[np.ix_(front, new)].argmax(0)]], ids[new]], 1) if len(new) else np.zeros((0, 2), np.int64))
                left[new] = False
                front = new
        return np.concatenate(links)

    def count(ids, low, copies, unit):
        if low.all():
            return np.stack([ids, (unit @ unit.T >= threshold) @ copies - copies], 1)  # a vector is near itself
        near = unit[low] @ unit[~low].T >= threshold
        return np.concatenate([np.stack([ids[low], near @ copies[~low]], 1), np.stack([ids[~low], near.T @ copies[low]], 1)])

    places = classes.select("id", "embedding").mapInArrow(filed, "id long, cell long").join(classes.select("id", "label"), "id")
    places = staged(places.select(F.struct("label", "cell").alias("key"), "id").distinct(), "cells")
    roots = connected_components(_compared(_blocks(places), classes, link, "a long, b long"))
    links = _compared(_blocks(roots.select(F.col("root").alias("key"), F.col("node").alias("id"))), classes, count, "id long, n long")
    links = links.groupBy("id").agg(F.sum("n").alias("n"))
    named = classes.select("id", "label", "embedding", "copies", "smallest").join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("root", F.coalesce("root", "id"))
    names = named.groupBy("root").agg(F.min("smallest").alias("component"))
    named = staged(named.join(names, "root").join(links, "id", "left").select(
        "label", "embedding", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")).withColumn("usable", F.lit(True)), "vector-links")
    component = F.coalesce("component", "vec_id")
    return vectors.join(named, ["usable", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
