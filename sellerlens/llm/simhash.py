"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a common neighbour within r bits
of each. Every distinct fingerprint therefore emits its whole ball of radius r, equal
ball points meet in a shuffle, and each fingerprint at a point is linked with the
point's smallest one. A point lies in the ball of at most 1 + 64 fingerprints for r = 1,
so no group can grow, and exact copies are one fingerprint from the start.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.components import connected_components
from sellerlens.llm.staging import staged
from sellerlens.session import ship_package

HASH_SEED = 42


def fingerprint(text: str | None, size: int) -> int:
    """64-bit SimHash over the XXH64 of all ``size``-word shingles, repeats included; A-Z
    count as a-z. A text of fewer words is one shingle; a text without words gives 0."""
    import numpy as np
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    bits = np.arange(256)[:, None] >> np.arange(8) & 1
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ bits for k in range(8)])
    return sum(1 << k for k in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs``."""
    ship_package(docs.sparkSession)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array([f - (f >> 63 << 64) for f in found], pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all values of column ``fingerprint`` within ``max_bits`` (even)."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: its half is the radius of the emitted balls")
    masks = [sum(1 << k for k in ks) for r in range(max_bits // 2 + 1) for ks in combinations(range(64), r)]
    signed = F.array(*[F.lit(m - (m >> 63 << 64)).cast("long") for m in masks])
    ball = prints.select("fingerprint").distinct().select("fingerprint", F.explode(signed).alias("mask"))
    ball = ball.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
    smallest = F.min("fingerprint").over(Window.partitionBy("point"))
    pairs = ball.select(F.col("fingerprint").alias("a"), smallest.alias("b")).filter("a <> b").distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach, the document itself included.
    Texts without words all have fingerprint 0 and are linked like any other; repeated
    rows stay; a row without doc_id takes part but is never a component's name, which is
    null where no document of the component has an id.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    known = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(near_fingerprints(prints, max_bits))
    rooted = staged(known.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    names = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = staged(rooted.join(names, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest doc_id, an id before
    none. Rows count as the same document only if both doc_id and text are equal, so different
    texts under one id are judged each on its own."""
    name = F.xxhash64("doc_id", "text").alias("_near_duplicate_row")
    found = near_duplicates(docs.select(name, "text").withColumnRenamed("_near_duplicate_row", "doc_id"), shingle_words, max_bits)
    named = found.select(F.col("doc_id").alias("_near_duplicate_row"), "component_id").distinct().join(docs.select(name, "doc_id").distinct(), "_near_duplicate_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_near_duplicate_row"))["_near_duplicate_row"]
    kept = named.groupBy("component_id").agg(first.alias("_near_duplicate_row")).select("_near_duplicate_row")
    return docs.withColumn("_near_duplicate_row", name).join(kept, "_near_duplicate_row", "left_semi").dropDuplicates(["_near_duplicate_row"]).select(*docs.columns)
