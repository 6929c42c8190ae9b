"""Write tokenized documents as entropy-coded blocks and read them back in parallel.

Format. A file set is a folder with two Parquet tables. ``table`` holds one frequency
per token id, summing to 2^20 and shared by all blocks. ``blocks`` holds independent
blocks of whole documents in ascending doc_id order; ``part`` and ``block`` give that
order, ``before`` the ids that its part holds ahead of a block. A block's ids are coded by a static range asymmetric numeral system with 4096
interleaved 64-bit coders: id i belongs to coder i mod 4096. ``words`` are the coders'
32-bit outputs in reading order, ``states`` the coders' states at the block's start and
then at a checkpoint every 2^19 ids, ``positions`` the first word each state set needs.
Any checkpoint can therefore be decoded on its own. ``crc32`` covers the decoded ids.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.staging import new_folder
from sellerlens.llm.tokens import encode_texts
from sellerlens.session import ship_package

SCALE_BITS = 20
LANES = 4096
CHECKPOINT_IDS = 1 << 19
BLOCK_IDS = 1 << 20
BLOCKS = ("part int, block int, before long, doc_ids array<long>, lengths array<long>, n_ids long, words binary, "
          "states binary, positions array<long>, crc32 long")


def scaled_frequencies(counts):
    """Frequencies of at least 1 for every counted id that sum to 2^SCALE_BITS."""
    import numpy as np

    used, total = np.count_nonzero(counts), int(counts.sum())
    if used > 1 << (SCALE_BITS - 1):
        raise ValueError(f"{used} distinct ids are too many for frequencies of {SCALE_BITS} bits")
    free = (1 << SCALE_BITS) - used
    freq = np.where(counts > 0, 1 + (counts.astype(np.float64) * free / max(total, 1)).astype(np.int64), 0)
    if total:
        freq[np.argmax(freq)] += (1 << SCALE_BITS) - freq.sum()
    return freq.astype(np.uint64)


def encode_block(ids, freq):
    """(words, states, positions) of one block; see the module's format notes."""
    import numpy as np

    cum = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, ids[0], dtype=np.int64)
    padded[:len(ids)] = ids
    f, c = freq[padded].reshape(steps, LANES), cum[padded].reshape(steps, LANES)
    limit = f << np.uint64(63 - SCALE_BITS)
    x = np.full(LANES, 1 << 31, dtype=np.uint64)
    low, half, scale = np.uint64(0xFFFFFFFF), np.uint64(32), np.uint64(SCALE_BITS)
    words, states, sizes, written = [], [], [], 0
    for k in range(steps - 1, -1, -1):  # coded backwards, so that it is read forwards
        full = x >= limit[k]
        out = x[full]
        if len(out):
            words.append((out & low).astype("<u4"))
            written += len(out)
            x[full] = out >> half
        q = x // f[k]
        x = (q << scale) + (x - q * f[k]) + c[k]
        if k * LANES % CHECKPOINT_IDS == 0:
            states.append(x.astype("<u8"))
            sizes.append(written)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    return stream.tobytes(), np.concatenate(states[::-1]).tobytes(), [written - s for s in sizes[::-1]]


def decoder(freq):
    """(freq, first slot of each id, id of each slot) for ``decode_block``."""
    import numpy as np

    cum = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    return freq, cum, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))


def decode_block(words: bytes, states: bytes, positions, n_ids: int, tables, checkpoint: int | None = None):
    """Ids of a block, or only of the stretch that starts at one checkpoint."""
    import numpy as np

    freq, cum, symbol = tables
    stream, starts = np.frombuffer(words, "<u4"), np.frombuffer(states, "<u8").reshape(-1, LANES)
    first = checkpoint or 0
    end = n_ids if checkpoint is None else min(n_ids, (checkpoint + 1) * CHECKPOINT_IDS)
    steps = -(-(end - first * CHECKPOINT_IDS) // LANES)
    out = np.empty((steps, LANES), dtype="<u4")
    x, at = starts[first].astype(np.uint64), int(positions[first])
    mask, scale, half, floor = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32), np.uint64(1 << 31)
    for k in range(steps):
        slot = x & mask
        s = symbol[slot]
        out[k] = s
        x = freq[s] * (x >> scale) + slot - cum[s]
        low = np.flatnonzero(x < floor)
        if len(low):
            x[low] = (x[low] << half) | stream[at:at + len(low)]
            at += len(low)
    return out.reshape(-1)[:end - first * CHECKPOINT_IDS]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Tokenize ``docs`` (doc_id, text), end each document with ``end_id`` and write the
    file set to the new folder ``path``. Null texts are empty, null doc_ids come first,
    repeated rows stay; an empty table gives empty tables."""
    import numpy as np

    spark = docs.sparkSession
    ship_package(spark)

    def tokenize(batches):
        import pyarrow as pa
        import zstandard
        from pyspark import TaskContext

        squeeze = zstandard.ZstdCompressor(3)
        end = end_id.to_bytes(4, "little")
        seen = np.zeros(1, np.int64)
        part = TaskContext.get().partitionId()
        names, held, size, block, before = [], [], 0, 0, 0

        def row(last: bool):
            raw = b"".join(held)
            ids = np.frombuffer(raw, "<u4")
            wide = ids.astype("<u2") if len(ids) and ids.max() < 1 << 16 else ids
            found = np.flatnonzero(seen) if last else np.zeros(0, np.int64)
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "before": pa.array([before], pa.int64()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "lengths": pa.array([[len(h) // 4 for h in held]], pa.list_(pa.int64())),
                "width": pa.array([wide.itemsize], pa.int32()), "ids": pa.array([squeeze.compress(wide.tobytes())], pa.binary()),
                "seen": pa.array([found.tolist()], pa.list_(pa.int64())),
                "counts": pa.array([seen[found].tolist()], pa.list_(pa.int64()))})

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(keys), 256):
                for key, ids in zip(keys[at:at + 256], encode_texts(texts.slice(at, 256).to_pylist(), tokenizer_path)):
                    names.append(key)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        seen = _added(seen, held)
                        yield row(False)
                        names, held, size, block, before = [], [], 0, block + 1, before + size
        seen = _added(seen, held)
        yield row(True)

    # Range partitions of doc_id are the parts; the staged ids are coded once their counts are known.
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    staging = new_folder(spark, "token-ids")
    ordered.mapInArrow(tokenize, "part int, block int, before long, doc_ids array<long>, lengths array<long>, width int, ids binary, "
                                 "seen array<long>, counts array<long>").write.option("compression", "none").parquet(staging)
    rows = spark.read.parquet(staging)
    table = (rows.select(F.explode(F.arrays_zip("seen", "counts")).alias("x")).groupBy(F.col("x.seen").alias("id"))
             .agg(F.sum("x.counts").alias("n")))
    found = table.collect()  # at most one row per token id of the vocabulary
    counts = np.zeros(1 + max([r.id for r in found], default=0), np.int64)
    for r in found:
        counts[r.id] = r.n
    freq = scaled_frequencies(counts)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(freq) if f], "id long, frequency long").coalesce(1).write.parquet(f"{path}/table")

    def encode(batches):
        import pyarrow as pa
        import zstandard

        for batch in batches:
            for r in batch.to_pylist():
                if not r["doc_ids"]:
                    continue
                ids = np.frombuffer(zstandard.decompress(r["ids"]), f"<u{r['width']}").astype("<u4")
                words, states, positions = encode_block(ids, freq)
                yield pa.record_batch({
                    "part": pa.array([r["part"]], pa.int32()), "block": pa.array([r["block"]], pa.int32()),
                    "before": pa.array([r["before"]], pa.int64()), "doc_ids": pa.array([r["doc_ids"]], pa.list_(pa.int64())), "lengths": pa.array([r["lengths"]], pa.list_(pa.int64())),
                    "n_ids": pa.array([len(ids)], pa.int64()), "words": pa.array([words], pa.binary()),
                    "states": pa.array([states], pa.binary()), "positions": pa.array([positions], pa.list_(pa.int64())),
                    "crc32": pa.array([zlib.crc32(ids.tobytes())], pa.int64())})

    (rows.drop("seen", "counts").mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def _added(seen, held):
    import numpy as np

    more = np.bincount(np.frombuffer(b"".join(held), "<u4"), minlength=len(seen))
    more[:len(seen)] += seen
    return more


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids of all documents before it), n_tokens
    and ids (little-endian unsigned 32-bit). A block whose checksum fails stops the job."""
    import numpy as np

    ship_package(spark)
    found = spark.read.parquet(f"{path}/table").collect()  # at most one row per token id
    freq = np.zeros(1 + max([r.id for r in found], default=0), np.uint64)
    for r in found:
        freq[r.id] = r.frequency
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    first, total = {}, 0
    for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():  # one row per part
        first[r.part], total = total, total + r.n

    def decode(batches):
        import pyarrow as pa

        tables = decoder(freq)
        for batch in batches:
            for r in batch.to_pylist():
                raw = decode_block(r["words"], r["states"], r["positions"], r["n_ids"], tables).tobytes()
                if zlib.crc32(raw) != r["crc32"]:
                    raise ValueError(f"block {r['block']} of part {r['part']} is damaged")
                ends = np.cumsum(r["lengths"])
                begins = ends - r["lengths"]
                yield pa.record_batch({
                    "doc_id": pa.array(r["doc_ids"], pa.int64()), "start": pa.array(begins + r["before"] + first[r["part"]], pa.int64()),
                    "n_tokens": pa.array(r["lengths"], pa.int64()),
                    "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())})

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
