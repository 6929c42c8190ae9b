"""Pack documents into fixed-length token windows with a bounded number of open ones.

Every task tokenizes its documents one after another. Full windows of a long document
are cut off at once; its rest goes to the open window with the least room that still
holds it. When none does, the fullest is closed and a new one opened, so a task never
holds more than ``open_windows`` windows. What is still open when the tasks end is
merged: those pieces are dealt to a few tasks that lay them end to end and cut at the
window's length, which leaves one partly filled window per task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged
from sellerlens.llm.tokens import encode_texts
from sellerlens.session import ship_package

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, open boolean")
#: Tokens of open windows that one merging task lays out.
MERGE_TOKENS = 4_000_000


class _Windows:
    """Sequences of one task: numbered from ``first``, at most ``limit`` open."""

    def __init__(self, length: int, limit: int, first: int):
        self.length, self.limit, self.next = length, limit, first
        self.open: list[list] = []  # [tokens, pieces]

    def close(self, window: list, still_open: bool) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in window[1]:
            yield doc_id, start, len(ids) // 4, ids, total, self.next, offset, still_open
            offset += len(ids) // 4
        self.next += 1

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, size = len(ids) // 4, 4 * self.length
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield from self.close([self.length, [(doc_id, at // 4, ids[at:at + size], total)]], False)
        if whole == len(ids):
            return
        n = total - whole // 4
        piece = (doc_id, whole // 4, ids[whole:], total)
        fits = [w for w in self.open if w[0] + n <= self.length]
        if fits:
            best = max(fits, key=lambda w: w[0])
            best[0] += n
            best[1].append(piece)
            return
        if len(self.open) >= self.limit:
            fullest = max(self.open, key=lambda w: w[0])
            self.open.remove(fullest)
            yield from self.close(fullest, False)
        self.open.append([n, [piece]])


def _batch(rows: list[tuple], schema):
    import pyarrow as pa

    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema():
    import pyarrow as pa

    i = pa.int64()
    return pa.schema([("doc_id", i), ("start", i), ("length", i), ("ids", pa.binary()), ("doc_tokens", i),
                      ("sequence_id", i), ("offset", i), ("open", pa.bool_())])


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, open_windows: int = 64,
                   end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Columns: doc_id, start (its document's tokens before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with the end token), sequence_id and
    offset in that sequence. A null or empty text is its end token alone; repeated rows
    are packed once each; other columns of ``docs`` are ignored. Sequences shorter than
    ``length`` are to be padded by the reader.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def pack(batches):
        from pyspark import TaskContext

        windows = _Windows(length, open_windows, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(names), 256):
                ids = encode_texts(texts.slice(at, 256).to_pylist(), tokenizer_path)
                yield _batch([row for d, x in zip(names[at:at + 256], ids) for row in windows.add(d, x + end)], _schema())
        yield _batch([row for w in windows.open for row in windows.close(w, True)], _schema())

    def merge(batches):
        from pyspark import TaskContext

        number, fill, rows = (1 << 62) + (TaskContext.get().partitionId() << 33), 0, []
        for batch in batches:
            for r in batch.to_pylist():
                ids, start = r["ids"], r["start"]
                while ids:
                    part = ids[:4 * (length - fill)]
                    rows.append((r["doc_id"], start, len(part) // 4, part, r["doc_tokens"], number, fill, False))
                    ids, start, fill = ids[len(part):], start + len(part) // 4, fill + len(part) // 4
                    if fill == length:
                        number, fill = number + 1, 0
            yield _batch(rows, _schema())
            rows = []

    pieces = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES), "packed")
    left = pieces.filter("open")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    merged = staged(left.repartition(1 + tokens // MERGE_TOKENS, "sequence_id").mapInArrow(merge, PIECES), "merged")
    return pieces.filter("NOT open").unionByName(merged).drop("open")
