"""Mix text sources to target weights, word for word, without moving any text.

The documents of a source lie end to end as one stream of words, cut into blocks of
fixed length. A source needs its target divided by its mean block length in slots, and the
mix is a row of output shards of equally many slots. For every shard the number of slots of
each source is drawn from the multinomial of those needs. What chance gave a source beyond
its need, evenly spaced slots of it, then goes to the sources that got too few. The k-th
slot of a source takes the k-th block of a pseudorandom permutation of that source's
blocks; each pass over the source has a permutation of its own. Blocks and slots then meet
by index.

All steps are DataFrame functions. A source of any size is spread over many groups:
prefix sums run in hashed buckets of a few thousand documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged

SPACE = "\\x20\\x09-\\x0D"
BLOCK_WORDS = 64
SHARD_SLOTS = 1024
#: A document is taken at most so many times.
MAX_REPEATS = 3
BUCKET_ROWS = 4000
#: Slots that one task lays out, and shards whose draws are counted together.
TASK_SLOTS = 100_000
RANGE_SHARDS = 64
_ROUNDS = 20


def n_words(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): sources by code point, null last, weigh 1, 2,
    3, repeating, and share the sum of all sizes; no target passes MAX_REPEATS times its
    source's size, and what is over goes to the others by weight.

    With the sources in order of size over weight, the common level of those below their
    limit is the largest of the levels reached by limiting every source before one.
    """
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    weighed = weighed.withColumn("most", F.lit(MAX_REPEATS) * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    ahead = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = weighed.withColumn("level", (F.sum("source_size").over(everything) - ahead) / rest)
    level = level.withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
    return level.select("source", "source_size", "target")


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0 .. n-1 chosen by ``key``
    (swap-or-not: in each round x and its mirror image swap places or stay)."""

    def swap(at: Column, step: Column) -> Column:
        mirror = F.pmod(F.xxhash64(step, *key) - at, n)
        return F.when(F.xxhash64(step, F.greatest(at, mirror), *key) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), x.cast("long"), swap)


def _drawn(low: Column, high: Column, slots: Column, shard: Column, seed: int) -> Column:
    """Of one uniform draw for each of a shard's ``slots``, how many lie from ``low`` to ``high``."""
    draws = F.transform(F.sequence(F.lit(1).cast("long"), slots), lambda slot: F.shiftrightunsigned(F.xxhash64(F.lit(seed), shard, slot), 11) * F.lit(2.0 ** -53))
    return F.size(F.filter(draws, lambda uniform: (uniform >= low) & (uniform < high))).cast("long")


def _slots(sources: DataFrame, total: int, seed: int) -> DataFrame:
    """(key, blocks, shard, slot, rank): ``total`` slots dealt to ``sources`` (key, blocks, need),
    each of which gets exactly its ``need``, ranked from 0."""
    by_key = Window.orderBy("key")
    shares = sources.filter("need > 0").withColumn("high", F.sum("need").over(by_key) / F.lit(float(max(total, 1))))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(by_key), F.lit(0.0)))
    shards = -(-total // SHARD_SLOTS)
    ranges = -(-shards // RANGE_SHARDS)
    drawn = shares.select("key", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(max(ranges, 1) - 1))).alias("range"))
    first = F.col("range").cast("long") * RANGE_SHARDS
    drawn = drawn.repartition(1 + total // TASK_SLOTS, "key", "range").select("key", "low", "high", "range", F.explode(
        F.sequence(first, F.least(first + RANGE_SHARDS, F.lit(max(shards, 1))) - 1)).alias("shard"))
    here = F.least(F.lit(SHARD_SLOTS), F.lit(total) - F.col("shard") * SHARD_SLOTS)
    # Written before it is filtered: Spark would draw once for the filter and again for the result.
    drawn = staged(drawn.select("key", "range", "shard", _drawn(F.col("low"), F.col("high"), here, F.col("shard"), seed).alias("n")), "draws").filter("n > 0")

    sums = drawn.groupBy("key", "range").agg(F.sum("n").alias("slots"))
    heads = sums.select("key", "range", (F.sum("slots").over(Window.partitionBy("key").orderBy("range")) - F.col("slots")).alias("head"))
    got = shares.join(drawn.groupBy("key").agg(F.sum("n").alias("got")), "key", "left").select(
        "key", "blocks", "need", F.coalesce("got", F.lit(0)).alias("got"))
    over, short = (F.greatest(x, F.lit(0)) for x in (F.col("got") - F.col("need"), F.col("need") - F.col("got")))
    got = staged(got.select("*", over.alias("over"), (F.sum(over).over(by_key) - over).alias("over_head"),
                            (F.sum(short).over(by_key) - short).alias("short_head")), "draw-totals")

    inside = F.sum("n").over(Window.partitionBy("key", "range").orderBy("shard")) - F.col("n")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("key")) - F.col("n")  # slots of other sources
    dealt = drawn.withColumns({"inside": inside, "before": before}).join(heads, ["key", "range"]).join(got, "key")
    dealt = dealt.repartition(1 + total // TASK_SLOTS, "key", "shard").select(
        "key", "blocks", "shard", "before", "got", "over", "over_head", (F.col("head") + F.col("inside")).alias("taken"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("at"))
    dealt = dealt.withColumn("rank", F.col("taken") + F.col("at")).withColumn("slot", F.col("before") + F.col("at"))
    dealt = dealt.withColumn("given", F.expr("rank * over div got")).withColumn("gives", F.expr("(rank + 1) * over div got > given"))
    kept = dealt.filter("NOT gives").select("key", "blocks", "shard", "slot", (F.col("rank") - F.col("given")).alias("rank"))
    free = dealt.filter("gives").select((F.col("over_head") + F.col("given")).alias("free"), "shard", "slot")
    missing = got.filter("need > got").select("key", "blocks", "got", "short_head", F.explode(F.expr("sequence(got, need - 1)")).alias("rank"))
    missing = missing.select("key", "blocks", "rank", (F.col("short_head") + F.col("rank") - F.col("got")).alias("free"))
    return kept.unionByName(missing.join(free.hint("merge"), "free").select("key", "blocks", "shard", "slot", "rank"))


def mixed_pieces(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of the mix of ``docs`` (doc_id, text, source).

    ``documents`` has one row per row of ``docs``: row, doc_id, size, source_size, target
    and document, a hash of its columns. ``pieces`` has one row per stretch of a document
    that a slot takes: row, shard, slot (within the shard), epoch, start (words
    of the document before it), words. Null and wordless texts have size 0 and no pieces;
    repeated rows count once each; an empty table gives empty results.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = staged(docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), n_words(F.col("text")).alias("size"),
                               document_hash(docs).alias("document")), "sizes").withColumn("key", key)
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(by_source.select("source", "source_size"))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    need = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0)
    targets = staged(targets.withColumns({"key": key, "blocks": blocks, "need": need.cast("long")}), "targets")
    slots = targets.agg(F.sum("need")).first()[0] or 0
    buckets = 1 + sized.count() // BUCKET_ROWS

    # Where each document starts in its source's stream: within its bucket, then the bucket.
    placed = sized.withColumn("bucket", F.pmod(F.xxhash64("document"), F.lit(buckets)))
    inside = Window.partitionBy("key", "bucket").orderBy("document", F.monotonically_increasing_id())
    placed = placed.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    heads = placed.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    heads = heads.select("key", "bucket", (F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col("words")).alias("head"))
    placed = placed.join(heads, ["key", "bucket"]).join(targets.select("key", "source_size", "target"), "key")
    documents = staged(placed.select("key", "doc_id", "document", "size", "source_size", "target",
                                     (F.col("head") + F.col("end") - F.col("size")).alias("first"))
                       .withColumn("row", F.monotonically_increasing_id()), "placed")

    cut = documents.filter("size > 0").select("row", "key", "first", "size", F.explode(F.sequence(
        F.expr(f"first div {BLOCK_WORDS}"), F.expr(f"(first + size - 1) div {BLOCK_WORDS}"))).alias("block"))
    start = F.greatest(F.col("block") * BLOCK_WORDS - F.col("first"), F.lit(0))
    cut = cut.select("row", "key", "block", start.alias("start"),
                     (F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("first"), F.col("size")) - start).alias("words"))

    rank = F.col("rank")
    drawn = _slots(targets, slots, seed).withColumn("epoch", F.floor(rank / F.col("blocks"))).select(
        "key", "shard", "slot", "epoch",
        permuted(rank % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("key"), F.col("epoch")).alias("block"))
    # Spark takes the slots for as small as the draws they come from, and would broadcast them.
    return documents, cut.join(drawn.hint("merge"), ["key", "block"]).drop("key", "block")


def document_hash(docs: DataFrame) -> Column:
    """One number per distinct row of ``docs``. The hash passes over nulls, so their places are hashed too."""
    return F.xxhash64(*[docs[c] for c in docs.columns], *[docs[c].isNull() for c in docs.columns])


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as rows with the columns of ``docs``: a document that a pass takes whole stays
    whole, otherwise each unbroken stretch of it is a row of its own. ``n_chars`` follows
    the new text."""
    documents, pieces = mixed_pieces(docs, seed)
    order = Window.partitionBy("row", "epoch").orderBy("start")
    gap = F.coalesce(F.lag(F.col("start") + F.col("words")).over(order) != F.col("start"), F.lit(True)).cast("int")
    runs = pieces.withColumn("gap", gap).withColumn("run", F.sum("gap").over(order))
    runs = runs.groupBy("row", "epoch", "run").agg(F.min("start").alias("start"), F.sum("words").alias("words"))
    runs = runs.join(documents.select("row", "document", "size"), "row").select(
        F.col("document").alias("of"), "start", "words", (F.col("words") == F.col("size")).alias("whole"))
    texts = docs.groupBy(document_hash(docs).alias("of")).agg(F.first(F.struct(*docs.columns)).alias("d"))
    words = F.slice(F.regexp_extract_all("d.text", F.lit(f"[{SPACE}]*+[^{SPACE}]++[{SPACE}]*+"), F.lit(0)),
                    F.col("start").cast("int") + 1, F.col("words").cast("int"))
    text = F.when(F.col("whole"), F.col("d.text")).otherwise(F.array_join(words, ""))
    out = texts.join(runs, "of").withColumn("text", text)
    return out.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col("text") if c == "text"
                        else F.col("d")[c].alias(c) for c in docs.columns])
