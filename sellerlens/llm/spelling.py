"""Groups of spelling variants: words one edit apart, each led to a far commoner form.

The words form two tries, one read from the front and one from the back. Node numbers make
every place in a word a pair of integers: the node of what comes before and the node of
what comes after. A word with one letter skipped meets, under the same pair, the words that
replace that letter and the word that lacks it. An equality join on such pairs therefore
finds all neighbours exactly, with no candidates to verify, and a pair holds at most one
word per letter of the alphabet and one more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged
from sellerlens.session import ship_package

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is at least this many times as frequent.
FORM_RATIO = 2
#: One letter is dropped from a word of a document where the pair's checksum divides by this.
SLIP_EVERY = 97
#: Words whose trie nodes one task numbers, and how many of them are drawn to find the ranges.
TASK_WORDS = 50_000
DRAWN_WORDS = 30
_COUNTED_WORDS = 300_000  # distinct words that a task counts before it passes them on

# What a word leaves under a pair of nodes: itself, or itself without the letter between them.
WHOLE, SKIPPED, SKIPPED_AGAIN = 0, 1, 2


def _letters() -> bytes:
    """Latin-1 translation: A-Z to lower case, other letters as they are, the rest to spaces."""
    keep = {*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)}
    return bytes(c + 32 if ord("A") <= c <= ord("Z") else c if c in keep else 32 for c in range(256))


def text_words(doc_id, text: str | None, table: bytes = _letters()) -> dict:
    """Number of each word of a text, in Latin-1: maximal runs of the letters A-Z, a-z and
    U+00C0 to U+00FF. Where the CRC-32 of ``<doc_id>:<word>`` divides by SLIP_EVERY the
    document spells the word without one letter. A null id counts as empty text."""
    import zlib
    from collections import Counter

    counts = Counter((text or "").encode("latin-1", "replace").translate(table).split())
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    slips = []
    for word in counts:
        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if h % SLIP_EVERY == 0:
            slips.append((word, h % len(word)))
    moved = [(word[:at] + word[at + 1:], counts.pop(word)) for word, at in slips]
    for word, n in moved:
        counts[word] += n
    return counts


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): words of all texts of ``docs`` (doc_id, text) with enough letters and occurrences."""
    ship_package(docs.sparkSession)

    def count(batches):
        from collections import Counter

        import pyarrow as pa

        def rows(total):
            long = [(w, n) for w, n in total.items() if len(w) >= MIN_LETTERS]
            return pa.record_batch({"word": pa.array([w.decode("latin-1") for w, _ in long], pa.string()), "n": pa.array([n for _, n in long], pa.int64())})

        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in text_words(doc_id, text).items():
                    total[word] += n
                if len(total) > _COUNTED_WORDS:
                    yield rows(total)
                    total = Counter()
        yield rows(total)

    counted = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def common_prefix(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def number_path(word: str, before: str, path: list[int], new) -> list[int]:
    """Trie nodes of all prefixes of ``word``, the empty one first: those shared with
    ``before`` come from its ``path``, the others from the iterator ``new``."""
    shared = common_prefix(word, before)
    return path[:shared + 1] + [next(new) for _ in range(len(word) - shared)]


def trie_nodes(words: DataFrame, column: str, rank: str, nodes: str) -> DataFrame:
    """``words`` with ``rank``, a number that follows the order of ``column``, and ``nodes``,
    the trie node of every prefix of ``column`` from the empty one on.

    Words are cut into alphabetical ranges that tasks number alone. A prefix can lie in two
    ranges only if the border between them starts with it, so the nodes of the borders, one
    word per task, are numbered first and given to every task.
    """
    import itertools
    from bisect import bisect_right

    total = words.count()
    tasks = 1 + total // TASK_WORDS
    drawn = F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int(DRAWN_WORDS * tasks / max(total, 1) * (1 << 30))
    sample = sorted(r[0] for r in words.filter(drawn).select(column).collect()) if tasks > 1 else []  # DRAWN_WORDS a task
    borders = ["", *sorted({sample[i * len(sample) // tasks] for i in range(1, tasks) if sample})]
    paths, new = [[0]], itertools.count(1)
    for before, border in zip(borders, borders[1:]):
        paths.append(number_path(border, before, paths[-1], new))

    @F.pandas_udf("int")
    def task_of(batch):
        return batch.map(lambda w: bisect_right(borders, w) - 1)

    def number(frame):
        frame = frame.sort_values(column, ignore_index=True)
        task, found = int(frame.task[0]), []
        before, path = borders[task], paths[task]
        after, after_path = (borders[task + 1], paths[task + 1]) if task + 1 < len(borders) else ("", [0])
        own = itertools.count((task + 1) << 32)
        for word in frame[column]:
            if common_prefix(word, after) > common_prefix(word, before):  # nodes of the next border that no word has used yet
                before, path = after, after_path
            before, path = word, number_path(word, before, path, own)
            found.append(path)
        frame[rank], frame[nodes] = (task << 32) + frame.index.to_numpy(), found
        return frame.drop(columns="task")

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in words.schema), f"{rank} long", f"{nodes} array<long>"])
    return words.withColumn("task", task_of(column)).groupBy("task").applyInPandas(number, schema)


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for every word with neighbours; ``words`` has id, word, n and the
    trie nodes ``heads`` of its beginnings and ``tails`` of its ends.

    ``best`` is the commonest neighbour, the first of equals in the order of ids, as a struct
    of n and the negative id.
    """
    letters = F.length("word")
    # A letter dropped from a run of equal ones leaves the same word wherever it stood, so only
    # the run's first place counts towards the word without it.
    first = lambda i: (i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))
    place = lambda i, end, kind: F.struct(F.get("heads", i).alias("head"), F.get("tails", end).alias("tail"), kind.alias("kind"))
    whole = F.transform(F.sequence(F.lit(0), letters), lambda i: place(i, letters - i, F.lit(WHOLE)))
    skipped = F.transform(F.sequence(F.lit(0), letters - 1), lambda i: place(i, letters - i - 1, F.when(first(i), SKIPPED).otherwise(SKIPPED_AGAIN)))
    places = words.select("n", (-F.col("id")).alias("r"), F.explode(F.concat(whole, skipped)).alias("p"))
    groups = places.groupBy("p.head", "p.tail").agg(F.collect_list(F.struct("n", "r", "p.kind")).alias("all")).filter(F.size("all") > 1)
    count = lambda kind: F.size(F.filter("all", lambda m: m["kind"] == kind))
    groups = groups.select(F.sort_array("all", asc=False).alias("all"), count(WHOLE).alias("whole"), count(SKIPPED).alias("firsts"))
    members = groups.select(F.explode("all").alias("m"), F.col("all")[0].alias("a"), F.col("all")[1].alias("b"), "whole", "firsts",
                            (F.size("all") - F.col("whole") - 1).alias("replaced"))
    near = F.when(F.col("m.kind") == WHOLE, F.col("firsts")).when(F.col("m.kind") == SKIPPED, F.col("replaced") + F.col("whole")).otherwise(F.col("replaced"))
    other = F.when(F.col("m.r") == F.col("a.r"), F.struct("b.n", "b.r")).otherwise(F.struct("a.n", "a.r"))
    return members.groupBy((-F.col("m.r")).alias("id")).agg(F.sum(near).alias("n_near"), F.max(other).alias("best"))


def last_forms(links: DataFrame) -> DataFrame:
    """(id, root) for ``links`` (id, form): where following forms ends. Forms grow at least
    twofold in frequency, so chains are short and doubling the step ends after few joins."""
    roots = staged(links.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.select("id", "root").join(further, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if roots.filter("moved").isEmpty():
            return roots.select("id", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) as word, form, root, n, n_near and form_n.

    ``n`` counts a word over all documents and ``n_near`` the words one inserted, deleted or
    replaced letter away. ``form`` is the commonest of those, the first in code-point order
    of equals, if it is at least FORM_RATIO times as frequent, else NULL; ``form_n`` is its
    count and ``root`` the word at which following forms ends. Null texts have no words,
    repeated rows count each time, and no documents give no rows.
    """
    ship_package(docs.sparkSession)
    words = staged(word_counts(docs), "spelling-words")
    mirrored = staged(trie_nodes(words.withColumn("mirrored", F.reverse("word")), "mirrored", "mirrored_rank", "tails"), "spelling-tails")
    words = staged(trie_nodes(mirrored.select("word", "n", "tails"), "word", "id", "heads"), "spelling-heads")
    best = neighbours(words).select("id", "n_near", (-F.col("best.r")).alias("form"), F.col("best.n").alias("form_n"))
    words = words.select("id", "word", "n")
    known = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = staged(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")), "spelling-near")
    linked = found.filter("form IS NOT NULL")
    names = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    named = linked.select("id", "form").join(last_forms(linked), "id").join(names("form"), "form").join(names("root"), "root")
    return found.drop("form").join(named.select("id", "form_word", "root_word"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
