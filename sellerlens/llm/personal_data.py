"""Personal data in texts: fixed patterns first, then contexts learned from their finds.

Four kinds have a fixed form: e-mail addresses, IPv4 addresses, payment cards and phone
numbers. Other identifiers (account, customer or document numbers, keys) have none, but
people write them in the same places. So the one and two words on either side of every
identifier-like token of the corpus are its contexts. Tokens that the fixed patterns found
are seeds. A context scores by the trust in the tokens it holds, and a token that is no
seed is judged by the words on its other side, so a phrase that only ever introduces
account numbers qualifies through what follows them. Tokens in a context that passes the
threshold count as seeds from then on, until scores settle; those contexts mark the unseen
identifiers in them.

All steps are DataFrame functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged

#: Kinds with a fixed form in their order. A match starts at the start of a run or right after
#: the last match, and runs are possessive, so long texts without a match take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "identifier"]
#: A run of six or more such characters with a digit or an @ in it.
IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9@._%+-]{6,}+"
#: A run of digits that is at most 255; nothing follows the zeros of 0.
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
SPANS = "array<struct<start:int,stop:int,value:string>>"
TOKEN = "struct<start:int,stop:int,value:string,before:string,after:string>"
TOKENS = f"array<{TOKEN}>"
#: A context needs trust in so many different tokens, and this score, to mark tokens.
MIN_SEEDS, MIN_SCORE = 5, 0.8
#: Scores have settled when none moves further than this in a round.
SETTLED = 0.05
#: What holds the two words after a token, and, read backwards, those before it.
_NEXT, _LAST = r"^[\s\"')>.,;:]*+\S*+\s*+\S*+", r"^[\s\"'(<]*+\S*+\s*+\S*+"
#: The last two words before a token and the first two after it.
_LEFT = r"(?<![^\s0-9])(?:([^\s0-9]++)\s++)?([^\s0-9]++)[\s\"'(<]*+$"
_RIGHT = r"^[\s\"')>.,;:]*+([^\s0-9]++)(?:\s++([^\s0-9]++))?"


def _valid(kind: str):
    def test(span: Column) -> Column:
        return _tests(span["value"])[kind]

    return test


def _tests(value: Column) -> dict[str, Column]:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
            "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(10, 15), "identifier": F.lit(True)}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas in ``use`` read it."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, begin: Column, results: str, step: Callable[[Column, Column], tuple[Column, Column]],
             finish: Callable[[Column], Column] | None = None) -> Column:
    """Go through the array ``items`` in order. ``step(state, item)`` gives the next state and an
    array of type ``results`` to put out, ``finish(state)`` one more at the end.

    Results gather in blocks of about the root of their number, because every addition to an
    array copies it; one long array would take quadratic time.
    """
    def gathered(state: Column, out: Column) -> Column:
        return F.struct(state.alias("state"), out.alias("out"))

    def one(done: Column, item: Column) -> Column:
        state, new = step(done["state"], item)
        return gathered(state, F.concat(done["out"], new))

    def over(items: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))

        def block(done: Column, first: Column) -> Column:
            return F.aggregate(F.slice(items, first, size), gathered(done["state"], F.array().cast(results)), one,
                               lambda b: gathered(b["state"], F.concat(done["out"], F.array(b["out"]))))

        def ended(done: Column) -> Column:
            out = F.flatten(done["out"])
            return F.concat(out, finish(done["state"])) if finish else out

        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size)
        return F.aggregate(firsts, gathered(begin, F.array().cast(f"array<{results}>")), block, ended)

    return _bound(items, over)


def _spans(matches: Column, gaps: Column, words: bool) -> Column:
    """Positions of ``matches`` from the texts between them, if wanted with the words around each."""
    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        stop = start + F.length(x["match"])
        around = [F.reverse(F.regexp_extract(F.reverse(x["gap"]), _LAST, 0)).alias("before"),
                  F.regexp_extract(x["next"], _NEXT, 0).alias("after")] if words else []
        return stop, F.array(F.struct(start.alias("start"), stop.alias("stop"), x["match"].alias("value"), *around))

    def placed(gaps: Column) -> Column:
        sides = [gaps, F.slice(gaps, 2, F.size(gaps))] if words else [gaps]
        pairs = F.zip_with(matches, sides[0], lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        if words:
            pairs = F.zip_with(pairs, sides[1], lambda p, n: F.struct(p["match"].alias("match"), p["gap"].alias("gap"), n.alias("next")))
        pairs = F.slice(pairs, 1, F.size(gaps) - 1)  # there is one gap more than matches
        return _running(pairs, F.lit(0), TOKENS if words else SPANS, step)

    return _bound(gaps, placed)


def found_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column of spans for every kind in KINDS, from its column ``text``
    (null: empty). Matches that fail their kind's test are left out and not tried again."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    might = {"email": text.contains("@"), "phone": text.contains("+")}
    patterns = {**PATTERNS, "identifier": IDENTIFIER}
    none = F.array().cast("array<string>")
    found = docs.withColumns({f"_{k}": F.when(might.get(k, F.lit(True)), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none)
                              for k, p in patterns.items()})
    return found.withColumns({k: F.when(F.size(f"_{k}") > 0, F.filter(_spans(F.col(f"_{k}"), F.split(text, p, -1), k == "identifier"), _valid(k)))
                              .otherwise(F.array().cast(TOKENS if k == "identifier" else SPANS)) for k, p in patterns.items()}).drop(*[f"_{k}" for k in patterns])


def _with_seeds(tokens: Column, base: Column) -> Column:
    """``tokens`` in their order, each with whether a span of ``base`` overlaps it."""
    tokens = F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"), t.alias("token")))
    base = F.transform(base, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(None).cast(TOKEN).alias("token")))
    none = F.array().cast(f"array<struct<token:{TOKEN},seed:boolean>>")

    def state(until: Column, token: Column, seed: Column) -> Column:
        return F.struct(until.alias("until"), token.alias("token"), seed.alias("seed"))

    def put_out(s: Column) -> Column:
        return F.when(s["token"].isNotNull(), F.array(F.struct(s["token"].alias("token"), s["seed"].alias("seed")))).otherwise(none)

    def step(s: Column, x: Column) -> tuple[Column, Column]:
        # A token waits until the next one starts, as spans that overlap it may start inside it.
        inside = s["seed"] | F.coalesce(x["start"] < s["token"]["stop"], F.lit(False))
        isnew = x["token"].isNotNull()
        return (F.when(isnew, state(s["until"], x["token"], s["until"] > x["start"]))
                .otherwise(state(F.greatest(s["until"], x["stop"]), s["token"], inside)), F.when(isnew, put_out(s)).otherwise(none))

    begin = state(F.lit(0), F.lit(None).cast(TOKEN), F.lit(False))
    return _running(F.array_sort(F.concat(tokens, base)), begin, f"array<struct<token:{TOKEN},seed:boolean>>", step, put_out)


def contexts_of(token: Column) -> Column:
    """The words beside a span: ``<`` and the one or two before it, ``>`` and the one or two after it."""
    before, after = F.lower(token["before"]), F.lower(token["after"])
    far, near = (F.regexp_extract(before, _LEFT, k) for k in (1, 2))
    first, second = (F.regexp_extract(after, _RIGHT, k) for k in (1, 2))
    return F.array_compact(F.array(
        F.when(near != "", F.concat(F.lit("<"), near)), F.when(far != "", F.concat(F.lit("<"), far, F.lit(" "), near)),
        F.when(first != "", F.concat(F.lit(">"), first)), F.when(second != "", F.concat(F.lit(">"), first, F.lit(" "), second))))


def learned_contexts(tokens: DataFrame) -> DataFrame:
    """Contexts that hold identifiers, from (context, value, seed boolean).

    A context's score is the mean trust in its different tokens, with one untrusted token
    added, so that rare contexts score low. Trust is 1 for seeds and for tokens in a context
    that passes, else the mean score of the token's contexts on the other side; tokens
    without such a score say nothing. More trust never lowers a score, so scores only rise
    from round to round and must settle.
    """
    pairs = staged(tokens.groupBy("context", "value").agg(F.max("seed").alias("seed")), "contexts")
    common = pairs.groupBy("context").agg(F.count("*").alias("n"), F.count_if("seed").cast("double").alias("trusted")).filter(F.col("n") >= MIN_SEEDS)
    scores = staged(common.select("context", "trusted", (F.col("trusted") / (F.col("n") + 1)).alias("score")), "context-scores")
    pairs = staged(pairs.join(scores.select("context"), "context"), "contexts")
    passes = (F.col("trusted") >= MIN_SEEDS) & (F.col("score") >= MIN_SCORE)
    left = F.col("context").startswith("<")
    settled = False
    while not settled:
        scored = pairs.join(scores, "context")
        views = scored.groupBy("value").agg(F.avg(F.when(left, F.col("score"))).alias("by_left"), F.avg(F.when(~left, F.col("score"))).alias("by_right"),
                                            F.max(F.col("seed") | passes).alias("sure"))
        trust = F.when(F.col("sure"), 1.0).when(left, F.col("by_right")).otherwise(F.col("by_left"))
        judged = scored.join(views, "value").groupBy("context").agg(
            F.coalesce(F.sum(trust), F.lit(0.0)).alias("trusted"), F.count(trust).alias("n"), F.max("score").alias("last"))
        scores = staged(judged.select("context", "trusted", (F.col("trusted") / (F.col("n") + 1)).alias("score"), "last"), "context-scores")
        settled = scores.filter(F.abs(F.col("score") - F.col("last")) > SETTLED).isEmpty()
        scores = scores.drop("last")
    return scores.filter(passes).select("context")


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with one row per row and a span column per kind.

    Columns ``email``, ``ip``, ``card``, ``phone`` hold what the fixed patterns find and
    ``identifier`` what learned contexts add; the latter never overlaps the former. Empty
    texts, repeated rows and tables without finds are ordinary cases with empty arrays. A
    column of ``docs`` that is named like a kind is replaced.
    """
    # Numbers are written with their rows: a later read may split the files in other ways.
    rows = staged(found_spans(docs).drop("text").withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    base = F.concat(*[F.col(k) for k in PATTERNS])
    tokens = rows.filter(F.size("identifier") > 0).select("_row", F.explode(_with_seeds(F.col("identifier"), base)).alias("t"))
    span = F.struct("t.token.start", "t.token.stop", "t.token.value")
    tokens = staged(tokens.select("_row", span.alias("t"), "t.seed", contexts_of(F.col("t.token")).alias("contexts")), "identifiers")
    placed = tokens.withColumn("context", F.explode("contexts"))
    contexts = learned_contexts(placed.select("context", F.col("t.value").alias("value"), "seed"))
    added = placed.filter("NOT seed").join(contexts, "context").groupBy("_row").agg(F.collect_set("t").alias("added"))
    return rows.drop("identifier").join(added, "_row", "left").withColumn(
        "identifier", F.coalesce("added", F.array().cast(SPANS))).drop("_row", "added")


def _labelled(kinds: list[str], fields) -> Column:
    """All spans of ``kinds`` as structs of ``fields(span, place of the kind)`` and the kind."""
    def of(n: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(*fields(s, n), F.lit(kind).alias("kind")))

    return F.concat(*[of(n, k) for n, k in enumerate(kinds)])


def span_text(kinds: list[str]) -> Column:
    """The spans of ``kinds`` as kind:start:stop, by start and then kind, joined by commas."""
    ordered = F.array_sort(_labelled(kinds, lambda s, n: (s["start"], F.lit(n).alias("order"), s["stop"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


#: Texts are cut in blocks of so many code points to mask them.
BLOCK = 1024


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span of its text replaced by its kind in brackets; of spans
    that overlap, the first and longest names the mask. ``n_chars`` follows the text."""
    found = personal_data(docs.select("text", F.xxhash64(*docs.columns).alias("_document")))
    spans = _labelled(KINDS, lambda s, n: (s["start"], (-s["stop"]).alias("until")))
    spans = found.groupBy("_document").agg(F.first(F.array_sort(spans)).alias("_spans")).filter(F.size("_spans") > 0)

    def replaced(blocks: Column) -> Column:
        def cut(start: Column, stop: Column) -> Column:
            """Part of the text, from the blocks that hold it: counting from the text's start takes longer each time."""
            first = F.floor(start / BLOCK).cast("int")
            held = F.array_join(F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1), "")
            return F.substring(held, start - first * BLOCK + 1, stop - start)

        def step(at: Column, s: Column) -> tuple[Column, Column]:
            start, stop = s["start"], -s["until"]
            piece = F.concat(cut(at, start), F.lit("["), s["kind"], F.lit("]"))
            return F.greatest(at, stop), F.when(start < at, F.array().cast("array<string>")).otherwise(F.array(piece))

        return F.array_join(_running(F.col("_spans"), F.lit(0), "array<string>", step, lambda at: F.array(cut(at, F.length("text")))), "")

    text = _bound(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), replaced)
    out = docs.withColumn("_document", F.xxhash64(*docs.columns)).join(spans, "_document", "left")
    out = out.withColumn("text", F.when(F.col("_spans").isNotNull(), text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
