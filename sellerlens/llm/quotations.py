"""Conversations without quotations, in the order of their replies.

Mail-like messages repeat what they answer in lines marked with ``>``, one mark per level.
Every line is parsed into its level and its own words. Quoted passages are hashed in a normal
form without line breaks, so that re-wrapping changes nothing: the whole run of a level, its
paragraphs and its single lines. Each is joined to the latest earlier message of the same
conversation that wrote it. The latest message quoted at the shallowest level is the one a
message answers. Answers make threads, and each message comes after the one it answers.

All steps are DataFrame functions. A passage that thousands of messages write and quote makes
no pairs: its turns are read in order, in stretches that different tasks can take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged

_MARKS = r"^\s*+(?:>\s*+)*+"
#: Letters and digits that a part of a message needs to point at its source. Shorter passages
#: ("ok") only do if they are all that the source says.
MIN_LETTERS = 12
#: Turns of a passage that are read in order by one task.
STRETCH_TURNS = 1000
#: The line that mail programs put above a quotation, in their common languages.
ATTRIBUTION = r"(?i)\b(?:wrote|writes|schrieb|a écrit|escribió|ha scritto|escreveu|schreef)\b.*:\s*$"


def normal_form(line: Column) -> Column:
    """Letters and digits in lower case: what quoting and re-wrapping leave alone."""
    return F.lower(F.regexp_replace(line, r"[^\p{L}\p{N}]+", ""))


def parsed_lines(text: Column) -> Column:
    """The lines of ``text`` as structs of level (0: not quoted) and line (without marks)."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("level"),
        F.when(x.rlike(r"^\s*+>"), F.regexp_replace(x, _MARKS, "")).otherwise(x).alias("line")))


def without_attributions(lines: str) -> Column:
    """The parsed lines without those that only introduce the deeper quotation below them."""
    def stays(x: Column, at: Column) -> Column:
        below, next_below = F.get(lines, at + 1), F.get(lines, at + 2)
        deeper = (below["level"] > x["level"]) | ((F.trim(below["line"]) == "") & (next_below["level"] > x["level"]))
        return ~(x["line"].rlike(ATTRIBUTION) & F.coalesce(deeper, F.lit(False)))

    return F.filter(lines, stays)


def _passages(forms: str, paragraphs: bool) -> Column:
    """Runs of ``forms`` (level, form) of one level as structs; with ``paragraphs``, empty forms part them too."""
    def marked(x: Column, at: Column) -> Column:
        before = F.get(forms, at - 1)
        starts = (at == 0) | (before["level"] != x["level"])
        starts = starts | (before["form"] == "") if paragraphs else starts
        return F.when(starts, F.concat(F.lit("\n"), x["level"].cast("string"), F.lit(" "), x["form"])).otherwise(x["form"])

    runs = F.split(F.substr(F.array_join(F.transform(forms, marked), ""), F.lit(2)), "\n", -1)
    return F.transform(runs, lambda x: F.struct(F.substring_index(x, " ", 1).cast("int").alias("level"), F.substring_index(x, " ", -1).alias("form")))


def passage_sources(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, source): for every quoted passage of ``messages`` (conv_id, turn,
    lines) the latest earlier turn that wrote it."""
    forms = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), normal_form(x["line"]).alias("form")))
    known = staged(messages.filter("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", forms.alias("forms")), "message-forms")
    long = F.filter(F.concat("forms", _passages("forms", True), _passages("forms", False)), lambda x: F.length(x["form"]) >= MIN_LETTERS)
    whole = lambda form: F.concat(F.lit("="), form)
    own = F.array_join(F.transform(F.filter("forms", lambda x: x["level"] == 0), lambda x: x["form"]), "")
    runs = F.transform(F.filter(_passages("forms", False), lambda x: x["level"] > 0), lambda x: F.struct(x["level"].alias("level"), whole(x["form"]).alias("form")))
    all_said = F.array(F.struct(F.lit(0).alias("level"), whole(own).alias("form")))
    rows = known.select("conv_id", "turn", F.explode(F.concat(long, runs, all_said)).alias("x")).filter("x.form <> '='")
    rows = rows.select("conv_id", "turn", "x.level", F.xxhash64("x.form").alias("hash"))

    level = F.col("level")
    seen = rows.groupBy("conv_id", "hash", "turn").agg(F.max(F.when(level == 0, F.col("turn"))).alias("wrote"), F.min(F.when(level > 0, level)).alias("level"))
    seen = staged(seen.withColumn("stretch", F.floor(F.col("turn") / STRETCH_TURNS)), "passages")
    ahead = lambda *key: Window.partitionBy(*key[:-1]).orderBy(key[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ends = seen.groupBy("conv_id", "hash", "stretch").agg(F.max("wrote").alias("wrote")).select(
        "conv_id", "hash", "stretch", F.max("wrote").over(ahead("conv_id", "hash", "stretch")).alias("earlier")).filter("earlier IS NOT NULL")
    near = seen.withColumn("near", F.max("wrote").over(ahead("conv_id", "hash", "stretch", "turn"))).filter("level IS NOT NULL")
    found = near.join(ends, ["conv_id", "hash", "stretch"], "left").withColumn("source", F.coalesce("near", "earlier"))
    return found.filter("source IS NOT NULL").select("conv_id", "turn", "level", "source")


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) in reply order without their quotations.

    Columns: conv_id, turn, role, text (own lines only, blank edges trimmed), quoted_lines,
    answers (turn of the message answered, null for a thread's first), thread (turn of that
    first message) and depth (answers between the two). Sort by conv_id, thread, depth, turn.
    Lines that only introduce a quotation ("Ann wrote:") go with it. A null text is empty, a
    null turn can't be quoted, repeated rows stay, and an empty table gives an empty result.
    """
    own = F.filter("lines", lambda x: x["level"] == 0)
    rows = messages.select("conv_id", "turn", "role", parsed_lines(F.col("text").cast("string")).alias("lines"))
    rows = staged(rows.withColumn("lines", without_attributions("lines")), "messages")
    found = passage_sources(rows)
    answered = found.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), F.col("source").alias("source")))["source"].alias("answers"))
    up = staged(answered.select("conv_id", "turn", "answers", F.col("answers").alias("thread"), F.lit(1).alias("depth")), "answers")
    while True:  # each pass doubles the distance to the message that ``thread`` names
        above = up.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        joined = up.join(above, ["conv_id", "thread"], "left")
        moved = staged(joined.select("conv_id", "turn", "answers", F.coalesce("next", "thread").alias("thread"),
                                     (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "answers")
        up = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    text = F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"\A\s++|\s++\z", "")
    return rows.join(up, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", text.alias("text"), (F.size("lines") - F.size(own)).alias("quoted_lines"),
        "answers", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
