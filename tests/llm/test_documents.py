"""Document operators against brute-force versions, on small rows made up for the tests."""

import collections
import functools
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerlens.llm import mixing, packing, personal_data, simhash, token_files, tokens
from sellerlens.llm.queries import default_tokenizer
from sellerlens.llm.staging import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, row int, quality int"
STORY = "the quick brown fox jumps over the lazy dog while seven wizards brew strong coffee near a quiet river "
ROWS = [
    (1, STORY * 3, "b", "x", 1, 1), (2, STORY * 3 + "today", "b", "x", 1, 1), (3, STORY * 3, "a", None, 1, 1),
    (4, None, "a", "x", 1, 1), (5, "", None, "x", 1, 1), (6, "one Word", "c", "x", 1, 1), (7, "ONE word", "c", "x", 1, 1),
    (8, "  tabs\tand\n\nlines    é\U0001F600 <|endoftext|>\r\n", None, "x", 1, 1), (None, "no id at all", "a", "x", 1, 1),
    (9, "z" * 30_000 + " " + "long text " * 20_000, "b", "x", 1, 1), (10, "repeated row", "c", "x", 1, 1), (10, "repeated row", "c", "x", 1, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@functools.cache
def tokenizer():
    tok = Tokenizer.from_file(default_tokenizer())
    tok.encode_special_tokens = True
    return tok


def ids_of(text, end):
    tok = tokenizer()
    return np.array(tok.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_pieces_give_the_ids_of_whole_texts():
    draw = np.random.default_rng(0)
    parts = ["a", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\0", "'s", "12", "é!", "　", "​", " x", "\n y"]
    texts = ["".join(draw.choice(parts, draw.integers(12))) for _ in range(3000)] + [None, ""]
    found = tokens.encode_texts(texts, default_tokenizer())
    assert [f for f, t in zip(found, texts) if f != ids_of(t, 0)[:-1].tobytes()] == []


def test_any_white_space_between_words_keeps_the_ids_of_the_whole_text():
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["\0"]
    texts = [f"one{a}{b}two three\nfour{a}" for a in spaces for b in ["", " ", "\n", a]]
    found = tokens.encode_texts(texts, default_tokenizer())
    assert [t for f, t in zip(found, texts) if f != ids_of(t, 0)[:-1].tobytes()] == []


def test_marks_and_digits_after_a_word_keep_the_ids_of_the_whole_text():
    draw = np.random.default_rng(3)
    parts = [*"aZ\xe9\xd7\xf7\xaa\xb5\u02c1\u02c2\u0301\u03a9\u0434\u0482\u4e2d\U0001F600_-.,!@[`{~/:0\xb2\x7f\x1f", "'s", "'", "the", "ll", " the", " a", " \xdf"]
    texts = [" " + "".join(draw.choice(parts, draw.integers(1, 9))) for _ in range(5000)]
    found = tokens.encode_texts(texts, default_tokenizer())
    assert [t for f, t in zip(found, texts) if f != ids_of(t, 0)[:-1].tobytes()] == []


def test_a_word_is_tokenized_once_whatever_marks_follow_it(monkeypatch):
    asked, encode = [], tokens._encode_words
    monkeypatch.setattr(tokens, "_encode_words", lambda words, *more: asked.extend(words) or encode(words, *more))
    for text in ["see riverbankish, riverbankish.", "see riverbankish! riverbankish riverbankish-like"]:
        assert tokens.encode_texts([text], default_tokenizer()) == [ids_of(text, 0)[:-1].tobytes()]
    assert asked.count(" riverbankish") == 1 and not any("," in w or "." in w for w in asked)


def test_token_files_round_trip(spark, docs, empty):
    path = new_folder(spark, "files")
    token_files.write_token_files(docs, path, default_tokenizer())
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    want, start = [], 0
    for doc_id, text in sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0] is not None, r[0])):
        ids = ids_of(text, 2)
        want.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found] == want
    path = new_folder(spark, "files")
    token_files.write_token_files(empty, path, default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0


def test_blocks_decode_from_any_checkpoint_and_notice_damage(spark, docs):
    ids = np.random.default_rng(1).zipf(1.3, 2 * token_files.CHECKPOINT_IDS + 77) % 5000
    freq = token_files.scaled_frequencies(np.bincount(ids))
    words, states, positions = token_files.encode_block(ids, freq)
    tables = token_files.decoder(freq)
    parts = [token_files.decode_block(words, states, positions, len(ids), tables, k) for k in range(len(positions))]
    assert len(parts) == 3 and (np.concatenate(parts) == ids).all()
    path, broken = new_folder(spark, "files"), new_folder(spark, "files")
    token_files.write_token_files(docs, path, default_tokenizer())
    spark.read.parquet(f"{path}/table").write.parquet(f"{broken}/table")
    spark.read.parquet(f"{path}/blocks").withColumn("crc32", F.col("crc32") + 1).write.parquet(f"{broken}/blocks")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(spark, broken).collect()


@pytest.mark.parametrize("length, windows", [(64, 2), (1024, 8)])
def test_packing_holds_every_token_once(docs, empty, length, windows):
    found = packing.pack_documents(docs, default_tokenizer(), length, windows).collect()
    want = collections.Counter((r[0], ids_of(r[1], 0).tobytes()) for r in ROWS)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append((r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for (doc_id, ids), n in want.items():
        assert sorted(b"".join(x for _, x in sorted(set(by_doc[doc_id])))) == sorted(ids)
        assert sum(len(x) for _, x in by_doc[doc_id]) == n * len(ids)
    for pieces in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= length
    assert sum(r.length for r in found) > 0.9 * length * (len(by_sequence) - 3)
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    draw = np.random.default_rng(2)
    more = []
    for k in range(60):  # chains of texts that each change one word of the last
        words = STORY.split() * 8 if k % 20 == 0 else words[:]
        words[draw.integers(len(words))] = f"w{k}"
        more.append((100 + k, " ".join(words), "a", None, 0, 0))
    rows = ROWS + more
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                root = [root[j] if x == root[i] else x for x in root]
    names = {x: min((r[0] for r, y in zip(rows, root) if y == x and r[0] is not None), default=None) for x in root}
    want = collections.Counter((r[0], p - (p >> 63 << 64), names[x]) for r, p, x in zip(rows, prints, root))
    assert collections.Counter(map(tuple, found)) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    names = {r.doc_id for r in simhash.near_duplicates(docs).filter("doc_id = component_id").collect()}
    assert sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect()) == sorted(names)
    assert simhash.without_near_duplicates(empty).count() == 0


def test_two_texts_under_one_id_are_judged_each(spark):
    other = "a wholly different account of ships and harbours in the north " * 3
    docs = spark.createDataFrame([(1, STORY), (5, STORY), (5, other), (5, other), (None, STORY), (None, "alone here")], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, STORY), (5, other), (0, "alone here")])


def test_mix_meets_targets(spark, docs, empty):
    rows = [(k, "w " * (50 + k % 100), ["a", "b", "b", "b", "b", None][k % 6], None, 0, 0) for k in range(1200)]
    documents, pieces = mixing.mixed_pieces(spark.createDataFrame(rows, SCHEMA))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.max("epoch").alias("epoch"))
    found = documents.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    total = sum(len(WORD.findall(r[1])) for r in rows)
    sizes = {s: sum(50 + r[0] % 100 for r in rows if r[2] == s) for s in ("a", "b", None)}
    targets = {"a": total / 6, "b": total / 3, None: total / 2}
    for name, want in targets.items():
        key = "" if name is None else f"={name}"
        mine = [r for r in found if r.key == key]
        assert {(r.source_size, round(r.target, 6)) for r in mine} == {(sizes[name], round(min(want, 3 * sizes[name]), 6))}
        assert abs(sum(r.taken for r in mine) - want) < 0.03 * want
    assert all(r.taken <= 3 * r.size for r in found) and len(found) == len(rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {r[0]: r[1] or "" for r in ROWS}
    assert all(r.text in texts[r.doc_id] for r in mixed.collect())
    assert mixing.mixed_documents(empty).count() == 0


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": 30_000, "b": 10, "c": 20, "d": 70, "e": 200, "f": 1}
    rows = [(k, "w " * (n // 2), s, None, 0, 0) for k, (s, n) in enumerate(sizes.items())]
    rows += [(10 + k, "w " * (n - n // 2), s, None, 0, 0) for k, (s, n) in enumerate(sizes.items())]
    documents, pieces = mixing.mixed_pieces(spark.createDataFrame(rows, SCHEMA))
    taken = documents.join(pieces, "row").groupBy("key").agg(F.sum("words").alias("taken"), F.first("target").alias("target")).collect()
    assert {r.key[1:]: r.taken for r in taken if r.key != "=a"} == {s: 3 * n for s, n in sizes.items() if s != "a"}
    assert all(abs(r.taken - r.target) <= mixing.BLOCK_WORDS for r in taken)
    assert pieces.select("shard", "slot").distinct().count() == pieces.select("shard", "slot", "epoch").distinct().count()


def test_rows_that_differ_in_any_column_keep_their_values(spark):
    rows = spark.createDataFrame([(1, "same words here", "a", url) for url in ("x", "y")], "doc_id long, text string, source string, url string")
    assert {r.url for r in mixing.mixed_documents(rows).collect()} == {"x", "y"}


def test_target_above_three_times_the_size_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 0)], "source string, source_size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == {"a": 940.0, "b": 30.0, "c": 60.0, None: 0.0}


@pytest.mark.parametrize("n", [1, 2, 97, 1000])
def test_permutation_is_one_to_one(spark, n):
    assert spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(7)).alias("p")).distinct().filter(f"p BETWEEN 0 AND {n - 1}").count() == n


#: Made-up personal data.
TRICKY = ["a@b.c_d@e.f x@y@z.com", "1.2.3.4.5.6.7.8.9 1.2.3.4 300.1.1.1 10.0.0.1 0.00.256.1 000.0.010.255", "\U0001F600 é +1 (743) 555-3824 x 0000255.1.1.01",
          "4111 1111 1111 1111 1 4111-1111-1111-1111", "a" * 9000, "1" * 9000, "1." * 5000, "a.b." * 2000 + "@x.com", None, "", "+1+49 1234567890"]


def plain_spans(text):
    def luhn(d):
        return sum(int(c) if k % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4) for k, c in enumerate(reversed(d))) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)}
    found = [(m.start(), n, m.end(), kind) for n, (kind, (pattern, ok)) in enumerate(tests.items())
             for m in re.finditer(pattern, text or "") if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_fixed_kinds_match_plain_search(spark):
    rows = spark.createDataFrame([(t, "x") for t in TRICKY], "text string, email string")
    found = personal_data.found_spans(rows).select("text", personal_data.span_text(list(personal_data.PATTERNS)).alias("spans")).collect()
    assert [r.spans for r in found] == [plain_spans(r.text) for r in found] and len(found) == len(TRICKY)


def plain_mask(text):
    spans = sorted((int(a), -int(b), kind) for kind, a, b in (x.split(":") for x in plain_spans(text).split(",") if x))
    out, at = [], 0
    for start, until, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, -until)
    return "".join(out) + text[at:]


def test_masks_match_plain_replacement(spark):
    # Made-up personal data: many finds in one text, at block borders and with overlaps.
    many = " \U0001F600 ".join(f"mail u{k}@mail.org or +49 {k:09d} from 10.0.{k % 250}.1" for k in range(1500))
    texts = [*TRICKY, many, "é" * 1023 + " a@b.org", "x" * 1024 + "@b.org" + " y" * 2000, "+4111 1111 1111 1111 1.2.3.4@x.org"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.masked(rows).collect()}
    assert [got[k] for k in range(len(texts))] == [t and plain_mask(t) for t in texts]


def test_tokens_that_a_fixed_find_overlaps_are_seeds(spark):
    spans = [(0, 3), (5, 12), (14, 20), (20, 26), (30, 40)]
    base = [(33, 35), (2, 4), (12, 14), (19, 20), (36, 50)]
    row = ([(a, b, "t", "", "") for a, b in spans], [(a, b, "s") for a, b in base])
    for tokens, fixed, want in [(*row, [any(a < d and c < b for c, d in base) for a, b in spans]), ([], row[1], []), (row[0], [], [False] * 5)]:
        df = spark.createDataFrame([(tokens, fixed)], f"tokens {personal_data.TOKENS}, base {personal_data.SPANS}")
        got = df.select(personal_data._with_seeds(F.col("tokens"), F.col("base")).alias("x")).head().x
        assert [x.seed for x in got] == want and [x.token.start for x in got] == [t[0] for t in tokens]


def test_contexts_find_unseen_identifiers(spark, docs):
    rows = [(k, f"Some words. My account number is {f'u{k}@mail.org' if k % 5 else f'ZX{k * 7919:06d}'} thanks", None, None, 0, 0) for k in range(60)]
    rows += [(100 + k, f"Part catalogue item code AB{k:05d} is sold out", None, None, 0, 0) for k in range(60)]
    made_up = spark.createDataFrame(rows, SCHEMA)
    found = personal_data.personal_data(made_up).filter(F.size("identifier") > 0)
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 60, 5))
    masked = {r.doc_id: r.text for r in personal_data.masked(made_up).collect()}
    assert masked[0] == "Some words. My account number is [identifier] thanks" and masked[1] == masked[0].replace("identifier", "email")
    assert masked[101] == rows[61][1] and personal_data.masked(docs).count() == len(ROWS)


def test_contexts_without_any_seed_are_learned(spark):
    # Made-up addresses and account numbers: no address ever follows "customer account".
    rows = [(k, f"Write to u{k}@mail.org for details w{'abcdefgh'[k % 8]}") for k in range(40)]
    rows += [(100 + k, f"Her customer account ZX{k * 7919:06d} {'for details' if k % 2 else 'x' + chr(97 + k)} was closed") for k in range(20)]
    rows += [(200 + k, f"Part catalogue item code AB{k:05d} is sold out") for k in range(40)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter(F.size("identifier") > 0)
    assert sorted((r.doc_id, r.identifier[0].value) for r in found.collect()) == [(100 + k, f"ZX{k * 7919:06d}") for k in range(20)]


def test_identifiers_stay_with_their_documents_when_files_split_anew(spark):
    # Made-up addresses and account numbers.
    rows = [(k, f"My account number is {f'u{k}@mail.org' if k % 5 else f'ZX{k * 7919:06d}'} thanks") for k in range(160)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4m")  # one file to a task from here on
    try:
        got = {r.doc_id: [x.value for x in r.identifier] for r in found.collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {k: [] if k % 5 else [f"ZX{k * 7919:06d}"] for k in range(160)}
