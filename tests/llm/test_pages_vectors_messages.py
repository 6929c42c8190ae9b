"""Page, URL, vector and conversation operators on small rows made up for the tests."""

import time

import numpy as np
import pytest

from sellerlens.llm import near_vectors, page_text, quotations, url_rules
from sellerlens.llm.components import connected_components


def page(k, host, extra=""):
    return (k, f"http://{host}/{k}", f"<html><head><title>t</title><script>'<p>no</p>'</script></head><body><header>Site</header>"
            f"<div class=x><p>Call us any time</p><a href='/'>Home</a></div><div><h1>Story {k}</h1><p>Own&nbsp;text&amp;\n more{k}<br>x <b>y</b>z"
            f"<ul><li>one<li>two</ul></div>{extra}<section id='comments'><p>Nice</p></section><footer>(c)</footer>")


def test_recurring_subtrees_go_and_articles_stay(spark):
    rows = [page(k, "many.example") for k in range(30)] + [page(99, "few.example")]
    rows += [(200, None, None), (201, "no scheme", ""), (202, "http://many.example/", "plain &lt;text&gt; < 5 <"), (203, "http://a/", "<p title='>\"'>ok</p><!-- x")]
    shared = "<nav>m</nav><article><h1>Head %d</h1><p>Shared passage</p></article><aside>more</aside>"
    rows += [(300 + k, "http://news.example/", shared % k) for k in range(20)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS template")).collect()}
    story = "Story {0}\nOwn text& more{0} x yz"  # the list below it is the same on every page of the large site
    assert found[7] == story.format(7) and found[99] == "Call us any time\n" + story.format(99) + "\none\ntwo"
    assert (found[200], found[201], found[202], found[203]) == ("", "", "plain <text> < 5 <", "ok")
    assert found[305] == "Head 5\nShared passage" and len(found) == len(rows)


def test_templates_of_a_section_and_of_pages_without_headlines_go(spark):
    note = "<div><p>Section note</p></div>"
    rows = [(k, "http://large.example/", f"<div><h1>Story {k}</h1><p>Own {k}</p></div>{note if k < 10 else ''}") for k in range(200)]
    rows += [(300 + k, "http://bare.example/", f"<title>Site</title><div><p>A story of its own {k}</p></div>{note}") for k in range(10)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\nOwn 3" and found[305] == "A story of its own 5"


@pytest.mark.parametrize("start, end", [('<div class="content has-sidebar">', "</div>"), ('<article class="post share-enabled">', "</article>"),
                                        ('<div class="page sidebar">', "</div>")])
def test_no_class_name_drops_the_article(start, end):
    html = f"{start}<h1>Head</h1><p>Story</p>{end}<div class='left sidebar'><p>Other</p></div>"
    assert page_text.Page(html).text(set()) == "Head\nStory"


def test_story_beside_marked_teasers_and_linked_paragraphs_stay():
    html = "<div><h1>Head</h1><p>Story</p><p><a href='/x'>A linked paragraph</a></p></div><article><h3>Teaser</h3></article>"
    assert page_text.Page(html).text(set()) == "Head\nStory\nA linked paragraph\nTeaser"


@pytest.mark.parametrize("element", ["article class='comment'", "div class='comment-list'", "section id='comments-area'", "div class='site-footer'",
                                     "div class='cookie-banner'"])
def test_compound_names_beside_the_article_go(element):
    html = f"<article><h1>Head</h1><p>Story</p></article><{element}><p>Other words</p></{element.split()[0]}>"
    assert page_text.Page(html).text(set()) == "Head\nStory"


def test_counts_alone_delete_menus_and_adverts_with_changing_words(spark):
    rows = [(k, "http://a.example/", f"<nav><ul><li><a href='/{k}'>Topic {k}</a></li><li><a href='/'>More {k}</a></li></ul></nav><div class=offer>Buy {k}</div>"
             f"<article><h1>Story {k}</h1><p>Own words {k}</p><p>Shared passage</p></article><div class=deep><a href='/'><b><i><u><s>Link {k}</s></u></i></b></a></div>")
            for k in range(12)]
    rows += [(100 + k, "http://plain.example/", f"<div class=top><a href='/'>Menu {k}</a></div><div class=s><h1>Story {k}</h1></div><div class=s><p>Part one {k}</p></div>"
              f"<div class=s><p>Part two {k}</p></div>") for k in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.main_text(pages, by_name=False).collect()}
    assert found == {k: f"Story {k}\nOwn words {k}\nShared passage" for k in range(12)} | {100 + k: f"Story {k}\nPart one {k}\nPart two {k}" for k in range(12)}
    assert page_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div class=ad>x", "</", "<li><div>", "<script ", "<!-- ", "<p title='"])
def test_long_broken_pages_take_linear_time(piece):
    start = time.process_time()
    page_text.Page(piece * (1_000_000 // len(piece))).text(set())
    assert time.process_time() - start < 20


def test_url_rules_and_patterns(spark):
    urls = {"HTTP://Www.A.NET/x?y": ("www.a.net", "/x", "net/", "block"), "http://example.net/en/a#b": ("example.net", "/en/a", "example.net/en/", "allow"),
            "http://sub.example.com/de/": ("sub.example.com", "/de/", "example.com/de/", "block"), "http://a.net": ("a.net", "", None, "allow"),
            "http://x.org/fr/1": ("x.org", "/fr/1", "org/fr/", "allow"), "http://best-casino.com/": ("best-casino.com", "/", None, "block"),
            "http://casinoroyale.com/": ("casinoroyale.com", "/", None, "allow"), "http://a.com/f.zip": ("a.com", "/f.zip", None, "block"),
            "http://a.com/f.zipper": ("a.com", "/f.zipper", None, "allow"), None: ("", "", None, "allow"), "nothing": ("", "", None, "allow")}
    rows = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(rows).collect()} == urls


@pytest.mark.parametrize("url, blocked", [
    ("http://a.com/torrent/download/", True), ("http://pharmacy-discount.com/", True), ("http://a.com/affiliate?click=1", True),
    ("http://a.com/torrent/x/download", True), ("http://a.com/torrent/downloads/", False), ("http://a.com/torrentdownload/", False)])
def test_two_words_may_share_a_separator(url, blocked):
    assert any(url_rules.pattern_regex(p).search(url) for p in url_rules.PATTERNS) == blocked


def test_index_finds_what_running_every_pattern_finds(spark):
    draw = np.random.default_rng(0)
    words = ["a", "casino", "ads", "cgi", "bin", "torrent", "download", "zip", "x1", "payday", "loans"]
    urls = ["http://" + "".join(draw.choice(words) + draw.choice(list("./-_?=")) for _ in range(5)) for _ in range(500)]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), host_rules=[]).collect()
    regexes = [url_rules.pattern_regex(p) for p in url_rules.PATTERNS]
    assert [r.verdict == "block" for r in found] == [any(x.search(r.url) for x in regexes) for r in found]


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 16))
    rows = [(k, (centres[k % 40 if k < 300 else 0] + 0.09 * draw.standard_normal(16)).tolist(), k % 2) for k in range(1500)]
    rows += [(2000 + k, rows[0][1], 0) for k in range(50)]  # copies
    odd = [(3000, None, 0), (3001, [0.0] * 16, 0), (3002, [float("nan")] * 16, 0), (3003, [1.0, None], 0), (3004, rows[0][1], None), (3005, [], 0), (3006, [2.0], 0)]
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = near.sum(1) - 1
    exact = sum(found[r[0]][0] for r in rows)
    assert 0.99 * links.sum() <= exact <= links.sum()
    assert all(found[r[0]][0] <= n for r, n in zip(rows, links))
    assert all(found[o[0]] == (0, o[0], True) for o in odd)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(200)] + [(1000, 1000 + k) for k in range(1, 300)] + [(5, 5), (7, 8), (8, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == len(roots) == 501 and len({roots[k] for k in range(201)}) == 1 and len({roots[1000 + k] for k in range(300)}) == 1
    assert roots[0] != roots[1000]


def test_conversations_without_quotations(spark):
    first, second = "Could you send the report for March today?", "Sure, the numbers are in the shared folder."
    rows = [(1, 0, "user", first), (1, 1, "assistant", f"> {first}\n{second}"), (1, 2, "user", f">> {first}\n> {second}\n\nThanks a lot for that!"),
            (1, 3, "user", f"> {first.upper()}\nAnother answer to the first message."), (1, 4, "user", "ok"), (2, 0, "user", f"> {first}\nOther thread"),
            (None, 1, "user", "> x"), (3, None, None, None), (3, 1, "user", ""), (4, 1, "user", "same"), (4, 1, "user", "same")]
    found = quotations.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    got = {(r.conv_id, r.turn): (r.text, r.answers, r.thread, r.depth) for r in found}
    assert len(found) == len(rows) and got[1, 2] == ("Thanks a lot for that!", 1, 0, 2) and got[1, 1] == (second, 0, 0, 1)
    assert got[1, 3][1:] == (0, 0, 1) and got[1, 4] == ("ok", None, 4, 0) and got[2, 0] == ("Other thread", None, 0, 0) and got[3, None][0] == ""


def answers(spark, *texts):
    rows = spark.createDataFrame([(1, k, "user", t) for k, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    return {r.turn: (r.answers, r.text) for r in quotations.unquoted_conversations(rows).collect()}


def test_short_wrapped_and_repeated_passages_find_their_source(spark):
    long = "This question is long enough to be wrapped by a mail program on its way."
    found = answers(spark, "Lunch?", "Something else", "> Lunch?\nYes", long, "No", f"On Monday, Ann wrote:\n\n> {long[:30]}\n> {long[30:]}\n\nI see", long,
                    f"> {long}\nAgain", "> ok\nok", "She wrote:\nnothing")
    assert {k: a for k, (a, _) in found.items()} == {0: None, 1: None, 2: 0, 3: None, 4: None, 5: 3, 6: None, 7: 6, 8: None, 9: None}
    assert found[5][1] == "I see" and found[9][1] == "She wrote:\nnothing"


def test_answers_match_a_search_through_all_earlier_messages(spark, monkeypatch):
    monkeypatch.setattr(quotations, "STRETCH_TURNS", 7)
    draw = np.random.default_rng(3)
    said, texts, want = [], [], {}
    phrases = ["yes", "no", "the first long enough phrase", "another phrase of many letters", "a third phrase to be repeated"]
    for turn in range(60):
        own = str(draw.choice(phrases))
        quoted = str(draw.choice(phrases)) if draw.random() < 0.6 else None
        want[turn] = max((k for k, t in enumerate(said) if t == quoted), default=None)
        texts.append((f"> {quoted}\n" if quoted else "") + own)
        said.append(own)
    assert {k: a for k, (a, _) in answers(spark, *texts).items()} == want


def test_one_long_message_and_an_empty_table(spark):
    found = answers(spark, "word and word\n" * 50_000, "> word and word\n" * 50_000 + "fine")
    assert found[1] == (0, "fine")
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert quotations.unquoted_conversations(none).count() == 0
