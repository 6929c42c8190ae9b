"""Allow or block URLs by host rules, else by wildcard patterns found through an index.

A pattern can only match a URL that holds all of its literal tokens. So each pattern is
filed under the one of its tokens that the fewest URLs of the input hold, a URL looks up
its own tokens, and only the patterns filed there run as regular expressions. The time
per URL follows its length and not the number of patterns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.page_text import url_host
from sellerlens.session import ship_package

#: (host, path, verdict): a rule fits its host and all subdomains where the path starts so.
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Blocked patterns: * is any text, ^ a character that is no letter or digit, or the end, | the URL's start or end.
#: Every ^ takes a character of its own, so words that may share one separator have a second pattern.
PATTERNS = [
    "^casino^", "^poker^", "^bets^", "^betting^", "^jackpot^", "^pills^", "^viagra^", "^pharmacy^discount^", "^pharmacy^*^discount^",
    "^adult^", "^porn^", "^xxx^",
    "^escort^", "^warez^", "^keygen^", "^torrent^download^", "^torrent^*^download^",
    "^spam^", "^payday^loan", "^replica^watches^", "^doubleclick^", "^adserver^",
    "^ads^", "^adclick^", "^affiliate^click^", "^affiliate^*^click^",
    "/wp-login.php^", "/wp-admin/", "/cgi-bin/", "/xmlrpc.php^", "/cart/checkout^",
    "/user/register^", "/account/login^", "^sessionid=", "^phpsessid=", ".exe|", ".apk|", ".zip|", ".iso|",
]
_TOKEN = re.compile("[a-z0-9]+")


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that stand whole in every URL that ``pattern`` matches."""
    return [m[0] for m in re.finditer("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern.lower())]


def pattern_regex(pattern: str) -> re.Pattern:
    special = {"*": ".*", "^": "(?:[^a-z0-9]|$)"}
    start, end, body = pattern.startswith("|"), pattern.endswith("|"), pattern.strip("|")
    return re.compile(("^" if start else "") + "".join(special.get(c, re.escape(c)) for c in body.lower()) + ("$" if end else ""), re.S)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rarest_tokens(urls: DataFrame, patterns: list[str]) -> dict[str, list[str]]:
    """Patterns by their token that the fewest rows of ``urls`` hold; "" files those without one."""
    wanted = sorted({t for p in patterns for t in literal_tokens(p)})
    tokens = F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("token")
    found = urls.select(tokens).filter(F.col("token").isin(wanted)).groupBy("token").count()
    counts = {r["token"]: r["count"] for r in found.collect()}  # at most one row per token of a pattern
    index: dict[str, list[str]] = {}
    for p in patterns:
        index.setdefault(min(literal_tokens(p), key=lambda t: (counts.get(t, 0), t), default=""), []).append(p)
    return index


def judge_urls(urls: DataFrame, host_rules=HOST_RULES, patterns=PATTERNS) -> DataFrame:
    """``urls`` with host, path, rule (the longest host rule that fits), pattern (the first
    that matches where no rule fits) and verdict: the rule's, else block for a pattern, else
    allow. A null url has an empty host and path and is allowed. The rules are lists of the
    program, held by every task; urls of any number and skew need no shuffle."""
    ship_package(urls.sparkSession)
    index = rarest_tokens(urls, patterns)
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in host_rules:
        by_host.setdefault(host, []).append((path, verdict))

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(url, host, path):
        import pandas as pd

        ready = {token: [(p, pattern_regex(p)) for p in ps] for token, ps in index.items()}

        def one(u, h, p):
            labels = h.split(".")
            fits = [(len(s) + len(start), s + start, verdict) for s in (".".join(labels[k:]) for k in range(len(labels)))
                    for start, verdict in by_host.get(s, ()) if p.startswith(start)]
            if fits:
                _, rule, verdict = max(fits)
                return rule, None, verdict
            text = (u or "").lower()
            for token in dict.fromkeys(["", *_TOKEN.findall(text)]):
                for pattern, regex in ready.get(token, ()):
                    if regex.search(text):
                        return None, pattern, "block"
            return None, None, "allow"

        return pd.DataFrame(list(map(one, url, host, path)), columns=["rule", "pattern", "verdict"], dtype=object)

    placed = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = placed.withColumn("_judged", judge("url", "host", "path"))
    return judged.withColumns({c: F.col(f"_judged.{c}") for c in ("rule", "pattern", "verdict")}).drop("_judged")
