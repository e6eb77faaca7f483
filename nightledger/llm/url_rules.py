"""Allow or block URLs by pattern rules, each looked up under its rarest literal word.

Most rules cannot match most URLs. Every rule is filed under the one of its
literal words that the fewest URLs contain. A URL's words fetch their rules, and
only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import pack, unpack

TOKEN = re.compile(r"[a-z0-9]+")
TOKEN_BREAK = r"[^a-z0-9]+"
VERDICT = "struct<host:string,path:string,rule:string,verdict:string>"
VERDICT_TYPE = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])


@dataclass(frozen=True)
class UrlRule:
    """A pattern over ``host`` + ``path``, and the words that every URL it matches contains."""

    pattern: str
    words: tuple[str, ...]
    verdict: str
    site: str | None = None

    @classmethod
    def for_site(cls, site: str, verdict: str) -> UrlRule:
        """A rule like ``example.com/de/``: for the host and its subdomains, from that path on."""
        host, slash, path = site.partition("/")
        return cls(rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(TOKEN.findall(host.lower())), verdict, site)

    @classmethod
    def for_word(cls, word: str) -> UrlRule:
        """Block hosts and paths with this word standing by itself."""
        return cls(rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), "block")


SITE_RULES = (
    UrlRule.for_site("net/", "block"),
    UrlRule.for_site("example.net/en/", "allow"),
    UrlRule.for_site("example.com/de/", "block"),
    UrlRule.for_site("org/fr/", "allow"),
)
# Words of sites without text worth learning from: gambling, adult, spam, pill and advertising sites.
BLOCKED_WORDS = (
    "adult", "porn", "sex", "xxx", "casino", "poker", "bet", "bets", "betting", "slots", "lottery",
    "viagra", "pills", "spam", "malware", "warez", "torrent", "ads", "adserver", "doubleclick", "track", "tracker",
)
DEFAULT_RULES = SITE_RULES + tuple(UrlRule.for_word(w) for w in BLOCKED_WORDS)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path. Both are empty for NULL and for text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.encode().lower().decode(), path


class RuleIndex:
    """Rules by their rarest word."""

    def __init__(self, rules: tuple[UrlRule, ...], counts: dict[str, int]):
        self.by_word: dict[str, list[UrlRule]] = defaultdict(list)
        for rule in rules:
            self.by_word[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(rule)

    def judge(self, url: str | None) -> dict:
        """The longest site rule decides. Without one, a pattern may block; all else is allowed."""
        host, path = split_url(url)
        place = host + path
        words = set(TOKEN.findall(place.lower()))
        found = [r for w in words if w in self.by_word for r in self.by_word[w] if re.search(r.pattern, place)]
        site = max((r for r in found if r.site), key=lambda r: len(r.site), default=None)
        verdict = site.verdict if site else "block" if found else "allow"
        return {"host": host, "path": path, "rule": site and site.site, "verdict": verdict}


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the site ``rule`` that decided (or NULL) and ``verdict`` to each page.

    NULL, empty and malformed URLs have neither host nor path and are allowed.
    Repeated rows are judged alike. Input columns named like an added one are replaced.
    """
    words = sorted({w for r in rules for w in r.words})
    found = F.array_intersect(F.split(F.lower(url), TOKEN_BREAK), F.array(*[F.lit(w) for w in words]))
    counts = pages.select(F.explode(found).alias("word")).groupBy("word").count()
    index = RuleIndex(rules, {r["word"]: r["count"] for r in counts.collect()})  # one row per rule word at most

    @F.arrow_udf(VERDICT)
    def judge(urls: pa.Array) -> pa.Array:
        return pa.array([index.judge(u.as_py()) for u in urls], VERDICT_TYPE)

    rows = pack(pages, judged=judge(pages[url]))
    return unpack(rows.select("row", "judged.*"), pages.columns, "host", "path", "rule", "verdict")
