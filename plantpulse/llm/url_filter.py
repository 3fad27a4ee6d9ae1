"""URL filter: host and path rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds all vocabulary terms of an address in a single
pass.  A term counts only as a whole word of the address.  One strict term
rejects an address, and so do several different soft terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address on their own.
STRICT_TERMS = (
    "adult", "casino", "escort", "hentai", "jackpot", "malware", "phishing", "porn", "porno", "sex", "spam",
    "viagra", "warez", "webcam", "xxx",
)
#: Terms that reject an address only together with other soft terms.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "buy", "cheap", "click", "coupon", "crack", "dating", "deal", "deals", "discount",
    "download", "free", "loan", "loans", "pharma", "pharmacy", "pill", "pills", "poker", "prize", "promo", "rolex",
    "slots", "torrent", "track", "tracker", "win", "winner",
)
SOFT_HITS = 2


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    _, sep, rest = (url or "").partition("://")
    if not sep:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    path = path[: min((i for i in map(path.find, "?#") if i >= 0), default=len(path))]
    return rest[:end].encode().lower().decode(), path


class RuleBook:
    """Finds the longest rule whose host is the address's or above it and whose path begins the address's."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        best = None
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best


def vocabulary(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def term_hits(found: ahocorasick.Automaton, address: str) -> tuple[set[str], set[str]]:
    """The different strict and soft terms that stand in ``address`` as whole words."""
    strict, soft = set(), set()
    if len(found):
        address = address.lower()
        for end, (term, is_strict) in found.iter(address):
            start = end + 1 - len(term)
            if (start and address[start - 1].isalnum()) or address[end + 1 : end + 2].isalnum():
                continue
            (strict if is_strict else soft).add(term)
    return strict, soft


def url_filter(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    url: str = "url",
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """``pages`` with the struct column ``url_verdict``.

    Its fields: ``host``, ``path``, ``rule`` (the longest fitting rule or null),
    ``strict`` and ``soft`` (the different terms found) and ``verdict``, which
    is the rule's or else ``block`` on one strict or ``soft_hits`` soft terms
    and ``allow`` otherwise.  ``rules`` holds pairs such as
    ``("example.com/en/", "block")``.  A null or malformed address has an
    empty host and path and is judged by its terms alone.  A column of
    ``pages`` that is already called ``url_verdict`` is replaced.
    """
    rules, strict, soft = list(rules), list(strict), list(soft)
    kind = "struct<host:string,path:string,rule:string,strict:array<string>,soft:array<string>,verdict:string>"

    @F.arrow_udf(kind)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        book, found = RuleBook(rules), vocabulary(strict, soft)
        fields = pa.struct(
            [("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("strict", pa.list_(pa.string())),
             ("soft", pa.list_(pa.string())), ("verdict", pa.string())]
        )
        for batch in batches:
            out = []
            for address in batch.to_pylist():
                host, path = split_url(address)
                rule = book.find(host, path)
                hard, weak = term_hits(found, address or "")
                verdict = rule[1] if rule else "block" if hard or len(weak) >= soft_hits else "allow"
                out.append((host, path, rule and rule[0], sorted(hard), sorted(weak), verdict))
            yield pa.array([dict(zip(fields.names, x)) for x in out], fields)

    return pages.withColumn("url_verdict", judge(F.col(url)))
