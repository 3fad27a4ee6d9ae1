"""Document fingerprints made of closed syncmers.

A run of five words is an anchor if the smallest hash among its pairs of words
is that of its first or last pair.  Its own words alone decide, so a passage has
the same anchors wherever it stands and whatever stands around it, and one
of every two runs is chosen on average.  A fingerprint keeps the anchors with the smallest hashes, in
text order, which allows two texts to be compared by what they share and by the order in which they share it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of an anchor and of the inner runs that decide on it.
ANCHOR_WORDS, INNER_WORDS = 5, 2
#: Anchors of a fingerprint.  The likeness of two texts has a standard error of 0.06 at most.
ANCHORS = 64
#: Scripts written without spaces: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.  Each character counts as a word.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
#: Other words are runs of letters and digits, in pieces of 16 at most.
WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]{{1,16}}+|[{UNSPACED}]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column, words: int = ANCHOR_WORDS, inner: int = INNER_WORDS) -> Column:
    """All anchors of ``text`` as structs of ``hash`` and ``at``, the number of words before it.

    A text of fewer words than an anchor has one, of all its words; one without words, or null, has none.
    """
    last = words - inner

    def at_edge(pairs: Column) -> Callable[[Column], Column]:
        pair = lambda i, k: F.get(pairs, i + k)
        return lambda i: F.least(pair(i, 0), pair(i, last)) <= F.least(*[pair(i, k) for k in range(last + 1)])

    def of(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(inner)]))
        starts = let(pairs, lambda p: F.filter(F.sequence(F.lit(0), F.size(hashes) - words), at_edge(p)))
        anchor = lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]).alias("hash"), i.alias("at"))
        whole = F.array(F.struct(F.xxhash64(hashes).alias("hash"), F.lit(0).alias("at")))
        return F.when(F.size(hashes) >= words, F.transform(starts, anchor)).otherwise(F.slice(whole, 1, F.least(F.size(hashes), F.lit(1))))

    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return let(F.transform(found, lambda w: F.xxhash64(w)), of)


def fingerprint(text: Column, size: int = ANCHORS) -> Column:
    """Hashes of the ``size`` anchors of ``text`` with the smallest ones, in text order; a repeated anchor counts where it stands first."""
    first = lambda found: F.filter(found, lambda a, i: (i == 0) | (a["hash"] != F.get(found, i - 1)["hash"]))
    smallest = F.slice(let(F.sort_array(anchors(text)), first), 1, size)
    in_order = F.sort_array(F.transform(smallest, lambda a: F.struct(a["at"].alias("at"), a["hash"].alias("hash"))))
    return F.transform(in_order, lambda a: a["hash"])


def likeness(one: Column, other: Column, size: int = ANCHORS) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    It is the estimated share of their anchors that both have, times the share
    of these that follow each other in the same order.  Equal fingerprints give 1, also empty ones.
    """

    def compare(both: Column) -> Column:
        places = F.transform(both, lambda h: F.array_position(other, h))
        ordered = let(places, lambda p: F.size(F.filter(p, lambda at, i: (i == 0) | (at > F.get(p, i - 1)))))
        union = F.slice(F.array_sort(F.array_union(one, other)), 1, size)
        return let(union, lambda u: F.size(F.array_intersect(both, u)) / F.size(u)) * ordered / F.size(both)

    shared = let(F.array_intersect(one, other), lambda both: F.when(F.size(both) > 0, compare(both)).otherwise(F.lit(0.0)))
    return F.when(one == other, F.lit(1.0)).otherwise(shared)


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of 16 hex digits for each anchor."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "anchors") -> DataFrame:
    """``docs`` with the fingerprint of each text in the column ``name``, which replaces one of that name.

    Equal texts, repeated rows among them, get equal fingerprints; null and empty texts get an empty one.
    Texts of any length are read whole, and their fingerprints have at most ``ANCHORS`` hashes.
    """
    return docs.withColumn(name, fingerprint(F.col(text)))
