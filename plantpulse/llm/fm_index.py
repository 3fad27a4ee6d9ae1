"""Benchmark decontamination by an FM-index over each shard of the documents.

A shard's words become one sequence of numbers.  Its suffixes are sorted, the
word before each suffix goes into a wavelet tree, and backward search finds a
test phrase in as many steps as it has words, however long the shard is.
Sampled suffix positions tell where the phrase stands.  Words that no test item
has only end a passage, so the index holds just the passages that could match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import short_batches, text_runs, words

WINDOW_WORDS = 10
#: Every n-th suffix keeps its position.
SAMPLE_EVERY = 8
#: Test items that are searched at a time; more are taken in further passes.
BLOCK_ITEMS = 20_000
#: Bytes of text in one shard.
SHARD_BYTES = 8_000_000
#: A word of a text as it stands: ASCII letters, digits and all other characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class WaveletTree:
    """Ranks of symbols in a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(ones) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before each ``place``."""
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            place = np.where(one, zeros + before[place], place - before[place])
        return place - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes of ``text`` by prefix doubling; suffixes must differ by then."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (len(text) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(text) - 1 or step >= len(text):
            return order
        step *= 2


class FMIndex:
    """Finds phrases in passages of words numbered from 1.

    Each passage ends with a mark of its own, which makes all suffixes differ.
    """

    def __init__(self, passages: list[np.ndarray], bits: int):
        lengths = np.array([len(p) for p in passages])
        marks = np.cumsum(lengths + 1) - 1
        text = np.concatenate([np.append(p, 0) for p in passages]).astype(np.int64)
        unique = text + len(marks)
        unique[marks] = np.arange(len(marks))
        order = suffix_order(unique)
        before = np.where(order == 0, 0, text[order - 1])
        self.tree = WaveletTree(before, bits)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << bits))])
        self.before = before
        # A passage's first word always keeps its position: the walk back ends there.
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.kept = order[self.sampled]
        self.kept_before = np.concatenate([[0], np.cumsum(self.sampled)])

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the phrase and start position of each occurrence of ``phrases``, rows of equal length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for column in phrases.T[::-1]:
            word = column[which]
            low = self.first[word] + self.tree.rank(word, low)
            high = self.first[word] + self.tree.rank(word, high)
            which, low, high = (x[low < high] for x in (which, low, high))
        counts = high - low
        which = np.repeat(which, counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return which, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, each found by walking back to a sampled one."""
        place, steps, open_ = np.zeros_like(row), 0, np.arange(len(row))
        while len(open_):
            done = self.sampled[row]
            place[open_[done]] = self.kept[self.kept_before[row[done]]] + steps
            open_, row, steps = open_[~done], row[~done], steps + 1
            word = self.before[row]
            row = self.first[word] + self.tree.rank(word, row)
        return place


class PhraseBook:
    """The windows of a block of test items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple, set]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                found.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.phrases = {size: (np.array(list(x), np.int64), list(x.values())) for size, x in found.items()}
        self.shortest = min(found, default=0)
        self.bits = max(1, len(self.numbers).bit_length())

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, np.ndarray]]]:
        """Word count of ``text`` and its runs of known words, with their places, that are long enough to match."""
        found = words(text)
        if not self.shortest:
            return len(found), []
        ids = np.fromiter((self.numbers.get(w, 0) for w in found), np.int64, len(found))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        return len(found), [(a, ids[a:b]) for a, b in edges.reshape(-1, 2).tolist() if b - a >= self.shortest]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[object, int, int]]]]:
        """For each text its word count and the occurrences (item, first word, end)."""
        counts, runs, owners = [], [], []
        for i, text in enumerate(texts):
            n, found = self.passages(text)
            counts.append(n)
            runs += found
            owners += [i] * len(found)
        hits: list[list] = [[] for _ in texts]
        if runs:
            index = FMIndex([ids for _, ids in runs], self.bits)
            starts = np.cumsum([0, *(len(ids) + 1 for _, ids in runs)])
            for size, (phrases, items) in self.phrases.items():
                which, places = index.find(phrases)
                run = np.searchsorted(starts, places, "right") - 1
                for w, r, p in zip(which.tolist(), run.tolist(), (places - starts[run]).tolist()):
                    first = runs[r][0] + p
                    hits[owners[r]] += [(item, first, first + size) for item in items[w]]
        return zip(counts, hits)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps or touching neighbours."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


FOUND = "struct<n_words:bigint,items:array<string>,spans:array<struct<start:int,end:int>>,rest:string>"


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the word ranges ``spans`` and the signs between their words."""
    places = [m.span() for m in WORD.finditer(text)]
    starts, ends = [places[a][0] for a, _ in spans], [places[b - 1][1] for _, b in spans]
    return "".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def find_items(items: list[tuple[object, str]], window: int, spark: SparkSession):
    """A column function of a text and what was found in it so far that adds the occurrences of ``items``."""
    phrases = spark.sparkContext.broadcast(PhraseBook(items, window))

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            out = []
            for start, end in text_runs(texts, SHARD_BYTES):
                shard = texts[start:end].to_pylist()
                for text, (n_words, hits), old in zip(shard, phrases.value.search(shard), before[start:end].to_pylist()):
                    spans = [(a, b) for _, a, b in hits] + [(x["start"], x["end"]) for x in old["spans"]]
                    names = sorted({str(i) for i, _, _ in hits}.union(old["items"]))
                    spans = merged(spans)
                    places = [{"start": a, "end": b} for a, b in spans]
                    out.append({"n_words": n_words, "items": names, "spans": places, "rest": without_spans(text, spans) if spans else None})
            yield pa.array(out, before.type)

    return search


def test_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with the struct column ``leak``: where their texts repeat test items.

    Its fields: ``n_words``, ``items`` (ids, as sorted strings, of items with a
    window in the text), ``spans``, the merged word ranges of all windows, and
    ``rest``, the text without them, or null if it has none.
    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  Case of A-Z and all ASCII signs are ignored.  Null and empty texts
    have no words, and such items have no windows.  Items are searched in blocks, each in
    one pass over ``docs``, so their number is not limited.  A column already
    called ``leak`` is replaced.
    """
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<string>").alias("items"),
                    F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.lit(None).cast("string").alias("rest"))
    short_batches(docs.sparkSession)
    rows = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).toLocalIterator()
    found = docs.withColumn("leak", none)
    block = list(islice(rows, BLOCK_ITEMS))
    while True:
        found = found.withColumn("leak", find_items([tuple(r) for r in block], window, docs.sparkSession)(F.col(text), F.col("leak")))
        if not (block := list(islice(rows, BLOCK_ITEMS))):
            return found


def hit_words(leak: str = "leak") -> Column:
    """Number of words inside the spans of ``leak``."""
    return F.aggregate(f"{leak}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
