"""Fill-in-middle training texts: a text's middle is moved behind its ends.

A wavelet matrix over the classes of a text's bytes counts the bytes of any
class before any place.  Sums of such counts tell how many units (characters,
words or lines) a text has, and bisection on them finds the byte where a unit
starts, so that texts are cut without being decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import short_batches, text_runs

#: Classes of bytes: a later byte of a character, a line break, other white space, any other first byte.
LATER, BREAK, SPACE, OTHER = range(4)
BYTE_CLASS = np.array(
    [LATER if 0x80 <= b < 0xC0 else BREAK if b == 10 else SPACE if b in b" \t\v\f\r" else OTHER for b in range(256)], np.uint8
)
#: A unit starts at every byte of these classes, and at the start of the text.
UNITS = {"character": (BREAK, SPACE, OTHER), "word": (BREAK, SPACE), "line": (BREAK,)}
#: Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text that share one wavelet matrix.
RUN_BYTES = 1 << 22


class WaveletMatrix:
    """Counts of symbols below 2 ** ``bits`` before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``ends``."""
        start = 0
        for bit, before in self.levels:
            if symbol >> bit & 1:
                zeros = len(before) - 1 - before[-1]
                start, ends = zeros + before[start], zeros + before[ends]
            else:
                start, ends = start - before[start], ends - before[ends]
        return ends - start


@dataclass
class Texts:
    """Texts that lie one after another in ``data``, each between two of ``ends``."""

    data: np.ndarray
    ends: np.ndarray
    unit: str = "character"

    def __post_init__(self):
        self.matrix = WaveletMatrix(BYTE_CLASS[self.data], 2)
        self.starts, self.stops = self.ends[:-1], self.ends[1:]
        self.after_first = np.minimum(self.starts + 1, self.stops)

    def boundaries(self, unit: str, places: np.ndarray) -> np.ndarray:
        """Starts of units after the first byte of each text and before its place."""
        count = lambda ends: sum(self.matrix.rank(c, ends) for c in UNITS[unit])
        return count(np.maximum(places, self.after_first)) - count(self.after_first)

    def units(self, unit: str, places: np.ndarray) -> np.ndarray:
        """Units of each text before its place, which is the start of a unit or the end of the text."""
        return self.boundaries(unit, places) + (places > self.starts)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Places behind the first ``units`` units of each text, by bisection."""
        low, high = self.starts.copy(), self.stops.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.boundaries(self.unit, np.minimum(middle + 1, self.stops)) >= units
            high = np.where((low < high) & enough, middle, high)
            low = np.where((low < high) & ~enough, middle + 1, low)
        return np.where(units == 0, self.starts, low)


def moved(texts: Texts, draws: tuple[np.ndarray, np.ndarray], forms: list[str]) -> list[dict]:
    """Lengths in characters and the output of each text, cut at two drawn units."""
    n = texts.units(texts.unit, texts.stops)
    drawn = [d % (n + 1) for d in draws]
    first, second = texts.cut(np.minimum(*drawn)), texts.cut(np.maximum(*drawn))
    size, prefix, both = (texts.units("character", p) for p in (texts.stops, first, second))
    raw, (p, s, m) = texts.data.tobytes(), (mark.encode() for mark in MARKS)
    rows = []
    for form, start, a, b, stop, *counts in zip(
        forms, *(x.tolist() for x in (texts.starts, first, second, texts.stops, size, prefix, both - prefix))
    ):
        parts = {
            "plain": (raw[start:stop],),
            "psm": (p, raw[start:a], s, raw[b:stop], m, raw[a:b]),
            "spm": (s, raw[b:stop], p, raw[start:a], m, raw[a:b]),
        }[form]
        if form == "plain":
            counts[1:] = None, None
        rows.append((*counts, b"".join(parts)))
    return rows


def mover(unit: str):
    """A column function of text, two draws and form that gives the lengths and the output."""

    @F.arrow_udf("n long, prefix_chars long, middle_chars long, output string")
    def of(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
        rows = []
        for a, b in text_runs(text, RUN_BYTES):
            part = pa.concat_arrays([text[a:b].fill_null("").cast(pa.large_binary())])
            ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
            draws = first[a:b].to_numpy(), second[a:b].to_numpy()
            rows += moved(Texts(data, ends - ends[0], unit), draws, form[a:b].to_pylist())
        numbers = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
        output = pa.array([r[3] for r in rows], pa.binary()).view(pa.string())
        return pa.StructArray.from_arrays([*numbers, output], ["n", "prefix_chars", "middle_chars", "output"])

    return of


def draw(key: Column, epoch: int, i: int) -> Column:
    """The ``i``-th 32-bit number drawn for ``key`` in ``epoch``."""
    digits = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", epoch: int = 1, share: int = 90, suffix_first: int = 20, unit: str = "character"
) -> DataFrame:
    """``docs`` with a column ``fim``: how each text was rearranged, and the outcome.

    Of 100 texts about ``share`` are cut at two random units; ``suffix_first`` of
    100 of these start with the suffix (form ``spm``), the others with the prefix
    (``psm``).  The rest stay ``plain``, as do empty texts and those that contain a
    mark.  The draws depend on id and ``epoch`` alone, so that reruns agree and rows
    with the same id and text come out alike; a null id draws as an empty one.
    ``fim`` holds ``form``, ``n`` (characters), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  A null text counts as
    empty, texts of any length are cut whole, an empty table stays empty, and an
    input column called ``fim`` is replaced.
    """
    short_batches(docs.sparkSession)
    whole, h = F.coalesce(F.col(text), F.lit("")), [draw(F.col(doc_id), epoch, i) for i in range(4)]
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains(whole, F.lit(mark))
    plain = (whole == "") | marked | (h[2] % 100 >= share)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    made = docs.withColumn("fim", F.struct(form.alias("form"), mover(unit)(whole, h[0], h[1], form).alias("cut")))
    return made.withColumn("fim", F.struct("fim.form", "fim.cut.*"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "|".join(MARKS))
    psm, spm = (F.concat(*[F.get(parts, F.lit(i)) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
