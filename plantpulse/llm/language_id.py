"""Language identification by Bayesian fusion of evidence.

Three kinds of evidence meet: how likely each language makes the text's
trigrams, the language that the page's markup declares, and what other pages of
the same host are written in.  A host with few pages leans on hosts with the
same address suffix, and those on the whole corpus.  All counts come from
grouped aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import short_batches, stored

#: Hashed byte trigrams of a language model.
TRIGRAMS = 1 << 14
#: Trigrams, about one for each letter, that the texts declared to be in a language must have for a model of it.
LEAST_TRIGRAMS = 5_000
#: Languages that a task counts before it passes their counts on.
HELD_LANGUAGES = 64
#: How often declared markup is right.
MARKUP_RIGHT = 0.9
#: Pages of a wider group that count like pages of the narrower one.
PRIOR_PAGES = 20
#: Each letter stands in three trigrams, so each trigram counts a third.
TRIGRAM_WEIGHT = 1 / 3
#: The language of texts that fit none of the learned ones.
UNKNOWN = "und"


def markup_language(html: Column) -> Column:
    """The main language that a page's ``html`` tag declares, or null."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return F.when(found != "", found)


def address_host(url: Column) -> Column:
    host = F.lower(F.regexp_extract(url, r"://([^/?#:]+)", 1))
    return F.when(host != "", host)


def address_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased ``text``; digits and ASCII signs count as spaces."""
    data = np.frombuffer(b" " + (text or "").lower().encode().translate(LETTER_BYTES) + b" ", np.uint8).astype(np.uint32)
    mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    blank = (data[:-2] == 32) & (data[1:-1] == 32) | (data[1:-1] == 32) & (data[2:] == 32)
    return (mixed[~blank] >> np.uint32(18)).astype(np.int64)


LETTER_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def language_models(docs: DataFrame, text: Column, declared: Column) -> dict[str, np.ndarray]:
    """Log probabilities of trigrams for every declared language with ``LEAST_TRIGRAMS`` of text, however rare it is."""

    def sparse(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, n in counts.items():
            gram = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(gram), pa.string()), pa.array(gram, pa.int32()), pa.array(n[gram])], ["language", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, x in zip(batch["text"], batch["language"].to_pylist()):
                if x not in counts:
                    if len(counts) == HELD_LANGUAGES:
                        yield from sparse(counts)
                        counts.clear()
                    counts[x] = np.zeros(TRIGRAMS, np.int64)
                counts[x] += np.bincount(trigrams(t.as_py()), minlength=TRIGRAMS)
        yield from sparse(counts)

    rows = docs.select(text.alias("text"), declared.alias("language")).where("language is not null")
    sums = rows.mapInArrow(count, "language string, gram int, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # A row per language, with one entry for each different trigram at most.
    found = sums.groupBy("language").agg(F.sum("n").alias("total"), F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts"))
    models = {}
    for row in found.where(F.col("total") >= LEAST_TRIGRAMS).orderBy("language").toArrow().to_batches(1):
        counts = np.full(TRIGRAMS, 0.5)
        counts[row["grams"].flatten().to_numpy()] += row["counts"].flatten().to_numpy()
        models[row["language"][0].as_py()] = np.log(counts / counts.sum()).astype(np.float32)
    return models


def text_evidence(models: dict[str, np.ndarray]):
    """A column function: a text's log likelihood under each language and, last, under none; null without letters."""
    table = np.vstack([*models.values(), np.full(TRIGRAMS, -np.log(TRIGRAMS))]).T.astype(np.float32)

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for text in batch:
                grams = trigrams(text.as_py())
                out.append((table[grams].sum(0, dtype=np.float64) * TRIGRAM_WEIGHT).tolist() if len(grams) else None)
            yield pa.array(out, pa.list_(pa.float64()))

    return score


def texts_by_language(counts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``found`` (number of texts by the place of their language) and ``texts``, their sum."""
    sums = counts.groupBy(*keys, "best").agg(F.sum("n").alias("n"))
    return sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("found"), F.sum("n").alias("texts"))


def with_priors(rows: DataFrame, languages: int) -> tuple[DataFrame, Callable[[Column], Column]]:
    """``rows`` with the counts of their host and suffix, and a function that gives a language's share from them.

    ``rows`` has ``host``, ``suffix`` and ``text``, the evidence of each text.  A host's
    shares are smoothed by those of its suffix, and these by the corpus.
    """
    best = (F.array_position("text", F.array_max("text")) - 1).cast("int")
    likeliest = rows.select("host", "suffix", best.alias("best")).where(F.col("best") < languages)
    counts = stored(likeliest.groupBy("host", "suffix", "best").agg(F.count(F.lit(1)).alias("n")), "hosts")
    corpus = {r["best"]: r["n"] for r in counts.groupBy("best").agg(F.sum("n").alias("n")).collect()}  # one row per language
    whole = sum(corpus.values()) + languages
    base = F.array(*[F.lit((corpus.get(i, 0) + 1) / whole) for i in range(languages)])
    hosts = stored(texts_by_language(counts, "host", "suffix"), "host-counts").select(
        F.col("host").alias("h"), F.col("suffix").alias("s"), F.struct("found", "texts").alias("on_host")
    )
    suffixes = stored(texts_by_language(counts, "suffix"), "suffix-counts").select(F.col("suffix").alias("x"), F.struct("found", "texts").alias("on_suffix"))
    joined = rows.join(hosts, F.col("host").eqNullSafe(F.col("h")) & F.col("suffix").eqNullSafe(F.col("s")), "left")
    joined = joined.join(suffixes, F.col("suffix").eqNullSafe(F.col("x")), "left")

    def smoothed(group: str, place: Column, above: Column) -> Column:
        n, texts = (F.coalesce(x, F.lit(0)) for x in (F.element_at(f"{group}.found", place), F.col(f"{group}.texts")))
        return (n + PRIOR_PAGES * above) / (texts + PRIOR_PAGES)

    return joined, lambda place: smoothed("on_host", place, smoothed("on_suffix", place, base[place]))


def identify_language(
    docs: DataFrame, text: Column | None = None, declared: Column | None = None, host: Column | None = None, suffix: Column | None = None
) -> DataFrame:
    """``docs`` with the struct column ``language_id``.

    Its fields: ``language``, ``probability`` and ``accepted``.  The languages
    are those that documents declare.  One with too little text for a model
    can't be judged, so its documents stay with what they declare.  Any other
    text is rejected, with the language ``und``, if it fits a uniform spread of
    letters better than any language; texts without letters (null and empty
    ones too) always are.  Null evidence of the other kinds leaves the decision
    to the rest; documents without a host share one prior.  A column already
    called ``language_id`` is replaced.
    """
    nothing = F.lit(None).cast("string")
    text, declared, host, suffix = (F.col("text") if text is None else text), *(nothing if x is None else x for x in (declared, host, suffix))
    declared = F.when(~F.trim(declared).isin("", UNKNOWN), declared)
    short_batches(docs.sparkSession)
    models = language_models(docs, text, declared)
    names = F.array(*map(F.lit, models)).cast("array<string>")
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "language_id"]).alias("row")
    rows = docs.select(own, declared.alias("declared"), host.alias("host"), suffix.alias("suffix"), text_evidence(models)(text).alias("text"))
    joined, prior = with_priors(rows, len(models)) if models else (rows, None)
    wrong = (1 - MARKUP_RIGHT) / max(1, len(models) - 1)
    place = F.array_position(names, F.col("declared"))
    markup = lambda i: F.when(place > 0, F.log(F.when(place == i + 1, MARKUP_RIGHT).otherwise(wrong))).otherwise(0.0)
    odds = F.transform(F.slice("text", 1, len(models)), lambda x, i: x + F.log(prior(i)) + markup(i)) if models else F.array().cast("array<double>")
    scored = joined.select("row", "declared", odds.alias("odds"), F.element_at("text", -1).alias("none"), (place == 0).alias("unjudged"))
    top = F.array_max("odds")
    fits = F.coalesce(top >= F.col("none"), F.lit(False))
    stays = F.coalesce(F.col("unjudged") & F.col("none").isNotNull(), F.lit(False))
    share = 1 / F.aggregate("odds", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    name = F.get(names, (F.array_position("odds", top) - 1).cast("int"))
    return scored.select(
        "row.*",
        F.struct(
            F.when(stays, F.col("declared")).when(fits, name).otherwise(UNKNOWN).alias("language"),
            F.when(stays, MARKUP_RIGHT).when(fits, share).otherwise(0.0).alias("probability"),
            (stays | fits).alias("accepted"),
        ).alias("language_id"),
    )
