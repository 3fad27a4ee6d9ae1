"""Exact duplicates found by comparing recipes of content-defined chunks.

Every text is cut where its own content says so, which makes equal passages
give equal chunks.  The chunks are deduplicated and get 128-bit identifiers
that are verified to name one text each.  A document is then its ordered list
of identifiers (its recipe), a few bytes per thousand characters, and two
documents are equal exactly when their recipes are.  Chunk text crosses the
network once, in pieces of bounded size; whole documents never do.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import joined_to_groups, stored

#: Pairs of neighbouring letters that may end a chunk, by script: Latin ones before white space, others anywhere.
#: Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, kana, Chinese and Korean.
ENDS = (
    r"[a-eA-E0-4][g-rG-R5-9]\s", "[α-ζ][ι-ρ]", "[а-з][к-т]", "[א-ה][ל-ש]", "[ا-ح][ر-م]", "[क-ठ][ड-ह]",
    "[ก-ท][ธ-ฮ]", "[ぁ-そァ-ソ][た-んタ-ン]", "[一-徿][忀-濿]", "[가-뿿][쀀-힣]",
)
#: A chunk has at least 512 characters and ends after one of these pairs, or at
#: 4,096 characters; the end of a text closes its last chunk.
CHUNK = rf"(?s).{{512,4096}}?(?<={'|'.join(ENDS)})|.{{1,4096}}"


def chunks(text: Column) -> Column:
    """The content-defined chunks of ``text``; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def digest(seed: int):
    """A function that gives a chunk its 128-bit identifier under ``seed``."""

    def of(chunk: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(chunk, F.lit(2 * seed + 1)).alias("b"))

    return of


def verified_digest(texts: DataFrame, text: str, digests=digest):
    """The first of ``digests(0)``, ``digests(1)``, ... under which no two different chunks share an identifier."""
    pieces = texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
    for seed in count():
        of = digests(seed)
        distinct = pieces.groupBy(of(F.col("chunk")).alias("id"), "chunk").agg(F.lit(1).alias("one"))
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return of


def chunk_dedup(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digests=digest) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  A null text counts as empty, and all empty
    texts form one group.  Null ids rank below all others.  Of rows that repeat
    with the same id and text one stays.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    of = verified_digest(texts, "text", digests)
    recipes = stored(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), of).alias("recipe"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return joined_to_groups(recipes, groups, "recipe", "group_size", recipes.count()).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
