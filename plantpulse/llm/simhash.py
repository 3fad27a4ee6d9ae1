"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``distance`` bits meet at a variant
that lies within half that radius of both.  A full ball of 64-bit variants has
2,081 members for a distance of 4, too many to shuffle for every document.  So
the fingerprint is first cut in halves: one of them differs in at most half the
distance, and the ball around a half has 33 variants.  Fingerprints that collide
on a variant are compared bit by bit.  Where very many meet at one variant of a
half, those emit their full balls instead, whose collisions need no comparing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import short_batches, stored, tokens
from plantpulse.llm.components import connected_components

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
#: Fingerprints at one variant of a half that one task compares with each other; more of them emit full balls.
CROWD = 2048


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    A text of fewer words than a shingle is hashed whole; one without words gets 0.
    """
    toks = tokens(text)
    if not toks:
        return 0
    joined = b" ".join(toks)
    ends = np.cumsum(np.fromiter(map(len, toks), np.int64, len(toks)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle_words, len(toks)) - 1
    spans = zip(starts[: len(toks) - last].tolist(), (ends[last:] - 1).tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    ones = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A column function that gives each text's fingerprint as a signed long."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return of


def ball(bits: int, radius: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``radius`` set."""
    return np.array([sum(1 << b for b in set_) for r in range(radius + 1) for set_ in combinations(range(bits), r)], np.uint64)


def half_variants(distance: int):
    """Rows (variant, print) for each half of a fingerprint; bit 32 of a variant tells the half."""
    masks = ball(32, distance // 4)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            low, high = prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)
            keys = np.concatenate([(low[:, None] ^ masks).ravel(), ((high[:, None] ^ masks) | np.uint64(1 << 32)).ravel()])
            owners = np.tile(np.repeat(prints, len(masks)), 2)
            yield pa.RecordBatch.from_arrays([keys.view(np.int64), owners.view(np.int64)], ["variant", "print"])

    return emit


def stars_of(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of ``prints`` that are connected at ``distance``, one less than they are."""
    left = prints
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= distance
            for other in left[near]:
                queue.append(other)
                yield root, other
            left = left[~near]


def links_at_variants(distance: int, crowd: int):
    """Links among fingerprints that stand together in rows sorted by variant.

    A variant with more than ``crowd`` fingerprints yields them with a null
    partner, to be linked by their full balls.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, np.empty(0, np.uint64)
        crowded = False

        def close() -> tuple[list, list]:
            if crowded:
                return held.tolist(), [None] * len(held)
            pairs = list(stars_of(held, distance))
            return [int(a) for a, _ in pairs], [int(b) for _, b in pairs]

        def out(a: list, b: list) -> pa.RecordBatch:
            signed = lambda x: pa.array(x, pa.uint64()).view(pa.int64())
            return pa.RecordBatch.from_arrays([signed(a), signed(b)], ["a", "b"])

        for batch in batches:
            keys, prints = batch["variant"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            if not len(keys):
                continue
            edges = np.flatnonzero(np.diff(keys)) + 1
            begin, end = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
            a, b = [], []
            # Runs of one row have no partner, except where a run goes on in the next batch.
            for i in np.flatnonzero((end - begin > 1) | (begin == 0) | (end == len(keys))):
                run = prints[begin[i] : end[i]]
                if keys[begin[i]] != key:
                    x, y = close()
                    a, b = a + x, b + y
                    key, held, crowded = keys[begin[i]], run, False
                else:
                    held = np.concatenate([held, run])
                if len(held) > crowd or crowded:
                    crowded = True
                    a, b, held = a + held.tolist(), b + [None] * len(held), held[:0]
            yield out(a, b)
        yield out(*close())

    return emit


def full_ball_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links of each fingerprint to the smallest one that shares a 64-bit variant with it.

    Two fingerprints within half the distance of one variant are within the
    distance of each other, so these links need no check, and a variant's links
    grow with its fingerprints and not with their pairs.
    """
    masks = F.array(*[F.lit(int(m)) for m in ball(64, distance // 2).view(np.int64)])
    met = prints.select("print", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("print")))).alias("variant"))
    least = met.groupBy("variant").agg(F.min("print").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return met.join(least, "variant").where("print != least").select(F.col("least").alias("a"), F.col("print").alias("b"))


def near_links(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``print`` that differ in at most ``distance`` bits."""
    if distance % 4:
        raise ValueError("the distance is halved twice, so it must be a multiple of 4")
    variants = prints.mapInArrow(half_variants(distance), "variant long, print long")
    found = stored(
        variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(links_at_variants(distance, crowd), "a long, b long"),
        "near-links",
    )
    crowded = found.where("b is null").select(F.col("a").alias("print")).distinct()
    links = found.where("b is not null")
    return links if crowded.isEmpty() else links.unionByName(full_ball_links(crowded, distance))


def text_key(text: str) -> Column:
    return F.xxhash64(F.col(text))


def simhash_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``,
    ``root``, a fingerprint that stands for the component, and ``text_key``, a hash of the text.

    ``component_id`` is the smallest id that can be reached over links of
    fingerprints at most ``distance`` bits apart, the document's own included.
    Null and empty texts share the fingerprint zero.  A null id is never a
    component's id unless all its ids are null.  Other columns are not read.
    """
    short_batches(docs.sparkSession)
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), fingerprint(shingle_words)(F.col(text)).alias("print")),
        "fingerprints",
    )
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(prints.select("print"), distance))
    rooted = stored(
        prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root")),
        "roots",
    )
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("print", "root", "component_id")
    return rows.join(named, "print").select(
        "doc_id", "text_key", "root", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_unique(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Null ids rank last.  Of rows that repeat with the same id and text one stays.
    """
    groups = simhash_groups(docs, doc_id, text, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    keep = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("keep_id"), F.col("first.text_key").alias("keep_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), text_key(text).alias("key"))
    kept = rows.join(keep, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("key") == F.col("keep_key")), "left_semi")
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(0)))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
