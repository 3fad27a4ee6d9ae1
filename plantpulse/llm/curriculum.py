"""Mixing sources to target weights along a time-varying curriculum.

Each source has a target number of words and a weight that changes over the
training run.  The integral of that weight is the source's cumulative demand;
inverting it at a document's place in its source's stream gives the document's
training position, and a range sort by position gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.ordering import global_positions
from plantpulse.llm.common import stored

#: Times a source may be repeated at most.
MAX_EPOCHS = 3
#: Rows of one source that one task puts in order.
SLICE_ROWS = 20_000
#: Relative weight at the start and the end of training, by share weight: sources of low weight fade, those of high weight grow.
RAMPS = {1: (1.5, 0.5), 2: (1.0, 1.0), 3: (0.5, 1.5)}


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: int) -> DataFrame:
    """``sources`` with ``target``: all words shared by ``weight``, none above ``max_epochs`` times its ``source_size``.

    What a full source can't take is shared by weight among the others, again
    until no source is above its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(level) >= limit
        held, open_weight, n = sources.agg(
            F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight"))), F.count(F.when(at_limit, 1))
        ).first()
        if not open_weight or n == full:
            break
        level, full = (total - (held or 0.0)) / open_weight, n
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def source_plan(sizes: DataFrame, max_epochs: int, ramps: dict[int, tuple[float, float]]) -> DataFrame:
    """One row per source: its size, weight, target and ramp.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_positions(sources, [F.col("source").isNull(), F.col("source")], "rank")
    ranked = stored(ranked.withColumn("weight", ((F.col("rank") - 1) % 3 + 1).cast("double")), "sources")
    start, end = (
        F.element_at(F.create_map(*[F.lit(x) for w, r in ramps.items() for x in (float(w), float(r[i]))]), F.col("weight"))
        for i in (0, 1)
    )
    return water_fill(ranked, max_epochs).select(
        "source", "source_size", "weight", "target", start.alias("ramp_start"), end.alias("ramp_end")
    )


def training_time(share: Column, start: Column, end: Column) -> Column:
    """When, between 0 and 1, a source has met ``share`` of its demand.

    The weight runs straight from ``start`` to ``end``, so the demand met at
    time t is ``start * t + (end - start) * t**2 / 2``; this is its inverse.
    """
    met = share * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * met, F.lit(0.0)))
    return F.when(met <= 0, 0.0).otherwise(F.least(2 * met / (start + root), F.lit(1.0)))


def curriculum_mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    max_epochs: int = MAX_EPOCHS,
    ramps: dict[int, tuple[float, float]] = RAMPS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Rows of ``docs``, each with the struct column ``mix``.

    Its fields: ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``positions`` (one training position between 0 and 1 for each copy).  A
    source's documents form a stream in an order fixed by a hash of id and text,
    repeated as often as its target asks; a document is in the last, partial
    repetition if its middle is.  So a source misses its target by half a
    document at most, and reruns agree.

    A null text has size 0 and is never taken; a null source is a source of its
    own.  Repeated rows count each.  Other columns pass through; one already
    called ``mix`` is replaced.
    """
    # Unsigned order of the hash, whose first bits deal a source out to slices.
    slices = 2 ** max(0, math.ceil(math.log2(max(1, docs.count()) / slice_rows)))
    order = F.xxhash64(F.col(doc_id), F.col(text)).bitwiseXOR(F.lit(-(2**63)))
    part = F.floor((order.cast("double") / 2.0**64 + 0.5) * slices).cast("long")
    facts = F.struct(
        F.col(source).isNull().alias("none"), F.coalesce(F.col(source), F.lit("")).alias("name"),
        part.alias("slice"), order.alias("order"), word_count(F.col(text)).alias("size"),
    )
    sizes = stored(
        docs.select(facts.alias("m")).groupBy("m.none", "m.name", "m.slice").agg(F.sum("m.size").alias("size")), "slices"
    )
    plan = source_plan(sizes.select(F.when(~F.col("none"), F.col("name")).alias("source"), "size"), max_epochs, ramps)
    before = Window.partitionBy("none", "name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(
            plan.select(
                F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"),
                F.struct("source_size", "target", "ramp_start", "ramp_end").alias("plan"),
            ),
            ["none", "name"],
        )
        .select("none", "name", "slice", "before", "plan")
    )
    rows = docs.select(packed(docs), facts.alias("fact")).select("row", "fact.*")
    within = Window.partitionBy("none", "name", "slice").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    size, total, target, start = F.col("size"), F.col("plan.source_size"), F.col("plan.target"), F.col("start")
    whole = F.floor(target / total + 1e-9)
    copies = F.when(size == 0, 0).otherwise(whole + (start + size / 2 < target - whole * total).cast("long")).cast("int")
    time = lambda epoch: training_time(
        F.least((epoch * total + start + size / 2) / target, F.lit(1.0)), F.col("plan.ramp_start"), F.col("plan.ramp_end")
    )
    return (
        rows.join(starts, ["none", "name", "slice"])
        .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("copies", copies)
        .select(
            "row.*",
            F.struct(
                "size", total.alias("source_size"), target.alias("target"), "copies",
                F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), time))
                .otherwise(F.array().cast("array<double>")).alias("positions"),
            ).alias("mix"),
        )
    )


def packed(docs: DataFrame) -> Column:
    """All columns but ``mix`` in one struct, so that helper columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"]).alias("row")


def in_training_order(mixed: DataFrame, position: str | None = None) -> DataFrame:
    """A row for every copy of the documents that ``curriculum_mix`` takes, range-sorted by position; without ``mix``.

    The column ``position``, if named, keeps each copy's position; one already called so is replaced.
    """
    copies = mixed.select(packed(mixed), F.explode("mix.positions").alias("position"))
    ordered = copies.repartitionByRange("position").sortWithinPartitions("position")
    row = F.col("row") if position is None else F.col("row").withField(f"`{position}`", F.col("position"))
    return ordered.select(row.alias("row")).select("row.*")


def training_places(mixed: DataFrame, doc_id: str = "doc_id", positions: str = "positions") -> DataFrame:
    """``mixed``, one row per document, with the array ``places``: which place in the training run each copy takes, from 1 on.

    All copies are range-sorted by position; of copies at the same position, the one with the smaller ``doc_id`` comes first.
    """
    rows = stored(mixed.withColumn("_row", F.monotonically_increasing_id()), "mixed")
    copies = rows.select("_row", F.col(doc_id).alias("_id"), F.posexplode(positions).alias("_copy", "_position"))
    placed = global_positions(copies, [F.col(c) for c in ("_position", "_id", "_copy", "_row")], "_place")
    places = placed.groupBy("_row").agg(F.sort_array(F.collect_list("_place")).alias("places"))
    none = F.array().cast("array<bigint>")
    return rows.join(places, "_row", "left").withColumn("places", F.coalesce("places", none)).drop("_row")
