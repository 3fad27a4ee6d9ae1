"""Whitened principal components of embeddings that repeat many times.

Vectors are put on a whole-number grid, equal ones become one row with a
count, and the counts weigh the fit.  Each task centres its vectors, multiplies
them into one small matrix, and Spark adds the matrices.  Every different
vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import joined_to_groups, stored

#: Grid steps per unit and the value of zero.
STEPS, ZERO = 1024, 100_000
#: Entries are held within this many grid steps of zero, about a million units.
FURTHEST = 2**30


def on_grid(vector: Column) -> Column:
    """``vector`` in whole grid steps; null if it is null, empty, or has a null or non-finite entry."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(FURTHEST))), F.lit(-float(FURTHEST))))
    return F.when((F.size(vector) > 0) & ~odd, F.transform(vector, lambda c: (steps(c) + ZERO).cast("int")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The lists of ``vectors``, all of one length, as rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def weighted_sums(groups: DataFrame, vector: str, d: int) -> list:
    """Sum of each of the ``d`` entries of ``vector``, each row taken ``n`` times; exact for whole numbers."""
    whole = groups.schema[vector].dataType.elementType.typeName() == "integer"

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["n"].to_numpy() @ matrix(batch[vector])
            yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array(sums)], ["i", "v"])

    parts = groups.select("n", vector).mapInArrow(part, f"i int, v {'long' if whole else 'double'}")
    total = F.sum(F.col("v").cast("decimal(38,0)")) if whole else F.sum("v")
    sums = dict(parts.groupBy("i").agg(total).collect())
    return [int(sums[i]) if whole else sums[i] for i in range(d)]


def covariance(groups: DataFrame, vector: str, d: int, n: int) -> np.ndarray:
    """Covariance of ``vector`` with each row taken ``n`` times, centred before it is multiplied."""
    mean = np.array([s / n for s in weighted_sums(groups, vector, d)])
    i, j = np.triu_indices(d)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = matrix(batch[vector]) - mean
            total += (centred * batch["n"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "v"])

    found = np.zeros((d, d))
    for r in groups.select("n", vector).mapInArrow(part, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        found[r["i"], r["j"]] = found[r["j"], r["i"]] = r["v"] / n
    return found


def whitened_groups(groups: DataFrame, sums: list[int], n: int, axes: np.ndarray) -> DataFrame:
    """``key`` and ``n`` of each group with its ``deviation`` and its vector projected on the columns of ``axes``."""
    mean = np.array([s / n for s in sums])
    wrapped = np.array([s % 2**64 for s in sums], np.uint64)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"]).astype(np.int64)
            centred = x - mean
            # Unsigned arithmetic wraps, so the sum is exact whenever it fits into a long.
            apart = x.astype(np.uint64) * np.uint64(n) - wrapped
            deviation = (apart * apart).sum(1).view(np.int64)
            fits = (centred * centred).sum(1) * float(n) ** 2 < 2.0**63
            projected = (centred @ axes).ravel()
            ends = np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["n"], pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(pa.array(ends), pa.array(projected))],
                ["key", "n", "deviation", "whitened"],
            )

    return groups.select("key", "n", "x").mapInArrow(part, "key binary, n long, deviation long, whitened array<double>")


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """The first ``components`` whitened principal components of every vector.

    Returns ``vec_id``, ``n`` (rows in the fit), ``deviation`` (sum over the
    entries of (n * entry - sum of the entry)^2 in grid steps, null if it
    exceeds a long), ``whitened`` (array, largest variance first),
    ``explained`` (each component's share of the variance) and
    ``identity_error`` (largest distance of the whitened covariance from the
    identity).  Rows whose vector is null, empty, or has a null or non-finite
    entry are left out, and so are vectors of another length than most (of
    equally common lengths the longest counts).  Repeated rows all count and
    all return.  A component without variance is null in ``whitened``.  An empty
    table gives an empty result; other columns aren't read.
    """
    placed = rows.select(F.col(vec_id).alias("vec_id"), on_grid(F.col(vector)).alias("x")).where("x is not null")
    key = F.unhex(F.sha2(F.array_join("x", ",").cast("binary"), 256))
    groups = stored(placed.groupBy("x").agg(F.count(F.lit(1)).alias("n")).withColumn("key", key), "vectors")
    lengths = groups.groupBy(F.size("x").alias("d")).agg(F.sum("n").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    d, n = most or (1, 1)
    groups = groups.where(F.size("x") == d)
    if most is None:
        found, values, axes, sums = groups, np.zeros(1), np.zeros((1, 1)), [0]
    else:
        sums = weighted_sums(groups, "x", d)
        values, axes = np.linalg.eigh(covariance(groups, "x", d, n))
        values, axes = np.maximum(values[::-1], 0), axes[:, ::-1]
    varied = int((values[:components] > values[0] * d * 1e-14).sum())
    found = stored(whitened_groups(groups, sums, n, axes[:, :varied] / np.sqrt(values[:varied])), "whitened")
    error = float(np.abs(covariance(found, "whitened", varied, n) - np.eye(varied)).max()) if varied else None
    shares = [float(v / values.sum()) if values.sum() else None for v in values[:components]]
    flat = F.array_repeat(F.lit(None).cast("double"), len(shares) - varied)
    return joined_to_groups(placed.select("vec_id", F.size("x").alias("d"), key.alias("key")).where(F.col("d") == d), found, "key", "n", n).select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.concat("whitened", flat).alias("whitened"),
        F.array(*[F.lit(s).cast("double") for s in shares]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
