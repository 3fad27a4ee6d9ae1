"""Readings whose signals don't go together.

Each asset has a model of how its signals move together: their means, spreads
and correlations.  A reading is odd if it lies far from that pattern (its
Mahalanobis distance) while each of its signals alone is within its usual range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.vocab import SIGNAL_NAMES
from plantpulse.operators.monitoring import usable
from plantpulse.sources.tables import distinct_readings, registry_ids

#: Standard deviations within which a signal alone looks normal.
ALONE = 3.0
#: Readings beyond this many standard deviations don't shape the pattern.
TYPICAL = 4.0
#: Squared distance that one reading in 10,000 exceeds by chance (chi-square with four degrees of freedom).
FAR = 23.51
#: Fewest readings that give an asset a model.
LEAST_READINGS = 50
#: Added to the correlations' diagonal, so that signals that always agree still give finite distances.
RIDGE = 0.01


def _inverses(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The inverse correlation matrix of each row, by rows, from its correlations in ``pairs``."""
    k = len(SIGNAL_NAMES)
    upper = np.triu_indices(k, 1)
    for frame in frames:
        r = np.zeros((len(frame), k, k))
        r[:, upper[0], upper[1]] = np.array(frame["pairs"].tolist()).reshape(len(frame), -1)
        r += r.transpose(0, 2, 1) + np.eye(k) * (1 + RIDGE)
        yield frame.drop(columns="pairs").assign(inverse=list(np.linalg.inv(r).reshape(len(frame), k * k)))


def _scaled(signal: str) -> Column:
    """A signal's distance from its mean in standard deviations; 0 for one that never moves."""
    return F.when(F.col(f"sd_{signal}") > 0, (F.col(signal) - F.col(f"mean_{signal}")) / F.col(f"sd_{signal}")).otherwise(F.col(signal) - F.col(f"mean_{signal}"))


def signal_patterns(rows: DataFrame) -> DataFrame:
    """Each asset's means, standard deviations and inverse correlations over its typical ``rows``.

    A first pass finds the rough range of each signal, so that spikes don't widen the pattern.
    """
    spread = lambda s: [F.avg(s).alias(f"mean_{s}"), F.stddev_pop(s).alias(f"sd_{s}")]
    stats = [c for s in SIGNAL_NAMES for c in spread(s)]
    near = lambda s: F.abs(F.col(s) - F.col(f"mean_{s}")) <= TYPICAL * F.col(f"sd_{s}") + 1e-9 * F.abs(F.col(f"mean_{s}"))
    rough = rows.groupBy("asset_id").agg(*stats)
    typical = rows.join(rough, "asset_id")
    for s in SIGNAL_NAMES:
        typical = typical.where(near(s))
    # A signal that never moves goes with no other.
    corr = lambda a, b: F.coalesce(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)), F.lit(0.0))
    pairs = F.array(*[corr(a, b) for a, b in combinations(SIGNAL_NAMES, 2)])
    found = typical.select("asset_id", *SIGNAL_NAMES).groupBy("asset_id").agg(*stats, pairs.alias("pairs"), F.count(F.lit(1)).alias("_n"))
    found = found.where(F.col("_n") >= LEAST_READINGS).drop("_n")
    columns = ", ".join(f"mean_{s} double, sd_{s} double" for s in SIGNAL_NAMES)
    return found.mapInPandas(_inverses, f"asset_id string, {columns}, inverse array<double>")


def joint_anomalies(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Readings that break their asset's pattern though each signal alone looks normal.

    ``distance`` is how far a reading lies from the pattern.  ``signal`` is the
    one that fits the other three least, and ``expected`` what they suggest for it.
    Readings that lack a usable value of any signal, and assets with under
    ``LEAST_READINGS`` typical ones, aren't judged; identical readings count once.
    """
    rows = distinct_readings(readings.join(registry_ids(assets), "asset_id", "left_semi"))
    for s in SIGNAL_NAMES:
        rows = rows.where(usable(s))
    rows = rows.select("asset_id", "ts", *SIGNAL_NAMES)
    k = len(SIGNAL_NAMES)
    judged = rows.join(signal_patterns(rows), "asset_id").withColumn("_z", F.array(*map(_scaled, SIGNAL_NAMES)))
    judged = judged.where(F.forall("_z", lambda z: F.abs(z) <= ALONE))
    z = lambda i: F.get("_z", F.lit(i))
    weight = lambda i, j: F.get("inverse", F.lit(i * k + j))
    pull = [sum((weight(i, j) * z(j) for j in range(1, k)), weight(i, 0) * z(0)) for i in range(k)]
    judged = judged.withColumn("_pull", F.array(*pull))
    square = sum((z(i) * F.get("_pull", F.lit(i)) for i in range(1, k)), z(0) * F.get("_pull", F.lit(0)))
    # What the others suggest for a signal lies its pull, over its own weight, away.
    misfit = [F.struct(
        (F.abs(F.get("_pull", F.lit(i))) / F.sqrt(weight(i, i))).alias("size"), F.lit(s).alias("signal"),
        (F.col(s) - F.get("_pull", F.lit(i)) / weight(i, i) * F.col(f"sd_{s}")).alias("expected")) for i, s in enumerate(SIGNAL_NAMES)]
    return judged.withColumn("_square", square).where(F.col("_square") > FAR).withColumn("_worst", F.array_max(F.array(*misfit))).select(
        "asset_id", "ts", *SIGNAL_NAMES, F.sqrt("_square").alias("distance"), "_worst.signal", "_worst.expected")
