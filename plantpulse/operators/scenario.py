"""Synthetic signal profiles and what-if overlays for the health model.

``expected_profile`` gives the nominal value of each signal on an asset-by-time
grid (base value per asset kind, a daily cycle and an optional drift ramp);
``scenario_overlay`` extends chosen assets' last reading into the future,
scaled per signal, so the health model can be asked "what if this continued".
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR
from plantpulse.functions.vocab import KINDS, SIGNALS


def expected_profile(assets: DataFrame, start: datetime, steps: int = 4320, step_minutes: int = 10,
                     drift: float = 1.0) -> DataFrame:
    """Nominal values per registered asset of a known kind and grid time.

    value = base * (1 + (drift - 1) * ramp) * (1 + amplitude * sin(2 pi hour / 24)),
    ramp rising from 0 to 1 over the last third of the grid; 3 decimal places.
    Each asset row is expanded into its grid in its own task, so the work
    spreads with the registry.
    """
    start_us = int(start.timestamp() * 1_000_000)
    third = steps * 2 // 3
    span = steps - third
    ts = F.timestamp_micros(F.lit(start_us) + F.col("i") * (step_minutes * 60_000_000))
    ramp = F.greatest(F.lit(0.0), (F.col("i") - third) / F.lit(float(span)))
    micros = F.lit(start_us) + F.col("i") * (step_minutes * 60_000_000)
    hour = F.floor((micros % MICROS_PER_DAY) / MICROS_PER_HOUR)
    # Each asset row expands into its own grid inside its task.
    known = assets.select("asset_id", "kind").distinct().where(F.col("kind").isin(list(KINDS)))
    rows = known.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(steps - 1).cast("long"))).alias("i"))
    cols = []
    for s in SIGNALS:
        nominal = F.create_map(*[F.lit(x) for pair in zip(KINDS, s.nominal) for x in pair])[F.col("kind")]
        amp = s.daily_swing
        v = nominal * (1 + (drift - 1) * ramp) * (1 + amp * F.sin(2 * math.pi * hour / 24))
        cols.append(F.round(v, 3).alias(s.name))
    return rows.select("asset_id", ts.alias("ts"), *cols)


def scenario_overlay(readings: DataFrame, chosen: DataFrame, factors: dict[str, float], steps: int = 18,
                     step_minutes: int = 10) -> DataFrame:
    """Readings plus ``steps`` rows per chosen asset continuing its latest reading, scaled per signal."""
    last = (
        readings.join(chosen.select("asset_id").distinct(), "asset_id", "left_semi")
        .groupBy("asset_id")
        .agg(F.max_by(F.struct(*readings.columns), F.struct("ts", "received_at")).alias("r"))
        .select("r.*")
    )
    k = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_k")
    ext = last.select("*", k).withColumn(
        "ts", F.timestamp_micros(F.unix_micros("ts") + F.col("_k").cast("long") * (step_minutes * 60_000_000))
    )
    for s, f in factors.items():
        ext = ext.withColumn(s, F.round(F.col(s) * F.lit(f), 3))
    return readings.unionByName(ext.drop("_k"))

