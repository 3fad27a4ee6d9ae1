"""Expected profiles and what-if overlays against direct Python computation."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from plantpulse.operators import scenario
from plantpulse.sources import schemas

START = datetime(2026, 5, 2, tzinfo=timezone.utc)


def _r3(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def test_expected_profile_matches_formula(spark):
    assets = spark.createDataFrame([
        ("P1", "n", "PUMP", "S", None, "A", None, "m", None, None),
        ("X1", "n", "pump", "S", None, "A", None, "m", None, None),  # unknown kind (case differs): no grid
    ], schemas.ASSETS)
    got = scenario.expected_profile(assets, START, steps=60, step_minutes=10, drift=1.5).collect()
    assert {r.asset_id for r in got} == {"P1"} and len(got) == 60
    # Usual value of a pump and relative swing over the day.
    pump = {"vibration": (2.5, 0.02), "temperature": (65.0, 0.01), "pressure": (95.0, 0.005), "current": (180.0, 0.03)}
    for r in got:
        i = int((r.ts.replace(tzinfo=timezone.utc) - START).total_seconds() // 600)
        ramp = max(0.0, (i - 40) / 20)
        hour = (START + timedelta(minutes=10 * i)).hour
        for s, (b, amp) in pump.items():
            want = b * (1 + 0.5 * ramp) * (1 + amp * math.sin(2 * math.pi * hour / 24))
            assert abs(getattr(r, s) - _r3(want)) < 1e-9


def test_scenario_overlay_extends_the_latest_reading(spark):
    t = START
    rows = [("A", "S", "PUMP", t, 1.0, 2.0, None, 4.0, t), ("A", "S", "PUMP", t, 9.0, 9.0, 9.0, 9.0, t + timedelta(1)),
            ("B", "S", "PUMP", t, 5.0, 5.0, 5.0, 5.0, t)]
    r = spark.createDataFrame(rows, schemas.READINGS)
    chosen = spark.createDataFrame([("A",)], "asset_id string")
    out = scenario.scenario_overlay(r, chosen, {"vibration": 3.0, "temperature": 1.02, "pressure": 1.0, "current": 1.05},
                                    steps=3, step_minutes=10)
    added = out.where(F.col("ts") > F.lit(t)).orderBy("ts").collect()
    assert len(added) == 3 and out.count() == 6
    # The tie on ts is broken by the later arrival, so the 9.0 row is continued.
    assert [a.vibration for a in added] == [27.0, 27.0, 27.0]
    assert added[0].temperature == 9.18 and added[0].pressure == 9.0
