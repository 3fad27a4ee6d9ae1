"""Reliability reports on small made-up rows with results worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from plantpulse.operators import joint, reliability, timeline
from plantpulse.sources import schemas
from tests.helpers import partial_rows

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _failure(order_id, days, asset="A", kind="CORRECTIVE"):
    return {"order_id": order_id, "asset_id": asset, "kind": kind, "status": "OPEN", "version": 1, "opened_at": T0 + timedelta(days=days)}


def test_survival_counts_unfinished_runs(spark):
    assets = partial_rows(spark, schemas.ASSETS, [{"asset_id": "A", "kind": "pump"}, {"asset_id": "B", "kind": "PUMP"}, {"asset_id": "C", "kind": "PUMP"}])
    # Runs of A: 0 (half a day), 2 and, unfinished, 7 days; of B: unfinished, 1 day.
    orders = partial_rows(spark, schemas.WORK_ORDERS, [
        _failure(1, 0), _failure(2, 0), _failure(3, 0.5), _failure(4, 3), _failure(5, 9.0, "B"), _failure(6, 5, "unknown"), _failure(7, 5, kind="PREVENTIVE"), _failure(8, 11)])
    found = reliability.failure_free_time(orders, assets, T0 + timedelta(days=10)).orderBy("days").collect()
    assert [tuple(r) for r in found] == [("PUMP", 0, 4, 1, 0.75), ("PUMP", 2, 2, 1, 0.375)]


def test_failures_after_risk_days(spark):
    versions = spark.createDataFrame([("A", date(2026, 5, d), "HIGH" if d < 10 else "LOW") for d in range(1, 13)], "asset_id string, day date, risk string")
    orders = partial_rows(spark, schemas.WORK_ORDERS, [_failure(1, 8.5), _failure(2, 8.75), _failure(3, 7, "B")])  # A fails on 9 May at noon
    found = {r["risk"]: tuple(r)[1:] for r in reliability.failures_after(versions, orders).collect()}
    assert found == {"HIGH": (9, 7, 7 / 9, 12 + 24 * 3.0), "LOW": (3, 0, 0.0, None)}


def test_assets_without_deviations_are_unscored(spark):
    reading = lambda day, vibration, late=0: {
        "asset_id": "A", "ts": T0 + timedelta(days=day), "received_at": T0 + timedelta(days=day + late),
        "vibration": vibration, "temperature": 50.0, "pressure": 10.0, "current": 5.0}
    readings = partial_rows(spark, schemas.READINGS, [reading(0, 1.0), reading(5, 1.0), reading(20, 1.9), reading(21, 1.0, late=5)])
    assets, orders = partial_rows(spark, schemas.ASSETS, [{"asset_id": "A"}]), partial_rows(spark, schemas.WORK_ORDERS, [])
    found = {r["day"].day: r["risk"] for r in timeline.risk_days(readings, assets, orders, date(2026, 5, 2), date(2026, 5, 23)).collect()}
    # There is a baseline from the 20th day on; the reading of the 21st arrives too late to change any version.
    assert all(found[d] == "UNSCORED" for d in range(2, 22)) and found[22] == found[23] == "HIGH"


def test_readings_that_break_the_pattern(spark):
    rng = random.Random(1)

    def reading(i, load, heat=None, asset="A"):
        noise = lambda: rng.gauss(0, 0.05)
        return {"asset_id": asset, "ts": T0 + timedelta(minutes=i), "vibration": 2 + 0.2 * load + noise(), "pressure": 0.0,
                "temperature": 60 + 5 * (load if heat is None else heat) + noise(), "current": 100 + 10 * load + noise()}

    rows = [reading(i, max(-2.5, min(2.5, rng.gauss(0, 1)))) for i in range(2000)]
    rows += [reading(5000, 1.5, heat=-1.5), reading(5001, 9.0), {**reading(5002, 0), "current": None}, reading(5003, 1.5, -1.5, "unknown")]
    found = joint.joint_anomalies(partial_rows(spark, schemas.READINGS, [*rows, rows[2000]]), partial_rows(spark, schemas.ASSETS, [{"asset_id": "A"}])).collect()
    assert [(r["ts"].replace(tzinfo=timezone.utc), r["signal"]) for r in found if r["distance"] > 6] == [(T0 + timedelta(minutes=5000), "temperature")]
    assert len(found) < 10 and max(found, key=lambda r: r["distance"])["expected"] > 65
    assert joint.joint_anomalies(partial_rows(spark, schemas.READINGS, rows[:20]), partial_rows(spark, schemas.ASSETS, [{"asset_id": "A"}])).count() == 0
