"""Loads of readings: repeats are dropped once, where they still matter."""

from __future__ import annotations

from datetime import datetime, timezone

from plantpulse.plans.loading import ReadingsStore
from plantpulse.session import work_folder
from plantpulse.sources import schemas


def readings(spark, *minutes):
    def row(minute):
        ts = datetime(2026, 5, 2, 0, minute, tzinfo=timezone.utc)
        return ("A1", "S", "PUMP", ts, float(minute), None, 3.0, 4.0, ts)

    return spark.createDataFrame([row(m) for m in minutes], schemas.READINGS)


def test_a_first_load_compares_with_nothing(spark, monkeypatch):
    from plantpulse.plans import loading

    calls, compare = [], loading.not_stored
    monkeypatch.setattr(loading, "not_stored", lambda *a: calls.append(1) or compare(*a))
    assets, store = spark.createDataFrame([("A1",)], "asset_id string"), ReadingsStore(spark, work_folder(spark, "first-load"))
    assert [r.vibration for r in store.load(readings(spark, 1, 1, 2), assets).collect()] == [1.5] and not calls
    changed = store.load(readings(spark, 2, 6, 6), assets).collect()
    assert [(r.change, r.rows_before, r.rows_added, r.vibration) for r in changed] == [("update", 2, 1, 3.0)] and calls
