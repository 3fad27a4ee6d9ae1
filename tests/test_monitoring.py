"""Monitoring reports on small made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from plantpulse.operators import monitoring
from plantpulse.sources import schemas

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _rows(spark, schema, rows):
    """Made-up rows given by some of their columns; the rest are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _order(order_id, asset="A", site="S", status="COMPLETED", end=None, hours=None, version=1):
    return {"order_id": order_id, "asset_id": asset, "site": site, "status": status, "completed_at": end,
            "downtime_hours": None if hours is None else Decimal(hours), "version": version}


def test_overlapping_outages_count_once_and_are_split_at_midnight(spark):
    noon = T0 + timedelta(hours=12)
    orders = _rows(spark, schemas.WORK_ORDERS, [
        _order(1, end=noon, hours="14"), _order(2, end=noon - timedelta(hours=1), hours="2"), _order(3, end=noon + timedelta(hours=3), hours="1.5"),
        _order(4, "B", end=T0, hours="24"), _order(5, "B", end=None, hours="3"), _order(6, "B", end=noon, hours="0"),
        _order(7, "B", "S", "OPEN", noon, "5", 2), _order(7, "B", end=noon, hours="5"),
    ])
    found = {(r["asset_id"], r["day"]): (r["down_hours"], r["orders"]) for r in monitoring.downtime_calendar(orders).collect()}
    assert found == {("A", date(2026, 4, 30)): (2.0, 1), ("A", date(2026, 5, 1)): (13.5, 3), ("B", date(2026, 4, 30)): (24.0, 1)}


def test_stays_end_with_the_next_event(spark):
    event = lambda i, order, status, hours, entity="ORDER": {
        "event_id": i, "entity": entity, "entity_id": order, "to_status": status, "created_at": T0 + timedelta(hours=hours)}
    rows = [event(1, 1, "OPEN", 0), event(2, 1, "PLANNED", 3), event(3, 1, "CANCELLED", 4), event(4, 2, "OPEN", 1), event(5, 2, "PLANNED", 99),
            event(6, 3, "OPEN", 0), event(7, 1, "OPEN", 2, "PERMIT"), event(1, 1, "OPEN", 0)]
    orders = _rows(spark, schemas.WORK_ORDERS, [_order(1), _order(2)])
    found = monitoring.time_in_status(_rows(spark, schemas.STATUS_HISTORY, rows), orders, T0 + timedelta(hours=10)).collect()
    assert {tuple(r) for r in found} == {("S", "OPEN", 1, 3.0, 3.0, 1, 9.0), ("S", "PLANNED", 1, 1.0, 1.0, 0, None)}


def _reading(hours, vibration, temperature=50.0):
    return {"asset_id": "A", "ts": T0 + timedelta(hours=hours), "vibration": vibration, "temperature": temperature, "pressure": None, "current": float("nan")}


def _assets(spark):
    return _rows(spark, schemas.ASSETS, [{"asset_id": "A"}, {"asset_id": "B"}])


def test_sensor_faults(spark):
    readings = _rows(spark, schemas.READINGS, [_reading(1, 1.0), _reading(1, 1.0), _reading(3, -9999.0), _reading(30, 2.0), _reading(31, None)])
    found = {(r["asset_id"], r["signal"]): tuple(r)[2:] for r in monitoring.sensor_faults(readings, _assets(spark)).select(
        "asset_id", "signal", "readings", "missing", "errors", "stuck", "longest_gap_hours", "scorable").collect()}
    assert len(found) == 8
    assert found["A", "vibration"] == (4, 1, 1, False, 29.0, False)
    assert found["A", "temperature"] == (4, 0, 0, True, 27.0, False)
    assert found["A", "pressure"] == (4, 4, 0, False, None, False)
    assert found["A", "current"] == (4, 0, 4, False, None, False)
    assert found["B", "current"] == (0, 0, 0, False, None, False)


def test_deviation_episodes(spark):
    values = {0: 1.0, 6: 1.0, 12: 1.6, 18: -9999.0, 24: 0.4, 30: 1.0, 24 * 20: 3.2}
    readings = _rows(spark, schemas.READINGS, [_reading(h, v) for h, v in values.items()])
    found = monitoring.deviation_episodes(readings, _assets(spark)).orderBy("started_at").collect()
    assert [(r["signal"], r["windows"], round(r["peak_deviation"], 9), r["ongoing"]) for r in found] == [
        ("vibration", 2, 0.6, False), ("vibration", 1, 2.2, True)]
    assert (found[0]["ended_at"] - found[0]["started_at"]) == timedelta(hours=18)
