"""Trends, drifting assets and predictive orders on rows made up for the tests, with results computed by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from plantpulse.operators import views
from plantpulse.sources import schemas

D = [date(2026, 5, d) for d in (1, 2, 3)]
NOON = datetime(2026, 5, 30, 12, tzinfo=timezone.utc)


def table(spark, schema, *rows):
    """Rows of ``schema`` from dictionaries; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture
def daily(spark):
    return spark.createDataFrame([("A", D[2], 4.0, None, 1.0, 0.0), ("A", D[0], 1.0, 60.0, 1.0, 0.0), ("A", D[1], 2.0, 50.0, 1.0, 0.0), ("B", D[0], 9.0, 9.0, 9.0, 9.0)],
                                 schemas.DAILY_READINGS)


@pytest.fixture
def assets(spark):
    rows = [dict(asset_id=a, name=f"Pump {a}", site=s, criticality="A") for a, s in (("A", "North"), ("B", "North"), ("B", "North"), ("C", "South"), ("D", "South"))]
    return table(spark, schemas.ASSETS, *rows)


def test_trends_of_chosen_assets(spark, daily):
    chosen = spark.createDataFrame([("A",), ("A",), ("Z",)], "asset_id string")
    got = sorted((r["position"], r["day"], r["vibration"]) for r in views.asset_trend(daily, chosen).collect())
    assert got == [(1, D[0], 1.0), (2, D[1], 2.0), (3, D[2], 4.0)]
    summary = {(r["asset_id"], r["signal"]): tuple(r)[2:] for r in views.trend_summary(daily).collect()}
    assert summary["A", "temperature"] == (50.0, 60.0, 55.0, 50.0, D[1], 2)
    assert summary["A", "vibration"] == (1.0, 4.0, pytest.approx(7 / 3), 4.0, D[2], 3) and len(summary) == 8


def test_drifting_assets_worst_first(spark, assets):
    wide = spark.createDataFrame([("A", 0.10, 0.05), ("B", None, -0.051), ("C", 0.2345, None), ("D", -0.5, 0.0), ("not registered", 9.0, 9.0)],
                                 "asset_id string, deviation_vibration double, deviation_temperature double")
    order = lambda i, asset, version, status: dict(order_id=i, asset_id=asset, version=version, status=status)
    orders = table(spark, schemas.WORK_ORDERS, order(1, "C", 1, "OPEN"), order(1, "C", 2, "COMPLETED"), order(2, "D", 1, "PLANNED"), order(3, "D", 1, "OPEN"))
    got = [tuple(r) for r in views.degrading_assets(wide, assets, orders).orderBy("rank").select("rank", "asset_id", "vibration_pct", "temperature_pct", "open_orders").collect()]
    assert got == [(1, "C", 23.5, None, 0), (2, "D", -50.0, 0.0, 2), (3, "B", None, -5.1, 0)]
    assert views.degrading_assets(wide, assets, orders, only_uncovered=True).count() == 2


def test_predictive_orders_of_assets_at_risk(spark):
    health = table(spark, schemas.ASSET_HEALTH, dict(asset_id="A", risk="CRITICAL", dominant_signal="vibration", health_score=10.0),
                   dict(asset_id="B", risk="HIGH", dominant_signal="none"), dict(asset_id="C", risk="LOW"), dict(asset_id="D", risk="HIGH"))
    user = lambda i, role, active: dict(user_id=i, role=role, active=active)
    users = table(spark, schemas.USERS, user(1, "PLANNER", False), user(2, "SAFETY", True), user(7, "PLANNER", True), user(5, "PLANNER", True))
    got = {r["asset_id"]: (r["priority"], r["requester_id"], r["title"]) for r in views.predictive_orders(health, users).collect()}
    deviation = ("P2", 5, "Predictive maintenance - behaviour deviation")
    assert got == {"A": ("P1", 5, "Predictive maintenance - vibration"), "B": deviation, "D": deviation}


def test_tags_of_each_site(assets):
    assert {tuple(map(str, r)) for r in views.assets_by_site(assets).collect()} == {("North", "['A', 'B']", "2"), ("South", "['C', 'D']", "2")}


def test_timeline_joins_an_order_with_its_permits(spark):
    event = lambda i, entity, of, to, hour: dict(event_id=i, entity=entity, entity_id=of, to_status=to, created_at=NOON.replace(hour=hour))
    history = table(spark, schemas.STATUS_HISTORY, event(1, "ORDER", 10, "OPEN", 1), event(2, "PERMIT", 10, "REQUESTED", 2), event(3, "PERMIT", 77, "REQUESTED", 3),
                    event(4, "ORDER", 10, "COMPLETED", 9), event(3, "PERMIT", 77, "REQUESTED", 3))
    permits = table(spark, schemas.PERMITS, dict(permit_id=77, order_id=10, version=1), dict(permit_id=10, order_id=99, version=1))
    orders = table(spark, schemas.WORK_ORDERS, dict(order_id=10, version=1, status="COMPLETED"))
    got = views.order_timeline(history, permits, orders, table(spark, schemas.USERS)).where("order_id = 10").collect()
    assert [r["event_id"] for r in sorted(got, key=lambda r: r["position"])] == [1, 3, 4]
