"""Past versions of health and KPIs, loads of raw extracts, and the maintenance loop."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from plantpulse.functions.columns import ts_lit
from plantpulse.operators import health, timeline
from plantpulse.plans import jobs
from plantpulse.plans.loading import ReadingsStore, initial_load
from plantpulse.plans.store import TableStore
from plantpulse.sources.tables import Tables, current_orders


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def as_it_stood(t, day):
    """Readings and orders as known at the midnight that ``day`` begins with, by plain filters."""
    as_of = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    closed = F.coalesce("completed_at", "updated_at") >= ts_lit(as_of)
    orders = current_orders(t.work_orders).where(F.col("opened_at") < ts_lit(as_of))
    reopened = F.when(F.col("status").isin("COMPLETED", "CANCELLED") & closed, "OPEN").otherwise(F.col("status"))
    return as_of, t.readings.where(F.col("received_at") < ts_lit(as_of)), orders.withColumn("status", reopened)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_each_version_equals_a_run_on_what_was_known_then(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    first, last = date(2026, 5, 3), date(2026, 6, 1)
    history = timeline.health_history(t.readings, t.assets, t.work_orders, first, last).checkpoint()
    kpis = timeline.kpi_history(t.assets, t.work_orders, history, first, last).checkpoint()
    for day in (first, date(2026, 5, 14), last):
        as_of, readings, orders = as_it_stood(t, day)
        want = health.asset_health(readings, t.assets, orders, updated_at=as_of).checkpoint()
        same = ["asset_id", "site", "health_score", "risk", "dominant_signal", "open_corrective", "last_reading_at"]
        assert rows(history.where(F.col("day") == day).select(*same)) == rows(want.select(*same))
        assert rows(kpis.where(F.col("day") == day)) == rows(health.site_kpis(t.assets, orders, want, as_of).drop("updated_at"))


def test_changes_compare_with_the_day_before_only(spark):
    days = [date(2026, 5, d) for d in (1, 2, 4)]
    scores = spark.createDataFrame([("A", d, s, "LOW") for d, s in zip(days, (90.0, 85.3, 80.0))], "asset_id string, day date, health_score double, risk string")
    assert [r[-2:] for r in rows(timeline.score_changes(scores))] == [(None, None), (90.0, -4.7), (None, None)]
    kpis = spark.createDataFrame([("S", d, 99.5 + i, None, 5 - i, 0, 80.0) for i, d in enumerate(days)],
                                 "site string, day date, availability_pct double, mttr_hours double, backlog long, high_risk_assets long, mean_health double")
    got = timeline.kpi_changes(kpis, sites=["S"], first=days[1], last=days[1]).collect()
    assert [tuple(r)[7:] for r in got] == [(1.0, None, -1, 0, 0.0)]


def test_next_readings_touch_only_their_days(spark, odd, tmp_path):
    t, store = Tables(spark, odd), ReadingsStore(spark, str(tmp_path))
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(store.daily_path) for f in fs if f.endswith(".parquet")}
    store.load(t.readings, t.assets)
    old_files, old_counts = files(), store.readings().count()
    gained = store.load(t.readings_next, t.assets).checkpoint()
    touched = {f"day={r['day']}" for r in gained.select("day").distinct().collect()}
    assert {f for f in old_files if f.split("/")[-2] not in touched} <= files()
    both = t.readings.unionByName(t.readings_next).join(t.assets.select("asset_id").distinct(), "asset_id", "left_semi")
    daily = health.daily_readings(both)
    assert rows(store.daily().select(*daily.columns)) == rows(daily)
    assert store.readings().count() == both.distinct().count() == old_counts + gained.agg(F.sum("rows_added")).first()[0]
    assert {r["change"] for r in gained.collect()} == {"insert", "update"}
    assert gained.where("(change = 'insert') != (rows_before = 0)").isEmpty()
    assert store.load(t.readings_next, t.assets).isEmpty()


def test_first_load_accounts_for_every_row(spark, odd, tmp_path):
    t, store = Tables(spark, odd), TableStore(spark, str(tmp_path))
    t.use("lockouts", t.lockouts.limit(0))
    account = initial_load(t, store).collect()
    for r in account:
        assert r["rows_read"] == r["repeats"] + r["superseded"] + r["quarantined"] + r["rows_stored"] == t.table(r["table_name"]).count()
        assert r["repeats"] == r["rows_read"] - t.table(r["table_name"]).distinct().count()
        assert store.current(r["table_name"]).exceptAll(t.table(r["table_name"])).isEmpty()
    found = {r["table_name"]: r for r in account}
    assert tuple(found["lockouts"])[1:] == (0, 0, 0, 0, 0) and found["work_orders"]["superseded"] > 0 and found["readings"]["quarantined"] > 0
    assert store.current("site_kpis").count() == 0
    assert initial_load(t, store).collect() == account


def test_the_loop_opens_one_order_for_each_asset_at_risk(spark, tiny):
    t = Tables(spark, tiny)
    at_risk = {r["site"]: r["count"] for r in jobs.asset_health(spark, tiny).where("risk in ('HIGH', 'CRITICAL')").groupBy("site").count().collect()}
    before = {r["site"]: r for r in jobs.site_kpis(spark, tiny).collect()}
    found = jobs.maintenance_loop(spark, tiny).collect()
    assert {r["site"] for r in found} == set(before) and t.assets.count() > 0
    for r in found:
        assert r["orders_opened"] == r["high_risk_assets"] == at_risk.get(r["site"], 0)
        assert r["backlog_after"] - r["orders_opened"] == r["backlog_before"] == before[r["site"]]["backlog"]
        assert r["mean_health"] == before[r["site"]]["mean_health"]
