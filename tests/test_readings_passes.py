"""Jobs over readings shuffle them as seldom as they can, and hold few of them in memory."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from plantpulse.operators import health
from plantpulse.operators.risk_model import learned_failure_risk
from plantpulse.plans.refresh import refresh_pass
from plantpulse.plans.store import TableStore
from plantpulse.sources import schemas
from plantpulse.sources.tables import distinct_readings

START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def readings(spark, days=3):
    # Made-up readings of one asset, one a day.
    at = [START + timedelta(days=k) for k in range(days)]
    return spark.createDataFrame([("A1", "S", "PUMP", ts, 1.0, 2.0, 3.0, 4.0, ts) for ts in at], schemas.READINGS)


def counted(df):
    """``df``, and the number of its rows that have been made so far, repeated passes included."""
    made = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), made


def count_daily(monkeypatch):
    """Counts the rows of every daily series made from now on."""
    plain, made = health.daily_readings, []

    def daily(rows):
        df, n = counted(plain(rows))
        made.append(n)
        return df

    monkeypatch.setattr(health, "daily_readings", daily)
    return made


def test_equal_readings_count_once_and_are_held_only_after_the_shuffle(spark):
    nan, at = float("nan"), START
    # Made-up odd rows: nulls, not-a-number and a repeat that differs in its site alone.
    rows = [("A1", "S", None, at, nan, None, 0.0, 1.0, at)] * 3 + [("A1", "T", None, at, nan, None, 0.0, 1.0, at), ("A2", "S", None, None, 1.0, None, 0.0, 1.0, at)] * 2
    df = spark.createDataFrame(rows, schemas.READINGS)
    found = distinct_readings(df)
    assert sorted((r.asset_id, r.site) for r in found.collect()) == [("A1", "S"), ("A1", "T"), ("A2", "S")]
    assert found.columns == df.columns
    for job in (health.daily_readings(df), health.deviations_wide(df, spark.createDataFrame([("A1",)], "asset_id string"))):
        plan = job._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [asset_id#" not in "".join(line for line in plan.splitlines() if "received_at" in line)


def test_a_risk_model_makes_the_daily_series_once(spark):
    orders = spark.createDataFrame([], schemas.WORK_ORDERS).unionByName(spark.createDataFrame([
        (1, "WO-1", "A1", "S", "CORRECTIVE", "P1", "OPEN", "MANUAL", "t", None, 1, None, START + timedelta(days=50), None, None, None, None, 1, START)],
        schemas.WORK_ORDERS))
    daily, made = counted(health.daily_readings(readings(spark, 40)))
    assert learned_failure_risk(daily, orders).count() == 1
    assert made.value == 40


def test_a_refresh_pass_makes_the_daily_series_once(spark, tmp_path, monkeypatch):
    made = count_daily(monkeypatch)
    assets, orders = spark.createDataFrame([], schemas.ASSETS), spark.createDataFrame([], schemas.WORK_ORDERS)
    report = refresh_pass(readings(spark), assets, orders, TableStore(spark, str(tmp_path)), None, START)
    assert report.tables["daily_readings"].count() == 3
    assert [n.value for n in made] == [3]
