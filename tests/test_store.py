"""Stored tables and streams after failed writes, and what snapshots read."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from plantpulse.plans import jobs
from plantpulse.plans.refresh import PassReport, commit_and_publish
from plantpulse.plans.store import TableStore
from plantpulse.sources import schemas
from plantpulse.sources.tables import Tables, current_orders
from plantpulse.streaming.refresh import ContinuousRefresh

NOON = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)


def _readings(spark, values):
    rows = [("A1", "S", "PUMP", NOON.replace(minute=i), float(v), 60.0, 90.0, 170.0, NOON) for i, v in values]
    return spark.createDataFrame(rows, schemas.READINGS)


def test_a_failed_write_does_not_block_later_ones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(3))
    fails = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.write("t", fails)
    assert store.current("t").count() == 3
    store.write("t", spark.range(4))
    assert store.current("t").count() == 4 and len(store.versions("t")) == 2


def test_snapshots_read_only_the_columns_in_use(spark, small, capsys):
    jobs.site_backlog(spark, small).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert any("status" in s for s in scans) and not any("description" in s for s in scans)
    orders = current_orders(Tables(spark, small).work_orders)
    assert orders.count() == orders.select("order_id").distinct().count()


def test_a_failed_refresh_pass_is_made_up_by_the_next(spark, tmp_path, small, monkeypatch):
    t = Tables(spark, small)
    refresh = ContinuousRefresh(spark, str(tmp_path), lambda: t.assets, lambda: t.work_orders, NOON)

    def stop(*args):
        raise OSError("made to fail")

    with monkeypatch.context() as m:
        m.setattr(refresh, "_pass", stop)
        with pytest.raises(OSError):
            refresh.batch(_readings(spark, [(0, 2)]), 0)
    assert refresh.pending().count() == 1
    refresh.pending_pass()
    assert refresh.store.current("daily_readings").count() == 1 and refresh.pending().count() == 0


def test_readings_that_cannot_be_stored_stop_the_stream_and_come_again(spark, tmp_path, small, monkeypatch):
    t = Tables(spark, small)
    refresh = ContinuousRefresh(spark, str(tmp_path), lambda: t.assets, lambda: t.work_orders, NOON)
    first = _readings(spark, [(0, 2)])

    def stop(*args):
        raise OSError("made to fail")

    with monkeypatch.context() as m:
        m.setattr("plantpulse.streaming.refresh._append_batch", stop)
        with pytest.raises(OSError):
            refresh.streamed_batch(first, 0)
    with monkeypatch.context() as m:
        m.setattr(refresh, "_pass", stop)
        refresh.streamed_batch(first, 0)
    refresh.pending_pass()
    assert [r["vibration"] for r in refresh.store.current("daily_readings").collect()] == [2.0]


def test_inventory_counts_absent_tables_as_empty(spark, small, tmp_path):
    Tables(spark, small).assets.write.parquet(f"{tmp_path}/assets.parquet")
    got = {r["table_name"]: r["row_count"] for r in jobs.table_inventory(spark, str(tmp_path)).collect()}
    assert got["assets"] > 0 and got["readings"] == got["work_orders"] == got["daily_readings"] == 0


def test_few_changes_are_published_in_few_files(spark, tmp_path):
    store, serving = TableStore(spark, str(tmp_path / "derived")), TableStore(spark, str(tmp_path / "serving"))
    rows = spark.range(2000).select(F.concat(F.lit("A"), "id").alias("asset_id"), F.lit("2026-05-01").cast("date").alias("day"))
    rows = rows.select("*", *[F.lit(1.0).cast(f.dataType).alias(f.name) for f in schemas.DAILY_READINGS.fields if f.name not in rows.columns])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        report = PassReport()
        commit_and_publish(store, serving, "daily_readings", rows, report)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    copy = serving.current("daily_readings")
    assert report.changes["daily_readings"]["inserted"] == copy.count() == 2000
    assert len(copy.inputFiles()) < 64
