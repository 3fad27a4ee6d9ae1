"""Serving copies and stored tables take in changed rows by key."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from plantpulse.operators.merge import change_feed
from plantpulse.plans import jobs
from plantpulse.plans.serving import ServingCopy
from plantpulse.plans.store import TableStore

DAY = date(2026, 5, 1)


def test_changes_replace_only_the_folders_they_touch(spark, tmp_path):
    table = lambda rows: spark.createDataFrame([(k, DAY, v) for k, v in rows], "asset_id string, day date, vibration double")
    rows = [(f"A{i}", float(i)) for i in range(40)]
    copy = ServingCopy(spark, str(tmp_path), ["asset_id", "day"], buckets=8)
    copy.fill(table(rows))
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(copy.path) for f in fs if f.endswith(".parquet")}
    before = files()
    after = table([("A0", None), *rows[2:], ("B", 7.0)])  # A0 changed, A1 gone, B new
    feed = change_feed(copy.rows(), after, copy.keys)
    assert copy.publish(feed) == {"inserted": 1, "updated": 1, "deleted": 1}
    found = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert found(copy.rows()) == found(after)
    assert 5 <= len(before & files()) < 8 and copy.log.current("staged_changes").count() == 4
    copy.publish(copy.log.current("staged_changes"))
    assert found(copy.rows()) == found(after)
    kept = files()
    actions = {r["asset_id"]: r["action"] for r in copy.upsert_changed(table([("A0", None), ("A2", 99.0), ("C", 1.0)]), ["vibration"]).collect()}
    assert (actions["A0"], actions["A2"], actions["C"], actions["B"]) == ("unchanged", "updated", "inserted", "kept")
    assert len(kept & files()) >= 6 and copy.rows().where("vibration = 99.0 or asset_id = 'C'").count() == 2
    everything = change_feed(copy.rows(), copy.rows().limit(0), copy.keys)
    copy.publish(everything)
    assert copy.rows().isEmpty()


def test_a_second_run_updates_the_stored_table_by_key(spark, tiny, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = jobs.asset_health(spark, tiny, store)
    gone = first.limit(1).withColumns({"asset_id": F.lit("NO-LONGER-READ"), "health_score": F.lit(12.0)})
    store.write("asset_health", first.withColumn("health_score", F.lit(-1.0)).unionByName(gone))
    second = jobs.asset_health(spark, tiny, store)
    assert second.count() == first.count() + 1 and second.where("health_score = -1").isEmpty()
    assert store.current("asset_health").where("asset_id = 'NO-LONGER-READ'").count() == 1
