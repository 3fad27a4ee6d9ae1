"""Laws of the keyed merges on small tables built here (with nulls and repeated keys)."""

from __future__ import annotations

from datetime import date

import pytest

from plantpulse.operators import merge
from plantpulse.sources import schemas

KEYS = ["asset_id", "day"]
SIG = ["vibration", "temperature", "pressure", "current"]
D1, D2, D3 = date(2026, 5, 1), date(2026, 5, 2), date(2026, 5, 3)


def _daily(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_READINGS)


@pytest.fixture
def before(spark):
    return _daily(spark, [("A", D1, 1.0, 2.0, 3.0, 4.0), ("A", D2, 1.0, None, 3.0, 4.0), ("B", D1, 5.0, 5.0, 5.0, 5.0),
                          ("C", D1, 0.0, 0.0, 0.0, 0.0)])


@pytest.fixture
def after(spark):
    return _daily(spark, [("A", D1, 1.0, 2.0, 3.0, 4.0), ("A", D2, 1.0, 2.0, 3.0, 4.0), ("B", D1, 6.0, 5.0, 5.0, 5.0),
                          ("D", D3, None, None, None, None)])


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_feed_applied_to_before_gives_after(before, after):
    feed = merge.change_feed(before, after, KEYS, SIG)
    kinds = sorted((r["change_type"], r["asset_id"]) for r in feed.collect())
    assert kinds == [("delete", "C"), ("insert", "D"), ("update_postimage", "A"), ("update_postimage", "B"),
                     ("update_preimage", "A"), ("update_preimage", "B")]
    assert _set(merge.apply_changes(before, feed, KEYS)) == _set(after)
    assert _set(merge.apply_changes(merge.apply_changes(before, feed, KEYS), feed, KEYS)) == _set(after)


def test_upsert_is_idempotent_and_keeps_target_rows(before, after):
    once = merge.upsert(before, after, KEYS)
    twice = merge.upsert(once, after, KEYS)
    assert _set(once) == _set(twice)
    assert {(r.asset_id, r.day) for r in once.collect()} == {("A", D1), ("A", D2), ("B", D1), ("C", D1), ("D", D3)}
    assert _set(merge.upsert(before, before.limit(0), KEYS)) == _set(before)


def test_upsert_refuses_repeated_source_keys(before):
    with pytest.raises(merge.DuplicateKeys):
        merge.upsert(before, before.unionByName(before), KEYS)


def test_upsert_changed_reports_each_key_null_safely(before, after):
    got = {(r.asset_id, r.day): r.action for r in merge.upsert_changed(before, after, KEYS, SIG).collect()}
    assert got == {("A", D1): "unchanged", ("A", D2): "updated", ("B", D1): "updated", ("C", D1): "kept",
                   ("D", D3): "inserted"}


def test_insert_if_absent_keeps_existing_rows(before, after):
    got = merge.insert_if_absent(before, after, KEYS)
    assert set(_set(before)) <= set(_set(got))
    assert _set(merge.insert_if_absent(got, after, KEYS)) == _set(got)
    assert got.count() == 5


def test_merge_latest_never_undoes_a_newer_version(spark):
    schema = "order_id long, version int, status string"
    newer = spark.createDataFrame([(1, 3, "COMPLETED"), (2, 1, "OPEN")], schema)
    older = spark.createDataFrame([(1, 2, "IN_PROGRESS"), (1, 2, "IN_PROGRESS"), (3, 1, "OPEN")], schema)
    got = _set(merge.merge_latest(newer, older, "order_id"))
    assert got == [(1, 3, "COMPLETED"), (2, 1, "OPEN"), (3, 1, "OPEN")]
