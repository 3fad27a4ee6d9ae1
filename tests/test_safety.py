"""Permit expiry watch and padlock audit trail against brute-force Python."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from plantpulse.operators import safety
from plantpulse.plans import jobs
from plantpulse.sources import schemas
from plantpulse.sources.tables import Tables, current_orders, current_permits

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
FAR = datetime(9999, 12, 31)


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _brute_trail(rows):
    """Position and overlap flag per lockout id, by comparing every pair in a padlock."""
    groups = {}
    for r in rows:
        groups.setdefault(r["padlock"], []).append(r)
    out = {}
    for uses in groups.values():
        uses.sort(key=lambda r: (r["applied_at"] is not None, r["applied_at"] or datetime.min, r["lockout_id"]))
        for i, r in enumerate(uses):
            if r["applied_at"] is None:
                flag = None
            else:
                flag = any(
                    e["applied_at"] is not None and (e["removed_at"] or FAR) > r["applied_at"] for e in uses[:i]
                )
            out[r["lockout_id"]] = (i + 1, flag)
    return out


def _trail_rows(df):
    return [
        {"lockout_id": r.lockout_id, "padlock": r.padlock, "applied_at": _naive(r.applied_at),
         "removed_at": _naive(r.removed_at)}
        for r in df.dropDuplicates().collect()
    ]


@pytest.mark.parametrize("slice_size", [2, 100_000])
def test_trail_matches_pairwise_overlaps(spark, small, monkeypatch, slice_size):
    monkeypatch.setattr(safety, "TRAIL_SLICE", slice_size)
    t = Tables(spark, small)
    got = {r.lockout_id: (r.position, r.overlaps_earlier) for r in
           safety.padlock_trail(t.lockouts, t.permits, t.users, AS_OF).collect()}
    assert got == _brute_trail(_trail_rows(t.lockouts))


def test_trail_odd_rows(spark, small, monkeypatch):
    # Made-up padlock uses: a long use covering two later ones, a repeated row,
    # a use with no application time, a padlock with no name and ties in time.
    monkeypatch.setattr(safety, "TRAIL_SLICE", 2)
    t = Tables(spark, small)
    d = datetime(2026, 5, 1)
    rows = [
        (1, 10, "P-1", "ELECTRICAL", "A", 1, d, 1, d + timedelta(hours=10)),
        (2, 11, "P-1", "ELECTRICAL", "A", 1, d + timedelta(hours=1), 1, d + timedelta(hours=2)),
        (3, 12, "P-1", "ELECTRICAL", "A", 1, d + timedelta(hours=3), 1, d + timedelta(hours=4)),
        (4, 13, "P-1", "ELECTRICAL", "A", 1, d + timedelta(hours=11), None, None),
        (5, 14, "P-1", "ELECTRICAL", "A", 1, d + timedelta(hours=12), 1, d + timedelta(hours=13)),
        (5, 14, "P-1", "ELECTRICAL", "A", 1, d + timedelta(hours=12), 1, d + timedelta(hours=13)),
        (6, 15, "P-1", "ELECTRICAL", "A", 1, None, None, None),
        (7, 16, None, "MECHANICAL", "B", 2, d, 2, d + timedelta(hours=1)),
        (8, 17, None, "MECHANICAL", "B", 2, d, 2, d + timedelta(hours=1)),
        (9, 18, "P-2", "CHEMICAL", "C", 3, d, 3, d),
        (10, 19, "P-2", "CHEMICAL", "C", 3, d, 3, d + timedelta(minutes=5)),
    ]
    cols = ["lockout_id", "permit_id", "padlock", "energy_kind", "isolation_point", "applied_by", "applied_at",
            "removed_by", "removed_at"]
    lk = spark.createDataFrame([dict(zip(cols, r)) for r in rows], schemas.LOCKOUTS)
    got = {r.lockout_id: (r.position, r.overlaps_earlier) for r in
           safety.padlock_trail(lk, t.permits, t.users, AS_OF).collect()}
    want = _brute_trail(_trail_rows(lk))
    assert got == want
    assert got[2][1] and got[3][1] and not got[4][1] and got[5][1]
    assert got[6] == (1, None)
    assert got[8][1] and not got[9][1] and not got[10][1]
    assert sum(1 for r in safety.padlock_trail(lk, t.permits, t.users, AS_OF).collect() if r.lockout_id == 5) == 1


def test_expiry_watch_matches_python(spark, small):
    t = Tables(spark, small)
    got = jobs.permit_expiry_watch(spark, small).collect()
    now = _naive(AS_OF)
    horizon = now + timedelta(hours=12)
    orders = {o.order_id: o for o in current_orders(t.work_orders).collect()}
    locks = {}
    for lk in t.lockouts.collect():
        if lk.removed_at is None:
            locks[lk.permit_id] = locks.get(lk.permit_id, 0) + 1
    want, hours = {}, {}
    for p in current_permits(t.permits).collect():
        end = _naive(p.valid_to)
        if p.status in ("APPROVED", "IN_PROGRESS") and end is not None and end < horizon:
            o = orders.get(p.order_id)
            want[p.permit_id] = (o.site if o else None, end < now, locks.get(p.permit_id, 0))
            hours[p.permit_id] = (end - now).total_seconds() / 3600
    assert {r.permit_id: (r.site, r.expired, r.open_locks) for r in got} == want
    for r in got:
        assert abs(r.hours_left - hours[r.permit_id]) <= 0.005 + 1e-9
    keys = [(r.site, r.valid_to, r.permit_id) for r in got]
    assert keys == sorted(keys)
    assert want, "the window should hold some permits"


def test_rounded_hours_are_exact_half_away_from_zero(spark):
    from plantpulse.functions.columns import rounded_hours_between

    d = datetime(2026, 1, 1)
    half = timedelta(hours=4, minutes=15, seconds=54)  # exactly 4.265 hours
    rows = [(d, d + half), (d + half, d), (d, d + half - timedelta(microseconds=1)), (d, None), (d, d)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r.h for r in df.select(rounded_hours_between("s", "e").alias("h")).collect()]
    assert got == [4.27, -4.27, 4.26, None, 0.0]
    far = spark.createDataFrame([(d, datetime(9999, 12, 31))], "s timestamp, e timestamp")
    assert far.select(rounded_hours_between("s", "e").alias("h")).first().h > 6e7
