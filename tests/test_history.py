"""Audit-trail rebuilds, numbering and the permit board against direct Python computation."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import history
from plantpulse.plans import jobs
from plantpulse.sources.tables import Tables, current_orders

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
FLOW = ["OPEN", "PLANNED", "AWAITING_PERMIT", "IN_PROGRESS", "COMPLETED"]


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts is not None and ts.tzinfo is None else ts


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_backfill_order_history(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {(r.order_id, r.step): r for r in jobs.backfill_order_history(spark, folder).collect()}
    want = {}
    for o in current_orders(Tables(spark, folder).work_orders).collect():
        path = FLOW[: FLOW.index(o.status) + 1] if o.status in FLOW else ["OPEN", "CANCELLED"]
        opened = _utc(o.opened_at)
        stop = min(_utc(o.completed_at) or _utc(o.started_at) or opened + timedelta(hours=6), AS_OF)
        span = (stop - opened) // timedelta(microseconds=1)
        m = len(path)
        for i, st in enumerate(path):
            at = opened + timedelta(microseconds=(span * i) // max(m - 1, 1))
            want[(o.order_id, i + 1)] = (path[i - 1] if i else None, st, o.requester_id, at)
    assert set(got) == set(want)
    for k, (frm, to, user, at) in want.items():
        r = got[k]
        assert (r.from_status, r.to_status, r.user_id, _utc(r.created_at)) == (frm, to, user, at)


def test_assign_numbers_continue_the_sequences(spark):
    existing = spark.createDataFrame([(7, "WO-2025-000007"), (3, "WO-2026-999999"), (9, "XX-1")], "order_id long, number string")
    rows = spark.createDataFrame([(30, datetime(2026, 6, 1, 1, tzinfo=timezone.utc)),
                                  (10, datetime(2027, 1, 1, tzinfo=timezone.utc))], "seq long, ts timestamp")
    got = sorted((r.seq, r.order_id, r.number) for r in history.assign_numbers(rows, existing, "WO", 6).collect())
    # Numbers continue past 999999 without being cut, and there is no yearly reset.
    assert got == [(10, 10, "WO-2027-1000000"), (30, 11, "WO-2026-1000001")]


def test_permit_board_lanes(spark, small):
    t = Tables(spark, small)
    from plantpulse.operators import views
    listed = views.list_permits(views.enrich_permits_full(t.permits, t.work_orders, t.users), AS_OF).collect()
    got = {r.permit_id: (r.lane, r.position) for r in jobs.permit_board(spark, small).collect()}
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    lanes = {"requested": [], "approved": [], "in_progress": [], "finished": []}
    for p in listed:
        created, decided, valid_to = _utc(p.created_at), _utc(p.decided_at), _utc(p.valid_to)
        if p.status == "REQUESTED":
            lanes["requested"].append(((created or epoch), p.permit_id))
        elif p.status == "APPROVED":
            lanes["approved"].append(((decided or created or epoch), p.permit_id))
        elif p.status == "IN_PROGRESS":
            lanes["in_progress"].append(((valid_to or epoch), p.permit_id))
        elif p.status in ("CLOSED", "REJECTED", "CANCELLED"):
            lanes["finished"].append(((decided or created or epoch), p.permit_id))
    want = {}
    for lane, items in lanes.items():
        if lane == "finished":
            items = sorted(items, key=lambda x: (-x[0].timestamp(), x[1]))[:12]
        else:
            items = sorted(items)
        for i, (_, pid) in enumerate(items):
            want[pid] = (lane, i + 1)
    assert got == want


def test_reconcile_is_empty_after_a_consistent_rebuild(spark, small):
    t = Tables(spark, small)
    rebuilt = history.with_event_ids(history.backfill_order_history(t.work_orders, AS_OF), t.status_history.limit(0),
                                     "ORDER", "order_id", ["order_id", "step"])
    assert history.reconcile_status_history(t.work_orders, rebuilt.where(F.col("to_status") != "x")).count() == 0
