"""More jobs against direct Python computation on the dirty table set."""

from __future__ import annotations

import pytest

from plantpulse.functions.vocab import IN_FLIGHT_PERMIT
from plantpulse.plans import jobs
from plantpulse.sources.tables import Tables, current_orders, current_permits


@pytest.fixture(scope="module")
def t(spark, odd):
    return Tables(spark, odd)


def test_nest_lockouts(spark, odd, t):
    got = {r.permit_id: r for r in jobs.nest_lockouts(spark, odd).collect()}
    names = {u.user_id: u.name for u in t.users.collect()}
    locks = {}
    for lk in t.lockouts.collect():
        locks.setdefault(lk.permit_id, []).append(lk)
    assert set(got) == {p.permit_id for p in current_permits(t.permits).collect()}
    for pid, r in got.items():
        mine = sorted(locks.get(pid, []), key=lambda x: x.lockout_id)
        assert [x.lockout_id for x in r.lockouts] == [x.lockout_id for x in mine]
        assert [x.applied_by_name for x in r.lockouts] == [names.get(x.applied_by) for x in mine]
        assert r.open_locks == sum(1 for x in mine if x.removed_at is None)


def test_enrich_orders(spark, odd, t):
    got = {r.order_id: r for r in jobs.enrich_orders(spark, odd).collect()}
    users = {u.user_id: u.name for u in t.users.collect()}
    assets = {a.asset_id: a.name for a in t.assets.collect()}
    orders = current_orders(t.work_orders).collect()
    oids = {o.order_id for o in orders}
    best = {}
    for p in current_permits(t.permits).collect():
        if p.status in IN_FLIGHT_PERMIT and p.order_id in oids and p.permit_id > best.get(p.order_id, (-1,))[0]:
            best[p.order_id] = (p.permit_id, p.number, p.status)
    want = {o.order_id: o for o in orders if o.requester_id in users}
    assert set(got) == set(want)
    for oid, o in want.items():
        r = got[oid]
        assert r.requester_name == users[o.requester_id]
        assert r.assignee_name == users.get(o.assignee_id)
        assert r.asset_name == assets.get(o.asset_id)
        assert (tuple(r.permit) if r.permit else None) == best.get(oid)


def test_ingest_keeps_distinct_registered_rows(spark, odd, t):
    got = jobs.ingest_readings(spark, odd)
    ids = {a.asset_id for a in t.assets.collect()}
    rows = {tuple(r) for r in t.readings.collect() if r.asset_id in ids}
    assert got.count() == len(rows)
    assert {tuple(r)[:-1] for r in got.collect()} == rows


def test_purge_counts(spark, odd, t):
    got = {r.table_name: r for r in jobs.purge_load_test_rows(spark, odd).collect()}
    orders = t.work_orders.collect()
    tagged = {o.order_id for o in orders if o.title is not None and o.title.startswith("[LOAD]")}
    gone_o = sum(1 for o in orders if o.order_id in tagged)
    hist = t.status_history.collect()
    gone_h = sum(1 for e in hist if e.entity == "ORDER" and e.entity_id in tagged)
    assert (got["work_orders"].deleted_rows, got["work_orders"].remaining_rows) == (gone_o, len(orders) - gone_o)
    assert (got["status_history"].deleted_rows, got["status_history"].remaining_rows) == (gone_h, len(hist) - gone_h)


def test_table_inventory_counts_stored_rows(spark, odd, t):
    got = {r.table_name: (r.layer, r.row_count) for r in jobs.table_inventory(spark, odd).collect()}
    for name in ("assets", "readings", "users", "work_orders", "permits", "lockouts", "status_history"):
        assert got[name] == ("operational", t.table(name).count())
    assert got["asset_health"][0] == "derived"


def test_asset_crew(spark, odd, t):
    got = {r.asset_id: r for r in jobs.asset_crew(spark, odd).collect()}
    users = [u for u in t.users.collect() if u.active]
    for a in t.assets.dropDuplicates().collect():
        r = got[a.asset_id]
        assert r.technicians == sorted(u.user_id for u in users if u.role == "TECHNICIAN" and u.site == a.site)
        sups = [u.user_id for u in users if u.role == "SUPERVISOR" and u.site == a.site]
        assert r.supervisor_id == (max(sups) if sups else None)
