"""Views against brute-force Python over the same rows."""

from __future__ import annotations

import pytest

from plantpulse.plans import jobs
from plantpulse.plans.store import TableStore, ensure_table
from plantpulse.sources import schemas
from plantpulse.sources.tables import Tables, current_orders, current_permits


@pytest.fixture(scope="module")
def t(spark, small):
    return Tables(spark, small)


def test_order_detail_nests_timeline_and_permits(spark, small, t):
    detail = {r.order_id: r for r in jobs.order_detail(spark, small).collect()}
    timeline = {}
    for r in jobs.order_timeline(spark, small).collect():
        timeline.setdefault(r.order_id, []).append((r.position, r.event_id))
    permits = {}
    for r in current_permits(t.permits).collect():
        permits.setdefault(r.order_id, []).append(r.permit_id)
    for oid, r in detail.items():
        assert [(e.position, e.event_id) for e in r.timeline] == sorted(timeline.get(oid, []))
        assert [p.permit_id for p in r.permits] == sorted(permits.get(oid, []), reverse=True)


def test_asset_detail_keeps_the_newest_twenty(spark, small, t):
    got = {r.asset_id: r for r in jobs.asset_detail(spark, small).collect()}
    cur = current_orders(t.work_orders).collect()
    for aid, r in got.items():
        mine = sorted([o for o in cur if o.asset_id == aid], key=lambda o: (o.opened_at, o.order_id), reverse=True)[:20]
        assert [o.order_id for o in r.orders] == [o.order_id for o in mine]
        assert [d.day for d in r.trend] == sorted(d.day for d in r.trend)


def test_page_orders_positions(spark, small, t):
    cur = sorted(current_orders(t.work_orders).collect(), key=lambda o: (o.opened_at, o.order_id), reverse=True)
    users = {u.user_id for u in t.users.collect()}
    want = {o.order_id: i + 1 for i, o in enumerate(cur) if 100 <= i < 150 and o.requester_id in users}
    got = {r.order_id: r for r in jobs.page_orders(spark, small).collect()}
    assert {k: r.position for k, r in got.items()} == want
    assert {r.total for r in got.values()} == {len(cur)}


def test_search_permits_literal_substring(spark, small):
    rows = jobs.enrich_permits(spark, small).collect()
    term = "vazamento"
    want = {r.permit_id for r in rows if any(term in (v or "").lower() for v in
            (r.number, r.order_number, r.order_title, r.asset_id, r.requester_name))}
    assert {r.permit_id for r in jobs.search_permits(spark, small).collect()} == want


def test_search_orders_folds_case_per_character(spark, small, t):
    got = {r.order_id for r in jobs.search_orders(spark, small).collect()}
    want = {o.order_id for o in current_orders(t.work_orders).collect()
            if any("vibração" in (v or "").lower() for v in (o.number, o.title, o.asset_id))}
    assert got == want


def test_filter_assets_literal_term(spark, small):
    over = jobs.asset_overview(spark, small).collect()
    want = {r.asset_id for r in over if "bomba" in r.asset_id.lower() or "bomba" in (r.name or "").lower()}
    assert {r.asset_id for r in jobs.filter_assets(spark, small).collect()} == want


def test_ensure_table_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert ensure_table(store, "site_kpis", schemas.SITE_KPIS, "daily KPIs").count() == 0
    ensure_table(store, "site_kpis", schemas.SITE_KPIS)
    assert store.versions("site_kpis") == [1]
