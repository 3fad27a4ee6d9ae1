"""Data-quality audits against brute-force Python over the dirty table set."""

from __future__ import annotations

import pytest

from plantpulse.functions import vocab
from plantpulse.plans import jobs
from plantpulse.sources.tables import Tables, current_orders, current_permits


@pytest.fixture(scope="module")
def t(spark, odd):
    return Tables(spark, odd)


def test_check_values(spark, odd, t):
    got = {(r.table_name, r.rule, r.key_value) for r in jobs.check_values(spark, odd).collect()}
    want = set()
    for o in current_orders(t.work_orders).collect():
        k = str(o.order_id)
        for rule, ok in (("status_domain", o.status in vocab.ORDER_STATUSES), ("kind_domain", o.kind in vocab.ORDER_KINDS),
                         ("priority_domain", o.priority in vocab.PRIORITIES), ("origin_domain", o.origin in vocab.ORIGINS),
                         ("title_length", o.title is not None and 3 <= len(o.title) <= 200),
                         ("downtime_range", o.downtime_hours is None or o.downtime_hours >= 0)):
            if not ok:
                want.add(("work_orders", rule, k))
    for p in current_permits(t.permits).collect():
        k = str(p.permit_id)
        for rule, ok in (("status_domain", p.status in vocab.PERMIT_STATUSES), ("kind_domain", p.kind in vocab.PERMIT_KINDS),
                         ("validity_range", p.validity_hours is not None and 1 <= p.validity_hours <= 24)):
            if not ok:
                want.add(("permits", rule, k))
    for u in t.users.collect():
        if u.role not in vocab.ROLES:
            want.add(("users", "role_domain", str(u.user_id)))
    for lk in t.lockouts.collect():
        if lk.energy_kind not in vocab.ENERGY_KINDS:
            want.add(("lockouts", "energy_domain", str(lk.lockout_id)))
    for e in t.status_history.collect():
        if e.entity not in vocab.ENTITIES:
            want.add(("status_history", "entity_domain", str(e.event_id)))
    assert got == want
    assert want, "the dirty tables hold at least one violation"


def test_check_references(spark, odd, t):
    got = {(r.table_name, r.column_name, r.key_value) for r in jobs.check_references(spark, odd).collect()}
    assets = {a.asset_id for a in t.assets.collect()}
    users = {u.user_id for u in t.users.collect()}
    orders = current_orders(t.work_orders).collect()
    permits = current_permits(t.permits).collect()
    oids, pids = {o.order_id for o in orders}, {p.permit_id for p in permits}
    want = set()

    def ref(table, col, key, value, parents):
        if value is not None and value not in parents:
            want.add((table, col, str(key)))

    for o in orders:
        ref("work_orders", "asset_id", o.order_id, o.asset_id, assets)
        ref("work_orders", "requester_id", o.order_id, o.requester_id, users)
        ref("work_orders", "assignee_id", o.order_id, o.assignee_id, users)
    for p in permits:
        ref("permits", "order_id", p.permit_id, p.order_id, oids)
        ref("permits", "requester_id", p.permit_id, p.requester_id, users)
        ref("permits", "approver_id", p.permit_id, p.approver_id, users)
    for lk in t.lockouts.collect():
        ref("lockouts", "permit_id", lk.lockout_id, lk.permit_id, pids)
        ref("lockouts", "applied_by", lk.lockout_id, lk.applied_by, users)
        ref("lockouts", "removed_by", lk.lockout_id, lk.removed_by, users)
    for e in t.status_history.dropDuplicates().collect():
        if e.entity == "ORDER":
            ref("status_history", "entity_id", e.event_id, e.entity_id, oids)
        if e.entity == "PERMIT":
            ref("status_history", "entity_id", e.event_id, e.entity_id, pids)
        ref("status_history", "user_id", e.event_id, e.user_id, users)
    assert got == want


def test_audit_is_the_union_of_the_checks(spark, odd):
    audit = jobs.data_quality_audit(spark, odd)
    parts = (jobs.check_values(spark, odd).count() + jobs.check_unique(spark, odd).count()
             + jobs.check_references(spark, odd).count() + jobs.check_approvals(spark, odd).count())
    assert audit.count() == parts
    assert audit.select("check", "table_name", "rule", "key_value").distinct().count() == parts
