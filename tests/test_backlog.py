"""Planning and merging of backlog orders, with what both store."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from plantpulse.operators.backlog import even_shares
from plantpulse.plans import backlog
from plantpulse.plans.jobs import AS_OF
from plantpulse.session import work_folder
from plantpulse.sources import schemas
from plantpulse.sources.tables import Tables, current_orders, current_permits
from tests.helpers import partial_rows

NOW = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _even(loads: dict, got: Counter) -> bool:
    return all(load - 1 <= min(loads.values()) for user, load in loads.items() if got[user])


def test_shares_level_the_loads(spark):
    for n in range(12):
        loads = {1: 5, 2: 0, 3: 2, 4: 2, 5: 9}
        shares = even_shares(spark.createDataFrame([("S", u, load) for u, load in loads.items()], "site string, user_id long, load long"),
                             spark.createDataFrame([("S", n)], "site string, n long")).collect()
        got = Counter({r["user_id"]: r["share"] for r in shares})
        assert got.total() == n and _even({u: load + got[u] for u, load in loads.items()}, got)


def test_planning_is_even_and_final(spark, small):
    t, root = Tables(spark, small), work_folder(spark, "planning")
    result = backlog.plan_open_orders(t.work_orders, t.users, t.status_history, root, AS_OF).collect()
    after = t.work_orders.unionByName(spark.read.parquet(f"{root}/work_orders"))
    planned = {r["order_id"] for r in result if r["status"] == "PLANNED"}
    load = Counter(r["assignee_id"] for r in current_orders(after).where("status not in ('COMPLETED', 'CANCELLED')").select("assignee_id").collect())
    got = {r["assignee_id"]: r["site"] for r in result if r["newly_assigned"]}
    staff = t.users.where("active and role = 'TECHNICIAN'").distinct().collect()
    assert planned and got
    for user, site in got.items():
        assert load[user] - 1 <= min(load[u["user_id"]] for u in staff if u["site"] == site)
    events = spark.read.parquet(f"{root}/status_history").collect()
    assert {e["entity_id"] for e in events} == planned and len(events) == len(planned) == len({e["event_id"] for e in events})
    again = backlog.plan_open_orders(after, t.users, t.status_history, work_folder(spark, "planning"), AS_OF)
    assert again.where("status = 'PLANNED'").count() == 0


def test_duplicates_are_cancelled_once(spark):
    order = lambda i, status, title, priority="P3": {
        "order_id": i, "asset_id": "A", "kind": "CORRECTIVE", "status": status, "title": title, "priority": priority, "version": 1}
    orders = partial_rows(spark, schemas.WORK_ORDERS, [
        order(1, "OPEN", " Trocar  Óleo", "P1"), order(2, "IN_PROGRESS", "trocar óleo"), order(3, "IN_PROGRESS", "TROCAR\tÓLEO"),
        order(4, "PLANNED", "trocar óleo "), order(5, "OPEN", "trocar oleo"), order(6, "COMPLETED", "trocar óleo"), order(7, "OPEN", None), order(8, "OPEN", None)])
    permit = lambda i, of, status: {"permit_id": i, "order_id": of, "status": status, "version": 3}
    permits = partial_rows(spark, schemas.PERMITS, [permit(1, 4, "REQUESTED"), permit(2, 4, "APPROVED"), permit(3, 4, "CLOSED"), permit(4, 2, "APPROVED")])
    history = partial_rows(spark, schemas.STATUS_HISTORY, [{"event_id": 70}])
    root = work_folder(spark, "duplicates")
    found = backlog.merge_duplicate_orders(orders, permits, history, root, NOW).orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, "cancel", "P1", 0), (2, 2, "keep", "P1", 0), (3, 2, "stay", "P3", 0), (4, 2, "cancel", "P3", 2)]
    after = orders.unionByName(spark.read.parquet(f"{root}/work_orders"))
    assert {r["order_id"]: (r["status"], r["version"]) for r in current_orders(after).where("order_id < 5").collect()} == {
        1: ("CANCELLED", 2), 2: ("IN_PROGRESS", 2), 3: ("IN_PROGRESS", 1), 4: ("CANCELLED", 2)}
    pending = current_permits(permits.unionByName(spark.read.parquet(f"{root}/permits"))).where("status = 'CANCELLED' and version = 4")
    assert {r["permit_id"] for r in pending.collect()} == {1, 2}
    events = spark.read.parquet(f"{root}/status_history").orderBy("event_id").collect()
    assert [(e["event_id"], e["entity"], e["entity_id"], e["from_status"]) for e in events] == [
        (71, "ORDER", 1, "OPEN"), (72, "PERMIT", 1, "REQUESTED"), (73, "PERMIT", 2, "APPROVED"), (74, "ORDER", 4, "PLANNED")]
    again = backlog.merge_duplicate_orders(after, permits, history, work_folder(spark, "duplicates"), NOW)
    assert again.where("action = 'cancel'").count() == 0
