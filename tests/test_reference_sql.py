"""Each query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from plantpulse.plans import jobs
from plantpulse.plans.reference_sql import all_sql
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

# Query name -> (job, key columns, compared columns).
CASES = {
    "daily_readings": (jobs.daily_readings, ["asset_id", "day"], ["vibration", "temperature", "pressure", "current"]),
    "signal_deviations": (jobs.signal_deviations, ["asset_id", "signal"],
                          ["last_reading_at", "baseline", "recent", "deviation", "sensitivity", "normalized"]),
    "asset_health": (jobs.asset_health, ["asset_id"],
                     ["site", "health_score", "risk", "failure_prob_30d", "dominant_signal", "dominant_direction",
                      "dominant_pct", "recommendation", "open_corrective", "last_reading_at", "has_baseline"]),
    "site_kpis": (jobs.site_kpis, ["site", "day"],
                  ["availability_pct", "mttr_hours", "backlog", "high_risk_assets", "mean_health"]),
    "asset_census": (jobs.asset_census, ["site", "kind"], ["assets"]),
    "site_backlog": (jobs.site_backlog, ["site"], ["open_orders", "open_p1", "in_progress", "analytics_orders"]),
    "open_orders_per_asset": (jobs.open_orders_per_asset, ["asset_id"], ["open_orders", "open_corrective"]),
    "headline_counts": (jobs.headline_counts, [],
                        ["open_orders", "in_progress", "open_p1", "requested_permits", "active_permits", "completed_7d"]),
    "site_urgent_backlog": (jobs.site_urgent_backlog, ["site"], ["open_orders", "urgent_open"]),
    "asset_backlog_mttr": (jobs.asset_backlog_mttr, ["asset_id"], ["backlog", "mttr_hours", "rank"]),
    "orders_by_status": (jobs.orders_by_status, ["status"], ["total", "position"]),
    "site_status_downtime": (jobs.site_status_downtime, ["site", "status"], ["orders", "mean_downtime"]),
    "orders_per_day": (jobs.orders_per_day, ["day"], ["opened", "completed"]),
    "current_permit": (jobs.current_permit, ["order_id"], ["permit_id", "permit_number", "permit_status"]),
    "check_approvals": (jobs.check_approvals, ["permit_id", "rule"], ["approver_id", "requester_id"]),
    "reconcile_status_history": (jobs.reconcile_status_history, ["order_id"], ["status", "history_status", "events"]),
    "permit_readiness": (jobs.permit_readiness, ["permit_id"],
                         ["status", "active", "expired", "open_locks", "requires_lockout", "missing_lock", "can_start"]),
    "users_by_role": (jobs.users_by_role, ["user_id"], ["name", "email", "role", "site", "position"]),
    "filter_orders": (jobs.filter_orders, ["order_id"], ["number", "asset_id", "site", "status", "priority", "title", "opened_at"]),
    "lookup_by_keys": (jobs.lookup_by_keys, ["order_id"], ["found", "number", "status", "asset_id"]),
    "enrich_permits": (jobs.enrich_permits, ["permit_id"],
                       ["number", "order_id", "order_number", "order_title", "asset_id", "site", "kind", "status",
                        "requester_name", "approver_name", "valid_to"]),
    "list_permits": (jobs.list_permits, ["permit_id"], ["number", "order_number", "site", "status", "created_at", "position"]),
    "stale_orders": (jobs.stale_orders, ["order_id"], ["status", "updated_at", "permit_id", "next_step", "permit_kind", "rank"]),
    "slowest_repairs": (jobs.slowest_repairs, ["asset_id"], ["mean_hours", "rank"]),
    "permit_decision_time": (jobs.permit_decision_time, ["site", "permit_kind"], ["decided_permits", "mean_hours_to_decision"]),
    "check_unique": (jobs.check_unique, ["table_name", "rule", "key_value"], ["occurrences"]),
    "risk_counts": (jobs.risk_counts, [], ["critical", "high", "medium", "low", "total"]),
    "worst_assets": (jobs.worst_assets, ["asset_id"], ["name", "site", "health_score", "risk", "dominant_signal", "rank"]),
    "asset_overview": (jobs.asset_overview, ["asset_id"],
                       ["name", "kind", "site", "criticality", "health_score", "risk", "dominant_signal", "last_reading_at",
                        "open_orders", "position"]),
    "backfill_permit_history": (jobs.backfill_permit_history, ["permit_id", "step"],
                                ["from_status", "to_status", "user_id", "created_at"]),
    "top_statements": (jobs.top_statements, ["rank"], ["text", "calls", "mean_ms", "total_s"]),
    "permit_expiry_watch": (jobs.permit_expiry_watch, ["permit_id"],
                            ["site", "number", "order_id", "order_number", "asset_id", "kind", "status", "valid_to",
                             "hours_left", "expired", "requires_lockout", "open_locks"]),
    "padlock_audit_trail": (jobs.padlock_audit_trail, ["lockout_id"],
                            ["padlock", "position", "permit_id", "order_id", "isolation_point", "energy_kind",
                             "applied_at", "removed_at", "still_on", "held_hours", "overlaps_earlier"]),
    "failure_free_time": (jobs.failure_free_time, ["kind", "days"], ["at_risk", "failed", "survival"]),
    "drift_forecast": (jobs.drift_forecast, ["asset_id", "signal"], ["level", "level_in_30_days", "days_to_critical"]),
    "repair_effect": (jobs.repair_effect, ["order_id", "signal"], ["asset_id", "baseline", "before", "after", "effect"]),
    "running_while_locked": (jobs.running_while_locked, ["lockout_id"],
                             ["order_id", "asset_id", "readings", "running", "first_running_at", "last_running_at", "max_current"]),
    "work_outside_permit": (jobs.work_outside_permit, ["order_id"], ["site", "asset_id", "work_hours", "uncovered_hours", "uncovered_from"]),
    "plan_open_orders": (jobs.plan_open_orders, ["order_id"], ["site", "status", "version", "newly_assigned"]),
    "merge_duplicate_orders": (jobs.merge_duplicate_orders, ["order_id"], ["kept_order_id", "action", "priority", "cancelled_permits"]),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    job, keys, cols = CASES[name]
    got = spark_rows(job(spark, folder), keys + cols)
    want = duck_rows(duck(folder), all_sql()[name], keys + cols)
    tol = 1e-6 if name in ("signal_deviations",) else 1e-9
    assert_same_rows(got, want, len(keys) or 0, tol)


def test_every_sql_has_a_case():
    assert set(all_sql()) == set(CASES)
