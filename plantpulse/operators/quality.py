"""Data-quality audits over whole tables: domains, ranges, uniqueness,
references and approval rules, one row per violation.

Each table is scanned once for all its value rules: the failing rules of a row
are gathered into an array and exploded, so clean rows produce nothing and no
per-rule scan is repeated.  Reference checks are anti-joins on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.vocab import (
    ACTIVE_PERMIT,
    APPROVER_ROLES,
    ENERGY_KINDS,
    ENTITIES,
    ORDER_KINDS,
    ORDER_STATUSES,
    ORIGINS,
    PERMIT_KINDS,
    PERMIT_STATUSES,
    PRIORITIES,
    ROLES,
)
from plantpulse.sources.tables import current_orders, current_permits


def _domain(c: str, values) -> Column:
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def _rule(name: str, ok: Column, value: Column) -> Column:
    return F.when(~ok, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))


def _audit(df: DataFrame, table: str, key: str, rules: list[Column]) -> DataFrame:
    failing = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return df.select(F.col(key).cast("string").alias("key_value"), F.explode(failing).alias("x")).select(
        F.lit(table).alias("table_name"), "x.rule", "key_value", "x.value"
    )


def check_values(orders: DataFrame, permits: DataFrame, users: DataFrame, lockouts: DataFrame, history: DataFrame) -> DataFrame:
    """Values outside their domain, range or length; one row per failing rule and row."""
    o = current_orders(orders)
    title_len = F.char_length("title")
    order_rules = [
        _rule("status_domain", _domain("status", ORDER_STATUSES), F.col("status")),
        _rule("kind_domain", _domain("kind", ORDER_KINDS), F.col("kind")),
        _rule("priority_domain", _domain("priority", PRIORITIES), F.col("priority")),
        _rule("origin_domain", _domain("origin", ORIGINS), F.col("origin")),
        _rule("title_length", F.coalesce(title_len.between(3, 200), F.lit(False)), F.col("title")),
        _rule("downtime_range", F.coalesce(F.col("downtime_hours") >= 0, F.lit(True)), F.col("downtime_hours")),
    ]
    p = current_permits(permits)
    permit_rules = [
        _rule("status_domain", _domain("status", PERMIT_STATUSES), F.col("status")),
        _rule("kind_domain", _domain("kind", PERMIT_KINDS), F.col("kind")),
        _rule("validity_range", F.coalesce(F.col("validity_hours").between(1, 24), F.lit(False)), F.col("validity_hours")),
    ]
    parts = [
        _audit(o, "work_orders", "order_id", order_rules),
        _audit(p, "permits", "permit_id", permit_rules),
        _audit(users.dropDuplicates(), "users", "user_id", [_rule("role_domain", _domain("role", ROLES), F.col("role"))]),
        _audit(lockouts, "lockouts", "lockout_id", [_rule("energy_domain", _domain("energy_kind", ENERGY_KINDS), F.col("energy_kind"))]),
        _audit(history.dropDuplicates(), "status_history", "event_id", [_rule("entity_domain", _domain("entity", ENTITIES), F.col("entity"))]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _dupes(df: DataFrame, table: str, rule: str, col: str, distinct_by: list[str]) -> DataFrame:
    return (
        df.select(col, *distinct_by).distinct()
        .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) & F.col(col).isNotNull())
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("string").alias("key_value"), "occurrences")
    )


def check_unique(users: DataFrame, orders: DataFrame, permits: DataFrame, lockouts: DataFrame) -> DataFrame:
    """Emails, order numbers, active permits per order and padlocks in use that occur more than once."""
    u = users.dropDuplicates()
    o = current_orders(orders)
    p = current_permits(permits).where(F.col("status").isin(*ACTIVE_PERMIT))
    lk = lockouts.dropDuplicates().where(F.col("removed_at").isNull())
    return reduce(DataFrame.unionByName, [
        _dupes(u, "users", "email_unique", "email", [c for c in u.columns if c != "email"]),
        _dupes(o, "work_orders", "number_unique", "number", ["order_id"]),
        _dupes(p, "permits", "one_active_permit", "order_id", ["permit_id"]),
        _dupes(lk, "lockouts", "padlock_in_use", "padlock", [c for c in lk.columns if c != "padlock"]),
    ])


def _orphans(child: DataFrame, table: str, key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    p = parent.select(F.col(parent_key).alias("_ref")).distinct()
    c = child.where(F.col(column).isNotNull())
    return c.join(p, c[column] == p["_ref"], "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col(column).cast("string").alias("missing_value"),
    )


def check_references(assets: DataFrame, users: DataFrame, orders: DataFrame, permits: DataFrame,
                     lockouts: DataFrame, history: DataFrame) -> DataFrame:
    """References to users, assets, orders or permits that do not exist (null passes)."""
    o = current_orders(orders)
    p = current_permits(permits)
    ev = history.dropDuplicates()
    ev_o = ev.where(F.col("entity") == "ORDER")
    ev_p = ev.where(F.col("entity") == "PERMIT")
    parts = [
        _orphans(o, "work_orders", "order_id", "asset_id", assets, "asset_id"),
        _orphans(o, "work_orders", "order_id", "requester_id", users, "user_id"),
        _orphans(o, "work_orders", "order_id", "assignee_id", users, "user_id"),
        _orphans(p, "permits", "permit_id", "order_id", o, "order_id"),
        _orphans(p, "permits", "permit_id", "requester_id", users, "user_id"),
        _orphans(p, "permits", "permit_id", "approver_id", users, "user_id"),
        _orphans(lockouts, "lockouts", "lockout_id", "permit_id", p, "permit_id"),
        _orphans(lockouts, "lockouts", "lockout_id", "applied_by", users, "user_id"),
        _orphans(lockouts, "lockouts", "lockout_id", "removed_by", users, "user_id"),
        _orphans(ev_o, "status_history", "event_id", "entity_id", o, "order_id"),
        _orphans(ev_p, "status_history", "event_id", "entity_id", p, "permit_id"),
        _orphans(ev, "status_history", "event_id", "user_id", users, "user_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_approvals(permits: DataFrame, users: DataFrame) -> DataFrame:
    """Decided permits approved by their requester or by someone without an approving role."""
    p = current_permits(permits).where(F.col("approver_id").isNotNull())
    roles = users.select(F.col("user_id").alias("approver_id"), F.col("role").alias("_role")).dropDuplicates(["approver_id"])
    j = p.join(roles, "approver_id", "left")
    rules = F.array(
        F.when(F.col("approver_id") == F.col("requester_id"), F.lit("self_approval")),
        F.when(~F.coalesce(F.col("_role").isin(*APPROVER_ROLES), F.lit(False)), F.lit("approver_role")),
    )
    return j.select("permit_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "approver_id", "requester_id")


def data_quality_audit(assets, users, orders, permits, lockouts, history) -> DataFrame:
    """All four audits in one violation table: check, table_name, rule, key_value, detail."""
    v = check_values(orders, permits, users, lockouts, history).select(
        F.lit("check_values").alias("check"), "table_name", "rule", "key_value",
        F.concat(F.lit("value="), F.coalesce(F.col("value"), F.lit("null"))).alias("detail"),
    )
    u = check_unique(users, orders, permits, lockouts).select(
        F.lit("check_unique").alias("check"), "table_name", "rule", "key_value",
        F.concat(F.lit("occurrences="), F.col("occurrences").cast("string")).alias("detail"),
    )
    r = check_references(assets, users, orders, permits, lockouts, history).select(
        F.lit("check_references").alias("check"), "table_name", F.col("column_name").alias("rule"), "key_value",
        F.concat(F.lit("missing="), F.col("missing_value")).alias("detail"),
    )
    a = check_approvals(permits, users).select(
        F.lit("check_approvals").alias("check"), F.lit("permits").alias("table_name"), "rule",
        F.col("permit_id").cast("string").alias("key_value"),
        F.concat(F.lit("approver="), F.col("approver_id").cast("string"), F.lit(" requester="),
                 F.col("requester_id").cast("string")).alias("detail"),
    )
    return v.unionByName(u).unionByName(r).unionByName(a)
