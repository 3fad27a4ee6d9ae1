"""Read views over the operational snapshot: filters, searches, lookups,
enrichment joins, pages and per-asset detail.

All of them are lazy plans over the current order and permit snapshots; the
equality filters and search predicates are plain Column expressions, so Spark
pushes what it can into the parquet scans and keeps the rest in generated code.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import count_where, exact, position_in, round_half_up, ts_lit
from plantpulse.functions.ordering import global_positions, positions_within
from plantpulse.functions.vocab import (
    ACTIVE_PERMIT,
    FINISHED_PERMIT,
    IN_FLIGHT_PERMIT,
    PERMIT_KIND_FOR_ASSET,
    PRIORITY_FOR_RISK,
    ROLES,
    SIGNAL_NAMES,
    is_open_order,
)
from plantpulse.sources.tables import current_orders, current_permits, registry

ORDER_VIEW = ["order_id", "number", "asset_id", "site", "status", "priority", "title", "opened_at"]


def _supplied(v) -> bool:
    return v is not None and v != ""


def filter_orders(orders: DataFrame, status=None, site=None, priority=None, asset_id=None) -> DataFrame:
    """Current orders equal to every supplied filter; null or empty filters are ignored."""
    cond = F.lit(True)
    for name, value in (("status", status), ("site", site), ("priority", priority), ("asset_id", asset_id)):
        if _supplied(value):
            cond = cond & (F.col(name) == F.lit(value))
    return current_orders(orders).where(cond).select(*ORDER_VIEW)


def like_any(term: str, columns: list[str]) -> Column:
    """Case-insensitive SQL pattern '%term%' on any of ``columns``; '%' and '_' in the term stay wildcards."""
    pattern = f"%{term}%"
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return cond


def search_orders(orders: DataFrame, term: str, title_only: bool = False, limit: int = 50) -> DataFrame:
    """Current orders whose number, title or asset tag matches ``term`` ignoring case.

    ``title_only`` searches titles only and keeps the ``limit`` newest matches.
    """
    cur = current_orders(orders).select("order_id", "number", "title", "asset_id", "opened_at")
    if title_only:
        return cur.where(like_any(term, ["title"])).orderBy(F.desc("opened_at"), F.desc("order_id")).limit(limit)
    return cur.where(like_any(term, ["number", "title", "asset_id"]))


def contains_any(term: str, columns: list[str]) -> Column:
    """Literal, lower-cased substring test on any of ``columns``."""
    t = F.lit(term.lower())
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
    return cond


def current_permit(orders: DataFrame, permits: DataFrame) -> DataFrame:
    """Per current order, its highest-id permit that is requested, approved or in progress."""
    live = current_permits(permits).where(F.col("status").isin(*IN_FLIGHT_PERMIT))
    ids = current_orders(orders).select("order_id")
    best = live.groupBy("order_id").agg(
        F.max_by(F.struct("permit_id", "number", "status"), F.col("permit_id")).alias("p")
    )
    return best.join(ids, "order_id").select(
        "order_id",
        F.col("p.permit_id").alias("permit_id"),
        F.col("p.number").alias("permit_number"),
        F.col("p.status").alias("permit_status"),
    )


def _names(users: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return users.select(F.col("user_id").alias(id_col), F.col("name").alias(name_col)).dropDuplicates([id_col])


def _asset_names(assets: DataFrame) -> DataFrame:
    return registry(assets).select("asset_id", F.col("name").alias("asset_name")).dropDuplicates(["asset_id"])


def enrich_orders(orders: DataFrame, users: DataFrame, assets: DataFrame, permits: DataFrame, current=None) -> DataFrame:
    """Current orders with requester, assignee and asset names and their in-flight permit."""
    cur = current if current is not None else current_orders(orders)
    cp = current_permit(orders, permits)
    permit = F.when(
        F.col("permit_id").isNotNull(),
        F.struct(
            F.col("permit_id").cast("long").alias("permit_id"),
            F.col("permit_number").alias("number"),
            F.col("permit_status").alias("status"),
        ),
    )
    return (
        cur.join(_names(users, "requester_id", "requester_name"), "requester_id")
        .join(_names(users, "assignee_id", "assignee_name"), "assignee_id", "left")
        .join(_asset_names(assets), "asset_id", "left")
        .join(cp, "order_id", "left")
        .select(
            "order_id", "number", "asset_id", "asset_name", "status", "priority", "title",
            "requester_name", "assignee_name", "opened_at", permit.alias("permit"),
        )
    )


def enrich_permits_full(permits: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Current permits (all columns) with their order's fields and requester and approver names."""
    o = current_orders(orders).select(
        "order_id",
        F.col("number").alias("order_number"),
        F.col("title").alias("order_title"),
        "asset_id",
        "site",
    )
    return (
        current_permits(permits)
        .join(o, "order_id")
        .join(_names(users, "requester_id", "requester_name"), "requester_id")
        .join(_names(users, "approver_id", "approver_name"), "approver_id", "left")
    )


ENRICHED_PERMIT = [
    "permit_id", "number", "order_id", "order_number", "order_title", "asset_id", "site", "kind", "status",
    "requester_name", "approver_name", "valid_to",
]


def enrich_permits(permits: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Permits with their order's number, title, asset and site, requester and approver names."""
    return enrich_permits_full(permits, orders, users).select(*ENRICHED_PERMIT)


def list_permits(enriched: DataFrame, as_of: datetime, status=None, site=None, limit: int = 200) -> DataFrame:
    """Newest ``limit`` permits: by default created in the last 30 days or in flight.

    Any filter, even the site alone, replaces the default condition.
    """
    if _supplied(status) or _supplied(site):
        cond = F.lit(True)
        if _supplied(status):
            cond = cond & (F.col("status") == status)
        if _supplied(site):
            cond = cond & (F.col("site") == site)
    else:
        since = ts_lit(as_of) - F.make_dt_interval(F.lit(30))
        cond = (F.col("created_at") > since) | F.col("status").isin(*IN_FLIGHT_PERMIT)
    order = [F.desc("created_at"), F.desc("permit_id")]
    top = enriched.where(F.coalesce(cond, F.lit(False))).orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def search_permits(enriched: DataFrame, term: str) -> DataFrame:
    """Permits whose number, order number, title, asset or requester contains the trimmed term."""
    t = (term or "").strip()
    cols = ["permit_id", "number", "order_number", "order_title", "asset_id", "requester_name"]
    if not t:
        return enriched.select(*cols)
    return enriched.where(contains_any(t, cols[1:])).select(*cols)


def open_locks(lockouts: DataFrame) -> DataFrame:
    """Padlocks still on, per permit."""
    return lockouts.groupBy("permit_id").agg(F.count_if(F.col("removed_at").isNull()).alias("open_locks"))


def permit_readiness(permits: DataFrame, lockouts: DataFrame, as_of: datetime) -> DataFrame:
    """Expiry, padlocks on and missing lockout per current permit, and whether it can start."""
    cur = current_permits(permits)
    active = F.coalesce(F.col("status").isin(*ACTIVE_PERMIT), F.lit(False))
    expired = active & F.coalesce(F.col("valid_to") < ts_lit(as_of), F.lit(False))
    req = F.coalesce(F.col("requires_lockout"), F.lit(False))
    locks = F.coalesce(F.col("open_locks"), F.lit(0)).cast("long")
    return (
        cur.join(open_locks(lockouts), "permit_id", "left")
        .select(
            "permit_id",
            "status",
            active.alias("active"),
            expired.alias("expired"),
            locks.alias("open_locks"),
            req.alias("requires_lockout"),
        )
        .withColumn("missing_lock", F.col("requires_lockout") & (F.col("open_locks") == 0))
        .withColumn(
            "can_start",
            F.coalesce(F.col("status") == "APPROVED", F.lit(False)) & ~F.col("expired") & ~F.col("missing_lock"),
        )
    )


def page_orders(
    orders: DataFrame, users: DataFrame, assets: DataFrame, permits: DataFrame, limit: int = 50, offset: int = 0,
    status=None, site=None, priority=None, asset_id=None,
) -> DataFrame:
    """One newest-first page of the (filtered) current orders, enriched after paging.

    Only the first ``offset + limit`` rows are ordered (each task keeps its own
    top rows before the merge); the total is a separate count.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must lie between 1 and 200")
    cur = current_orders(orders)
    cond = F.lit(True)
    for name, value in (("status", status), ("site", site), ("priority", priority), ("asset_id", asset_id)):
        if _supplied(value):
            cond = cond & (F.col(name) == F.lit(value))
    cur = cur.where(cond)
    order = [F.desc("opened_at"), F.desc("order_id")]
    head = cur.orderBy(*order).limit(offset + limit)
    page = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")).where(
        F.col("position") > offset
    )
    total = cur.agg(F.count(F.lit(1))).scalar()
    enriched = enrich_orders(orders, users, assets, permits, current=page.drop("position"))
    return (
        enriched.join(page.select("order_id", "position"), "order_id")
        .select("order_id", "number", "status", "requester_name", F.col("asset_name"), "opened_at", "position",
                total.alias("total"))
    )


def users_by_role(users: DataFrame) -> DataFrame:
    """Active users by role (technician, supervisor, safety, planner, others), then name, then id."""
    active = users.dropDuplicates().where(F.col("active") == F.lit(True)).withColumn("_r", position_in("role", ROLES))
    ranked = global_positions(active, [F.asc("_r"), F.asc("name"), F.asc("user_id")])
    return ranked.select("user_id", "name", "email", "role", "site", F.col("position").cast("int").alias("position"))


def stale_orders(orders: DataFrame, permits: DataFrame, assets: DataFrame, as_of: datetime, idle_seconds: int = 20, k: int = 10) -> DataFrame:
    """Open orders idle longest, each with the next workflow step it needs."""
    cur = current_orders(orders)
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(idle_seconds))
    order = [F.asc("updated_at"), F.asc("order_id")]
    cand = cur.where(is_open_order() & (F.col("updated_at") < cutoff)).orderBy(*order).limit(k)
    cp = current_permit(orders, permits)
    kinds = registry(assets).select("asset_id", F.col("kind").alias("_asset_kind")).dropDuplicates(["asset_id"])
    kind_map = F.create_map(*[x for kv in PERMIT_KIND_FOR_ASSET.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    st, ps = F.col("status"), F.col("permit_status")
    step = (
        F.when(st == "OPEN", "plan")
        .when(st == "PLANNED", "request_permit")
        .when((st == "AWAITING_PERMIT") & (ps == "REQUESTED"), "approve")
        .when((st == "AWAITING_PERMIT") & (ps == "APPROVED"), "start")
        .when((st == "IN_PROGRESS") & (ps == "IN_PROGRESS"), "close")
        .otherwise("none")
    )
    permit_kind = F.when(
        F.col("next_step") == "request_permit",
        F.coalesce(F.try_element_at(kind_map, F.col("_asset_kind")), F.lit("GENERAL")),
    )
    return (
        cand.join(cp, "order_id", "left")
        .join(kinds, "asset_id", "left")
        .withColumn("next_step", step)
        .withColumn("permit_kind", permit_kind)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("order_id", "status", "updated_at", "permit_id", "next_step", "permit_kind", "rank")
    )


def asset_trend(daily: DataFrame, chosen: DataFrame) -> DataFrame:
    """Daily series of the chosen assets, numbered by day within each asset.

    A group holds one row per calendar day, so its size is bounded by the
    length of the series, not by the volume of readings.
    """
    rows = daily.join(chosen.select("asset_id").distinct(), "asset_id", "left_semi")
    w = Window.partitionBy("asset_id").orderBy("day")
    return rows.withColumn("position", F.row_number().over(w).cast("int")).select(
        "asset_id", "day", *SIGNAL_NAMES, "position"
    )


def trend_summary(daily: DataFrame) -> DataFrame:
    """Min, max, mean and last value of each signal's daily series per asset."""
    long = daily.select(
        "asset_id",
        "day",
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("v")) for s in SIGNAL_NAMES])).alias("x"),
    ).select("asset_id", "day", "x.signal", "x.v")
    has = F.col("v").isNotNull()
    return long.groupBy("asset_id", "signal").agg(
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg(exact("v")).cast("double").alias("mean_value"),
        F.max_by(F.col("v"), F.when(has, F.col("day"))).alias("last_value"),
        F.max(F.when(has, F.col("day"))).alias("last_day"),
        F.count("v").alias("days"),
    )


def open_order_counts(orders: DataFrame) -> DataFrame:
    return current_orders(orders).groupBy("asset_id").agg(F.count_if(is_open_order()).alias("open_orders"))


def degrading_assets(wide: DataFrame, assets: DataFrame, orders: DataFrame, only_uncovered: bool = False) -> DataFrame:
    """Registered assets whose vibration drifted over 10% or temperature over 5%, worst vibration first."""
    reg = registry(assets).select("asset_id", "name", "site", "criticality")
    dv, dt = F.col("deviation_vibration"), F.col("deviation_temperature")
    drift = F.coalesce(F.abs(dv) > 0.10, F.lit(False)) | F.coalesce(F.abs(dt) > 0.05, F.lit(False))
    rows = (
        wide.where(drift)
        .join(reg, "asset_id")
        .join(open_order_counts(orders), "asset_id", "left")
        .select(
            "asset_id", "name", "site", "criticality",
            round_half_up(dv * 100.0, 1).alias("vibration_pct"),
            round_half_up(dt * 100.0, 1).alias("temperature_pct"),
            F.coalesce(F.col("open_orders"), F.lit(0)).cast("long").alias("open_orders"),
        )
    )
    if only_uncovered:
        rows = rows.where(F.col("open_orders") == 0)
    ranked = global_positions(rows, [F.desc_nulls_last("vibration_pct"), F.asc("asset_id")], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def predictive_orders(health: DataFrame, users: DataFrame, risks=("HIGH", "CRITICAL")) -> DataFrame:
    """An order-creation command for a predictive order per at-risk asset."""
    requester = (
        users.where((F.col("active") == F.lit(True)) & (F.col("role") == "PLANNER"))
        .agg(F.min("user_id"))
        .scalar()
    )
    prio_map = F.create_map(*[x for kv in PRIORITY_FOR_RISK.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    dom = F.col("dominant_signal")
    title = F.concat(
        F.lit("Predictive maintenance - "),
        F.when(dom.isNull() | (dom == "none"), F.lit("behaviour deviation")).otherwise(dom),
    )
    return (
        health.where(F.col("risk").isin(*risks))
        .select(
            "asset_id",
            F.lit("PREDICTIVE").alias("kind"),
            F.lit("ANALYTICS").alias("origin"),
            F.coalesce(F.try_element_at(prio_map, F.coalesce(F.col("risk"), F.lit("MEDIUM"))), F.lit("P3")).alias("priority"),
            requester.cast("long").alias("requester_id"),
            title.alias("title"),
            "health_score",
            "risk",
        )
    )


def nest_lockouts(permits: DataFrame, lockouts: DataFrame, users: DataFrame) -> DataFrame:
    """Each current permit with its padlock lockouts in id order (empty list when none)."""
    cur = current_permits(permits).select("permit_id")
    rec = F.struct(
        "lockout_id", "padlock", "isolation_point", "energy_kind", "applied_by", "applied_by_name", "applied_at", "removed_at"
    )
    per = (
        lockouts.join(_names(users, "applied_by", "applied_by_name"), "applied_by", "left")
        .groupBy("permit_id")
        .agg(F.sort_array(F.collect_list(rec)).alias("lockouts"), F.count_if(F.col("removed_at").isNull()).alias("open_locks"))
    )
    empty = F.array().cast(per.schema["lockouts"].dataType)
    return cur.join(per, "permit_id", "left").select(
        "permit_id",
        F.coalesce(F.col("lockouts"), empty).alias("lockouts"),
        F.coalesce(F.col("open_locks"), F.lit(0)).cast("long").alias("open_locks"),
    )


def order_timeline(history: DataFrame, permits: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each current order's own events and those of its permits, numbered by time then id."""
    ev = history.dropDuplicates()
    ids = current_orders(orders).select("order_id")
    own = ev.where(F.col("entity") == "ORDER").join(ids, ev["entity_id"] == ids["order_id"])
    links = permits.select("permit_id", "order_id").distinct()
    pe = ev.where(F.col("entity") == "PERMIT").join(links, ev["entity_id"] == links["permit_id"]).drop("permit_id")
    pe = pe.join(ids, "order_id")
    cols = ["order_id", "event_id", "entity", "entity_id", "from_status", "to_status", "user_id", "created_at"]
    both = own.select(*cols).unionByName(pe.select(*cols))
    # Positions come from a distributed numbering, so an order with a very long
    # trail is still numbered by many tasks.
    named = both.join(_names(users, "user_id", "user_name"), "user_id", "left")
    return positions_within(named, ["order_id"], [F.col("created_at"), F.col("event_id")]).select(
        "order_id", "event_id", "entity", "entity_id", "from_status", "to_status", "user_name", "created_at",
        F.col("position").cast("int").alias("position"),
    )


def asset_overview(assets: DataFrame, health: DataFrame, orders: DataFrame) -> DataFrame:
    """Registry with health result and open-order count, worst score first (unscored last)."""
    reg = registry(assets).select("asset_id", "name", "kind", "site", "criticality").dropDuplicates(["asset_id"])
    h = health.select("asset_id", "health_score", "risk", "dominant_signal", "last_reading_at")
    rows = (
        reg.join(h, "asset_id", "left")
        .join(open_order_counts(orders), "asset_id", "left")
        .withColumn("open_orders", F.coalesce(F.col("open_orders"), F.lit(0)).cast("long"))
    )
    ranked = global_positions(rows, [F.asc_nulls_last("health_score"), F.asc("asset_id")])
    return ranked.select(
        "asset_id", "name", "kind", "site", "criticality", "health_score", "risk", "dominant_signal",
        "last_reading_at", "open_orders", F.col("position").cast("int").alias("position"),
    )


def filter_assets(overview: DataFrame, site=None, risk=None, term=None) -> DataFrame:
    """Overview rows by exact site and risk and a literal, case-folded substring of tag or name."""
    cond = F.lit(True)
    if _supplied(site):
        cond = cond & (F.col("site") == site)
    if _supplied(risk):
        cond = cond & (F.col("risk") == risk)
    if _supplied(term):
        cond = cond & contains_any(term, ["asset_id", "name"])
    return overview.where(F.coalesce(cond, F.lit(False))).select("asset_id", "name", "site", "risk", "health_score", "position")


def asset_detail(overview: DataFrame, daily: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """Each asset with its daily trend and its ``n`` newest orders as nested lists.

    The per-asset top-n is a ``row_number <= n`` filter, which Spark turns into
    a group limit applied before the shuffle as well, so a busy asset never
    ships all its orders to one task.
    """
    trend_rec = F.struct("day", *SIGNAL_NAMES)
    trend = daily.groupBy("asset_id").agg(F.sort_array(F.collect_list(trend_rec)).alias("trend"))
    cur = current_orders(orders)
    w = Window.partitionBy("asset_id").orderBy(F.desc("opened_at"), F.desc("order_id"))
    newest = cur.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    order_rec = F.struct(
        F.col("_rn").alias("_rn"), "order_id", "number", "status", "priority", "title", "opened_at"
    )
    per = newest.groupBy("asset_id").agg(F.sort_array(F.collect_list(order_rec)).alias("_o"))
    orders_list = F.transform(
        F.col("_o"),
        lambda r: F.struct(
            r["order_id"].alias("order_id"), r["number"].alias("number"), r["status"].alias("status"),
            r["priority"].alias("priority"), r["title"].alias("title"), r["opened_at"].alias("opened_at"),
        ),
    )
    base = overview.select("asset_id", "health_score", "open_orders").join(trend, "asset_id", "left").join(per, "asset_id", "left")
    t_type = "array<struct<day:date,vibration:double,temperature:double,pressure:double,current:double>>"
    o_type = "array<struct<order_id:bigint,number:string,status:string,priority:string,title:string,opened_at:timestamp>>"
    return base.select(
        "asset_id",
        "health_score",
        "open_orders",
        F.coalesce(F.col("trend"), F.array().cast(t_type)).cast(t_type).alias("trend"),
        F.coalesce(orders_list, F.array().cast(o_type)).cast(o_type).alias("orders"),
    )


def asset_crew(assets: DataFrame, users: DataFrame, health: DataFrame) -> DataFrame:
    """Active technicians and the supervisor at each asset's site, with its risk (LOW if unscored)."""
    reg = registry(assets).select("asset_id", "site").dropDuplicates(["asset_id"])
    active = users.dropDuplicates().where(F.col("active") == F.lit(True))
    techs = active.where(F.col("role") == "TECHNICIAN").groupBy("site").agg(
        F.sort_array(F.collect_set("user_id")).alias("technicians")
    )
    sups = active.where(F.col("role") == "SUPERVISOR").groupBy("site").agg(F.max("user_id").alias("supervisor_id"))
    return (
        reg.join(techs, "site", "left")
        .join(sups, "site", "left")
        .join(health.select("asset_id", "risk"), "asset_id", "left")
        .select(
            "asset_id",
            "site",
            F.coalesce(F.col("technicians"), F.array().cast("array<bigint>")).alias("technicians"),
            "supervisor_id",
            F.coalesce(F.col("risk"), F.lit("LOW")).alias("risk"),
        )
    )


def assets_by_site(assets: DataFrame) -> DataFrame:
    """Each distinct site with its sorted asset tags."""
    pairs = assets.select("site", "asset_id").distinct()
    return pairs.groupBy("site").agg(
        F.sort_array(F.collect_list("asset_id")).alias("asset_ids"), F.count(F.lit(1)).alias("assets")
    )


def lookup_by_keys(keys: DataFrame, orders: DataFrame) -> DataFrame:
    """Look up current orders for a table of order ids; ``found`` tells which exist."""
    k = keys.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    cur = current_orders(orders).select("order_id", "number", "status", "asset_id", F.lit(True).alias("_hit"))
    return k.join(cur, "order_id", "left").select(
        "order_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), "number", "status", "asset_id"
    )


def order_detail(orders: DataFrame, users: DataFrame, assets: DataFrame, permits: DataFrame,
                 history: DataFrame) -> DataFrame:
    """Each enriched current order with its audit timeline and all its permits (newest first) as lists.

    The timeline is numbered by the distributed ordering first; the lists are
    then gathered per order (an order's permits and events are its own rows).
    """
    enriched = enrich_orders(orders, users, assets, permits)
    tl = order_timeline(history, permits, orders, users)
    trail = tl.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "position", "event_id", "entity", "entity_id", "from_status", "to_status", "user_name", "created_at"
        ))).alias("timeline")
    )
    p = current_permits(permits).select(
        "order_id", F.struct((-F.col("permit_id")).alias("_desc"), "permit_id", "number", "kind", "status", "created_at",
                             "valid_to").alias("p")
    )
    plist = p.groupBy("order_id").agg(F.sort_array(F.collect_list("p")).alias("_p")).select(
        "order_id", F.transform("_p", lambda x: x.dropFields("_desc")).alias("permits")
    )
    t_type = trail.schema["timeline"].dataType
    p_type = plist.schema["permits"].dataType
    return enriched.join(trail, "order_id", "left").join(plist, "order_id", "left").select(
        *enriched.columns,
        F.coalesce("timeline", F.array().cast(t_type)).alias("timeline"),
        F.coalesce("permits", F.array().cast(p_type)).alias("permits"),
    )
