"""Dashboard and maintenance aggregates over the registry, orders and permits.

Each one is a single grouped aggregate over the current order snapshot (or the
permit snapshot), with conditional counts instead of one scan per figure, so
Spark combines partial counts map-side and shuffles one row per group and task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import (
    count_where,
    exact,
    local_day,
    position_in,
    ts_lit,
    whole_seconds_between,
    half_up_ratio,
)
from plantpulse.functions.ordering import global_positions
from plantpulse.functions.vocab import ACTIVE_PERMIT, ORDER_STATUSES, is_open_order
from plantpulse.sources.tables import current_orders, current_permits, registry


def asset_census(assets: DataFrame) -> DataFrame:
    """Registered assets per site and kind, exact text."""
    return registry(assets).groupBy("site", "kind").agg(F.countDistinct("asset_id").alias("assets"))


def site_backlog(orders: DataFrame) -> DataFrame:
    """Per site: open, open P1, in-progress and analytics-origin orders."""
    cur = current_orders(orders)
    is_open = is_open_order()
    return cur.groupBy("site").agg(
        F.count_if(is_open).alias("open_orders"),
        count_where(is_open & (F.col("priority") == "P1")).alias("open_p1"),
        count_where(F.col("status") == "IN_PROGRESS").alias("in_progress"),
        count_where(F.col("origin") == "ANALYTICS").alias("analytics_orders"),
    )


def site_urgent_backlog(orders: DataFrame) -> DataFrame:
    """Per site: open orders and open orders of priority P1 or P2."""
    cur = current_orders(orders)
    is_open = is_open_order()
    return cur.groupBy("site").agg(
        F.count_if(is_open).alias("open_orders"),
        count_where(is_open & F.col("priority").isin("P1", "P2")).alias("urgent_open"),
    )


def headline_counts(orders: DataFrame, permits: DataFrame, as_of: datetime) -> DataFrame:
    """Six headline counts in one row: one aggregate per table, joined."""
    cur = current_orders(orders)
    is_open = is_open_order()
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(7))
    o = cur.agg(
        F.count_if(is_open).alias("open_orders"),
        count_where(F.col("status") == "IN_PROGRESS").alias("in_progress"),
        count_where(is_open & (F.col("priority") == "P1")).alias("open_p1"),
        count_where((F.col("status") == "COMPLETED") & (F.col("completed_at") > since)).alias("completed_7d"),
    )
    p = current_permits(permits).agg(
        count_where(F.col("status") == "REQUESTED").alias("requested_permits"),
        count_where(F.col("status").isin(*ACTIVE_PERMIT)).alias("active_permits"),
    )
    # One row: the permit counts are scalar subqueries beside the order counts.
    return o.select(
        "open_orders", "in_progress", "open_p1",
        p.select("requested_permits").scalar().alias("requested_permits"),
        p.select("active_permits").scalar().alias("active_permits"),
        "completed_7d",
    )


def orders_per_day(orders: DataFrame, as_of: datetime, days: int = 30, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Orders opened and completed per local day of the last ``days`` days; empty days are 0."""
    if not 7 <= days <= 365:
        raise ValueError("days must lie between 7 and 365")
    cur = current_orders(orders).select("opened_at", "completed_at")
    spark = orders.sparkSession
    today = local_day(ts_lit(as_of), zone)
    calendar = spark.range(days).select(F.date_sub(today, F.col("id").cast("int")).alias("day"))
    lo = F.date_sub(today, days - 1)
    opened = (
        cur.select(local_day("opened_at", zone).alias("day"))
        .where((F.col("day") >= lo) & (F.col("day") <= today))
        .groupBy("day").agg(F.count(F.lit(1)).alias("opened"))
    )
    completed = (
        cur.where(F.col("completed_at").isNotNull())
        .select(local_day("completed_at", zone).alias("day"))
        .where((F.col("day") >= lo) & (F.col("day") <= today))
        .groupBy("day").agg(F.count(F.lit(1)).alias("completed"))
    )
    return (
        calendar.join(opened, "day", "left")
        .join(completed, "day", "left")
        .select(
            "day",
            F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
            F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        )
    )


def orders_by_status(orders: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Open or recently opened orders by status, with the status's workflow position."""
    cur = current_orders(orders)
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    return (
        cur.where(is_open_order() | (F.col("opened_at") > since))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("total"))
        .withColumn("position", position_in("status", ORDER_STATUSES))
    )


def asset_backlog_mttr(orders: DataFrame) -> DataFrame:
    """Per asset: open backlog and all-time mean corrective downtime; ranked by backlog."""
    cur = current_orders(orders)
    corrective = (F.col("kind") == "CORRECTIVE") & F.col("downtime_hours").isNotNull()
    agg = cur.groupBy("asset_id").agg(
        F.count_if(is_open_order()).alias("backlog"),
        F.avg(F.when(corrective, exact("downtime_hours"))).cast("double").alias("mttr_hours"),
    )
    ranked = global_positions(agg, [F.desc("backlog"), F.asc("asset_id")], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def site_status_downtime(orders: DataFrame, opened_after: datetime) -> DataFrame:
    """Order count and mean downtime by site and status, opened after ``opened_after``."""
    cur = current_orders(orders).where(F.col("opened_at") > ts_lit(opened_after))
    return cur.groupBy("site", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(exact("downtime_hours")).cast("double").alias("mean_downtime"),
    )


def slowest_repairs(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` assets with the longest mean start-to-finish hours over completed orders."""
    cur = current_orders(orders).where(F.col("status") == "COMPLETED")
    both = F.col("started_at").isNotNull() & F.col("completed_at").isNotNull()
    micros = F.unix_micros("completed_at") - F.unix_micros("started_at")
    agg = cur.groupBy("asset_id").agg(
        F.sum(F.when(both, micros.cast("decimal(38,0)"))).alias("_us"),
        F.count_if(both).alias("_n"),
    ).select(
        "asset_id",
        # Exact integer sum, one double division: no decimal-scale truncation.
        F.when(F.col("_n") > 0, F.col("_us").cast("double") / (F.col("_n") * F.lit(3_600_000_000.0))).alias("mean_hours"),
    )
    top = agg.orderBy(F.desc_nulls_first("mean_hours"), F.asc("asset_id")).limit(k)
    w = Window.orderBy(F.desc_nulls_first("mean_hours"), F.asc("asset_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def permit_decision_time(history: DataFrame, permits: DataFrame, orders: DataFrame) -> DataFrame:
    """Decided permits and mean request-to-decision hours by site and permit kind."""
    ev = history.dropDuplicates().where(F.col("entity") == "PERMIT")
    times = ev.groupBy(F.col("entity_id").alias("permit_id")).agg(
        F.min(F.when(F.col("to_status") == "REQUESTED", F.col("created_at"))).alias("requested_at"),
        F.min(F.when(F.col("to_status").isin("APPROVED", "REJECTED"), F.col("created_at"))).alias("decided_at"),
    ).where(F.col("decided_at").isNotNull())
    p = current_permits(permits).select("permit_id", "order_id", F.col("kind").alias("permit_kind"))
    o = current_orders(orders).select("order_id", "site")
    secs = whole_seconds_between("requested_at", "decided_at")
    return (
        times.join(p, "permit_id")
        .join(o, "order_id")
        .groupBy("site", "permit_kind")
        .agg(
            F.count(F.lit(1)).alias("decided_permits"),
            F.sum(secs).alias("_s"),
            F.count(secs).alias("_n"),
        )
        .withColumn("_den", F.col("_n") * 36)
        .select(
            "site",
            "permit_kind",
            "decided_permits",
            F.when(F.col("_n") > 0, half_up_ratio("_s", "_den") / 100.0).alias("mean_hours_to_decision"),
        )
    )


def risk_counts(health: DataFrame) -> DataFrame:
    """Scored assets per risk class, plus the total."""
    return health.agg(
        count_where(F.col("risk") == "CRITICAL").alias("critical"),
        count_where(F.col("risk") == "HIGH").alias("high"),
        count_where(F.col("risk") == "MEDIUM").alias("medium"),
        count_where(F.col("risk") == "LOW").alias("low"),
        F.count(F.lit(1)).alias("total"),
    )


def data_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Latest non-null ``updated_at`` and row count of each named table."""
    parts = [
        df.agg(F.max("updated_at").alias("refreshed_at"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "refreshed_at", "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_kpis(kpis: DataFrame, day=None) -> DataFrame:
    """Newest stored KPI row per site, or every site's row of one given day."""
    cols = ["site", "day", "availability_pct", "mttr_hours", "backlog", "high_risk_assets", "mean_health"]
    if day is not None:
        return kpis.where(F.col("day") == F.lit(day)).select(*cols)
    newest = kpis.groupBy("site").agg(F.max_by(F.struct(*cols), F.col("day")).alias("_r"))
    return newest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def worst_assets(health: DataFrame, assets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` scored assets with the lowest score, ties by asset id."""
    names = registry(assets).select("asset_id", "name").dropDuplicates(["asset_id"])
    scored = health.where(F.col("health_score").isNotNull()).select(
        "asset_id", "site", "health_score", "risk", "dominant_signal"
    )
    top = scored.orderBy(F.asc("health_score"), F.asc("asset_id")).limit(k)
    w = Window.orderBy(F.asc("health_score"), F.asc("asset_id"))
    return top.join(names, "asset_id", "left").withColumn("rank", F.row_number().over(w).cast("int")).select(
        "asset_id", "name", "site", "health_score", "risk", "dominant_signal", "rank"
    )

