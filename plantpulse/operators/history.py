"""Audit-trail reconstruction, reconciliation, numbering and the permit board."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import MICROS_PER_HOUR, ts_lit, utc_day
from plantpulse.functions.ordering import global_positions
from plantpulse.sources.tables import current_orders, current_permits

WORKFLOW = ("OPEN", "PLANNED", "AWAITING_PERMIT", "IN_PROGRESS", "COMPLETED")
LOCK_EVENTS = ("LOCK_APPLIED", "LOCK_REMOVED")


def backfill_order_history(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Status path of each current order with evenly spaced event times.

    The path is the workflow prefix up to the current status, or OPEN then
    CANCELLED for any other status.  Step i of m falls at
    opened + (stop - opened) * (i - 1) / max(m - 1, 1), in whole microseconds
    rounded down, where stop = least(completed, started, opened + 6 h, as_of).
    """
    cur = current_orders(orders)
    flow = F.array(*[F.lit(s) for s in WORKFLOW])
    pos = F.array_position(flow, F.col("status"))
    path = F.when(pos > 0, F.slice(flow, F.lit(1), pos.cast("int"))).otherwise(F.array(F.lit("OPEN"), F.lit("CANCELLED")))
    six_hours = F.timestamp_micros(F.unix_micros("opened_at") + F.lit(6 * MICROS_PER_HOUR))
    stop = F.least(F.coalesce("completed_at", "started_at", six_hours), ts_lit(as_of))
    steps = cur.select(
        "order_id",
        F.col("requester_id").alias("user_id"),
        F.unix_micros("opened_at").alias("_o"),
        F.unix_micros(stop).alias("_s"),
        path.alias("_path"),
    ).select("*", F.posexplode("_path").alias("_i", "to_status"))
    m = F.size("_path")
    span = ((F.col("_s") - F.col("_o")) * F.col("_i")).cast("decimal(38,0)")
    t = F.col("_o") + F.floor(span / F.greatest(m - 1, F.lit(1))).cast("long")
    return steps.select(
        "order_id",
        (F.col("_i") + 1).cast("int").alias("step"),
        F.when(F.col("_i") > 0, F.element_at("_path", F.col("_i"))).alias("from_status"),
        "to_status",
        "user_id",
        F.timestamp_micros(t).alias("created_at"),
    )


def backfill_permit_history(permits: DataFrame, orders: DataFrame) -> DataFrame:
    """Up to four milestone events per current permit, dropping those with no time."""
    o = current_orders(orders).select("order_id", F.col("started_at").alias("_os"), F.col("completed_at").alias("_oc"))
    p = current_permits(permits).join(o, "order_id")
    st = F.col("status")
    def event(step: int, frm, to, user, at):
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(frm).cast("string").alias("from_status"),
            (to if not isinstance(to, str) else F.lit(to)).alias("to_status"),
            F.col(user).alias("user_id"),
            at.alias("at"),
        )

    ev = F.array(
        event(1, None, "REQUESTED", "requester_id", F.col("created_at")),
        event(2, "REQUESTED", F.when(st == "REJECTED", "REJECTED").otherwise("APPROVED"), "approver_id", F.col("decided_at")),
        event(3, "APPROVED", "IN_PROGRESS", "requester_id", F.when(st.isin("IN_PROGRESS", "CLOSED"), F.col("_os"))),
        event(4, "IN_PROGRESS", "CLOSED", "requester_id", F.when(st == "CLOSED", F.col("_oc"))),
    )
    return (
        p.select("permit_id", F.inline(ev))
        .where(F.col("at").isNotNull())
        .select("permit_id", F.col("step").cast("int"), "from_status", "to_status", "user_id", F.col("at").alias("created_at"))
    )


def with_event_ids(events: DataFrame, history: DataFrame, entity: str, entity_col: str, order: list[str]) -> DataFrame:
    """History rows for backfilled events, with fresh consecutive event ids after the largest stored one."""
    last = history.agg(F.coalesce(F.max("event_id"), F.lit(0))).scalar()
    ranked = global_positions(events, [F.col(c) for c in order], name="_rank")
    return ranked.select(
        (last + F.col("_rank")).alias("event_id"),
        F.lit(entity).alias("entity"),
        F.col(entity_col).alias("entity_id"),
        "from_status",
        "to_status",
        "user_id",
        F.lit(None).cast("string").alias("comment"),
        "created_at",
    )


def reconcile_status_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Current orders whose status differs from the last status their audit trail records."""
    ev = history.dropDuplicates().where((F.col("entity") == "ORDER") & ~F.col("to_status").isin(*LOCK_EVENTS))
    last = ev.groupBy(F.col("entity_id").alias("order_id")).agg(
        F.max_by("to_status", F.struct("created_at", "event_id")).alias("history_status"),
        F.count(F.lit(1)).alias("events"),
    )
    return (
        current_orders(orders)
        .select("order_id", "status")
        .join(last, "order_id", "left")
        .where(~F.col("status").eqNullSafe(F.col("history_status")))
        .select("order_id", "status", "history_status", F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    )


def format_number(prefix: str, year, n, width: int):
    """``PREFIX-YYYY-000123``: zero-padded to at least ``width`` digits, never cut."""
    digits = n.cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.concat(F.lit(prefix + "-"), year.cast("string"), F.lit("-"), padded)


def last_number(existing: DataFrame, prefix: str) -> DataFrame:
    """Largest id and largest trailing number among stored rows with ``prefix``."""
    tail = F.expr("try_cast(substring_index(number, '-', -1) as bigint)")
    return existing.agg(
        F.coalesce(F.max(existing.columns[0]), F.lit(0)).alias("_last_id"),
        F.coalesce(F.max(F.when(F.col("number").startswith(prefix + "-"), tail)), F.lit(0)).alias("_last_no"),
    )


def assign_numbers(new_rows: DataFrame, existing: DataFrame, prefix: str = "WO", width: int = 6,
                   id_col: str = "order_id", order: str = "seq") -> DataFrame:
    """Consecutive ids and numbers continuing the stored sequences, in ``order`` order.

    ``existing`` has the id column first and a ``number`` column.  Ranks come
    from a distributed global numbering, so no single task sees every row.
    """
    ranked = global_positions(new_rows, [F.col(order)], name="_rank")
    base = last_number(existing, prefix)
    last_id, last_no = base.select("_last_id").scalar(), base.select("_last_no").scalar()
    return ranked.select(
        "*",
        (last_id + F.col("_rank")).alias(id_col),
        format_number(prefix, F.year(utc_day("ts")), last_no + F.col("_rank"), width).alias("number"),
    ).drop("_rank")


def permit_board(listed: DataFrame, finished_limit: int = 12) -> DataFrame:
    """Permits in four lanes, each ordered its own way; the finished lane keeps the newest few.

    The input is an already limited permit list, so each lane is small.
    """
    epoch = F.timestamp_seconds(F.lit(0))
    st = F.col("status")
    lane = (
        F.when(st == "REQUESTED", "requested")
        .when(st == "APPROVED", "approved")
        .when(st == "IN_PROGRESS", "in_progress")
        .when(st.isin("CLOSED", "REJECTED", "CANCELLED"), "finished")
    )
    decided = F.coalesce(F.col("decided_at"), F.col("created_at"), epoch)
    key = (
        F.when(F.col("lane") == "requested", F.coalesce(F.col("created_at"), epoch))
        .when(F.col("lane") == "approved", decided)
        .when(F.col("lane") == "in_progress", F.coalesce(F.col("valid_to"), epoch))
        .otherwise(decided)
    )
    signed = F.when(F.col("lane") == "finished", -F.unix_micros(F.col("_k"))).otherwise(F.unix_micros(F.col("_k")))
    w = Window.partitionBy("lane").orderBy(F.col("_sk"), F.col("permit_id"))
    return (
        listed.withColumn("lane", lane)
        .where(F.col("lane").isNotNull())
        .withColumn("_k", key)
        .withColumn("_sk", signed)
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where((F.col("lane") != "finished") | (F.col("position") <= finished_limit))
        .select("permit_id", "lane", "position", "status")
    )
