"""Jobs that tidy the backlog and store what they change.

New versions of orders and permits, and new audit events, are appended to
tables under ``root``; rows stored before stay as they are, and readers take
each id's highest version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators import backlog
from plantpulse.plans.store import TableStore
from plantpulse.sources import schemas


def _append(rows: DataFrame, root: str, table: str) -> None:
    rows.select(*schemas.OPERATIONAL[table].fieldNames()).write.mode("append").parquet(f"{root}/{table}")


def _changes(rows: DataFrame, entity: str, key: str) -> DataFrame:
    return rows.select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "order_id", F.col("before").alias("from_status"),
                       F.col("status").alias("to_status"), F.col("updated_at").alias("created_at"))


def plan_open_orders(orders: DataFrame, users: DataFrame, history: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Plans all open orders and returns them as they stand afterwards."""
    result = TableStore(orders.sparkSession, root).write("planned", backlog.planned_orders(orders, users, as_of))
    planned = result.where("status = 'PLANNED'").withColumn("before", F.lit("OPEN"))
    _append(planned, root, "work_orders")
    _append(backlog.status_events(_changes(planned, "ORDER", "order_id"), history), root, "status_history")
    return result.select("order_id", "site", "status", "version", "newly_assigned", "assignee_id")


def merge_duplicate_orders(orders: DataFrame, permits: DataFrame, history: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Cancels duplicates in the backlog with their pending permits and returns every order that had one."""
    store = TableStore(orders.sparkSession, root)
    merged = store.write("merged", backlog.merged_duplicates(orders, as_of))
    gone = merged.where("action = 'cancel'")
    withdrawn = store.write("withdrawn", backlog.cancelled_permits(permits, gone, as_of))
    _append(merged.where("changed"), root, "work_orders")
    _append(withdrawn, root, "permits")
    events = _changes(gone, "ORDER", "order_id").unionByName(_changes(withdrawn, "PERMIT", "permit_id"))
    _append(backlog.status_events(events, history), root, "status_history")
    counts = withdrawn.groupBy("order_id").agg(F.count(F.lit(1)).alias("cancelled_permits"))
    return merged.join(counts, "order_id", "left").select(
        "order_id", "kept_order_id", "action", "priority", F.coalesce("cancelled_permits", F.lit(0)).alias("cancelled_permits"))
