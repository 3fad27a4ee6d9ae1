"""One turn of the maintenance loop: score the assets, open orders for those at risk, and score again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.columns import ts_lit, utc_day
from plantpulse.functions.ordering import global_positions
from plantpulse.operators.views import predictive_orders
from plantpulse.operators.workflow import apply_commands
from plantpulse.plans.refresh import refresh_pass
from plantpulse.plans.store import TableStore
from plantpulse.sources import schemas


def creation_commands(wanted: DataFrame, at: datetime) -> DataFrame:
    """``wanted`` predictive orders as commands that open them at ``at``, in order of their assets."""
    given = {"asset_id", "kind", "priority", "title", "origin"}
    payload = F.struct(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.COMMAND_PAYLOAD.fields])
    known = {"seq": F.col("seq"), "ts": ts_lit(at), "action": F.lit("CREATE_ORDER"), "user_id": F.col("requester_id"), "payload": payload}
    columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.COMMANDS.fields]
    return global_positions(wanted, [F.col("asset_id")], name="seq").select(*columns)


def maintenance_loop(readings: DataFrame, assets: DataFrame, orders: DataFrame, users: DataFrame, store: TableStore,
                     serving: TableStore | None, as_of: datetime) -> DataFrame:
    """Refreshes the derived tables, opens a predictive order for each asset at risk, and refreshes them again.

    Orders and history events are kept in ``store``.  Returns each site's high-risk assets, orders opened, backlog before and after,
    and mean health.  An asset with an open order gets another one.
    """
    today = lambda report: report.tables["site_kpis"].where(F.col("day") == utc_day(ts_lit(as_of)))
    first = refresh_pass(readings, assets, orders, store, serving, as_of)
    before = today(first).select("site", "high_risk_assets", F.col("backlog").alias("backlog_before"))
    commands = creation_commands(predictive_orders(first.tables["asset_health"], users), as_of)
    empty = lambda schema: store.spark.createDataFrame([], schema)
    history = store.current("status_history", schemas.STATUS_HISTORY)
    done = apply_commands(commands, assets, users, orders, empty(schemas.PERMITS), empty(schemas.LOCKOUTS), history)
    opened = store.write("outcomes", done.outcomes).where("accepted").groupBy("site").agg(F.count(F.lit(1)).alias("orders_opened"))
    store.write("status_history", done.history)
    second = refresh_pass(readings, assets, store.write("work_orders", done.orders), store, serving, as_of)
    after = today(second).select("site", F.col("backlog").alias("backlog_after"), "mean_health")
    return before.join(opened, "site", "left").join(after, "site").select(
        "site", "high_risk_assets", F.coalesce("orders_opened", F.lit(0)).alias("orders_opened"), "backlog_before", "backlog_after", "mean_health")
