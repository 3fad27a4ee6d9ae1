"""Keeping the backlog in order: planning new orders with an even load, and merging duplicates.

Both return whole rows as they stand after the run; ``plans/backlog.py`` stores
the changed ones and their audit events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import position_in, ts_lit
from plantpulse.functions.ordering import global_positions, positions_within
from plantpulse.functions.vocab import CLOSED_ORDER, ORDER_STATUSES, is_open_order
from plantpulse.sources import schemas
from plantpulse.sources.tables import current_orders, current_permits

IN_BACKLOG = tuple(s for s in ORDER_STATUSES if s not in CLOSED_ORDER)


def even_shares(technicians: DataFrame, wanted: DataFrame) -> DataFrame:
    """How many of their site's new orders each of ``technicians`` gets, so that loads end as even as they can.

    ``technicians`` has ``site``, ``user_id`` and ``load``; ``wanted`` has the
    number of orders ``n`` of each site.  The least loaded are raised to one
    common level, like water filling a vessel, and the rest goes one each.
    """
    site = Window.partitionBy("site")
    upto = site.orderBy("load", "user_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = technicians.join(wanted, "site").withColumns({"rank": F.count(F.lit(1)).over(upto), "below": F.sum("load").over(upto)})
    # Orders that it takes to raise all up to this one to this one's load.
    ranked = ranked.withColumn("filled", F.col("rank") * F.col("load") - F.col("below") <= F.col("n"))
    ranked = ranked.withColumns({"sharing": F.count_if("filled").over(site), "volume": F.col("n") + F.sum(F.when(F.col("filled"), F.col("load"))).over(site)})
    share = F.expr("volume div sharing - load + if(rank <= volume % sharing, 1, 0)")
    return ranked.where("filled").select("site", "user_id", "rank", share.alias("share")).where("share > 0")


def planned_orders(orders: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Every order with status OPEN after planning: given a technician of its site if it has no assignee, and moved on.

    Orders of sites without an active technician stay open unless they have an
    assignee.  ``newly_assigned`` tells who got an assignee in this run.
    """
    now = current_orders(orders)
    load = now.where(is_open_order()).groupBy(F.col("assignee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("load"))
    technicians = users.where("active and role = 'TECHNICIAN' and site is not null").select("site", "user_id").distinct().join(load, "user_id", "left").fillna(0, ["load"])
    fresh = now.where("status = 'OPEN'")
    waiting = fresh.where("assignee_id is null").join(technicians.select("site").distinct(), "site", "left_semi").select("site", "order_id")
    shares = even_shares(technicians, waiting.groupBy("site").agg(F.count(F.lit(1)).alias("n")))
    until = F.sum("share").over(Window.partitionBy("site").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    places = shares.withColumn("until", until).select(
        "site", F.col("user_id").alias("_given"), F.explode(F.sequence(F.col("until") - F.col("share") + 1, F.col("until"))).alias("position"))
    given = positions_within(waiting, ["site"], [F.col("order_id")]).join(places, ["site", "position"]).select("order_id", "_given")
    after = fresh.join(given, "order_id", "left").withColumn("newly_assigned", F.col("_given").isNotNull()).withColumn("assignee_id", F.coalesce("assignee_id", "_given"))
    planned = F.col("assignee_id").isNotNull()
    return after.drop("_given").withColumns({
        "status": F.when(planned, "PLANNED").otherwise("OPEN"), "version": F.col("version") + planned.cast("int"),
        "updated_at": F.when(planned, ts_lit(as_of)).otherwise(F.col("updated_at"))})


def merged_duplicates(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Every backlog order that reports the same work as another one, after all but the most advanced were cancelled.

    Orders agree in asset, kind and title, whatever the title's case and white
    space; one that lacks any of the three agrees with none.  ``action`` is
    keep, stay (already in progress) or cancel; ``before`` is the earlier status.
    """
    title = F.trim(F.regexp_replace(F.lower("title"), "[ \t\r\n]+", " "))
    now = current_orders(orders).where(F.col("status").isin(*IN_BACKLOG)).withColumn("_title", title)
    same = ["asset_id", "kind", "_title"]
    furthest = F.struct(-position_in("status", IN_BACKLOG), "order_id")
    # One row for each set: a set of very many copies is combined before the shuffle.
    sets = now.groupBy(*same).agg(F.count(F.lit(1)).alias("_n"), F.min_by("order_id", furthest).alias("kept_order_id"), F.min("priority").alias("_urgent")).where("_n > 1")
    found = now.join(sets, same).withColumn("before", F.col("status"))
    action = F.when(F.col("order_id") == F.col("kept_order_id"), "keep").when(F.col("status") == "IN_PROGRESS", "stay").otherwise("cancel")
    found = found.withColumn("action", action)
    raised = (F.col("action") == "keep") & ~F.col("priority").eqNullSafe(F.col("_urgent"))
    found = found.withColumn("changed", raised | (F.col("action") == "cancel"))
    return found.withColumns({
        "priority": F.when(raised, F.col("_urgent")).otherwise(F.col("priority")),
        "status": F.when(F.col("action") == "cancel", "CANCELLED").otherwise(F.col("status")),
        "version": F.col("version") + F.col("changed").cast("int"),
        "updated_at": F.when(F.col("changed"), ts_lit(as_of)).otherwise(F.col("updated_at"))}).drop("_title", "_n", "_urgent")


def cancelled_permits(permits: DataFrame, cancelled: DataFrame, as_of: datetime) -> DataFrame:
    """The pending permits of ``cancelled`` orders, now cancelled too, with their earlier status in ``before``."""
    pending = current_permits(permits).where("status in ('REQUESTED', 'APPROVED')").join(cancelled.select("order_id"), "order_id", "left_semi")
    return pending.withColumns({"before": F.col("status"), "status": F.lit("CANCELLED"), "version": F.col("version") + 1, "updated_at": ts_lit(as_of)})


def status_events(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Audit events of ``changes`` (``entity``, ``entity_id``, ``order_id``, ``from_status``, ``to_status``, ``created_at``).

    Ids go on after the largest one in ``history``; permits come before their order.
    """
    last = history.agg(F.coalesce(F.max("event_id"), F.lit(0))).scalar()
    numbered = global_positions(changes, [F.col("order_id"), F.desc("entity"), F.col("entity_id")], name="_rank")
    known = {"event_id": last + F.col("_rank"), "user_id": F.lit(None), "comment": F.lit(None)}
    return numbered.select(*[known.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.STATUS_HISTORY.fields])
