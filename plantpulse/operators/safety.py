"""Safety views: permits about to expire, the padlock audit trail, machines that ran while locked, and work outside permits.

All read the tables as they are; those that need a moment report on a pinned
``as_of``.  None changes any state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, rounded_hours_between, ts_lit
from plantpulse.functions.ordering import positions_within
from plantpulse.functions.vocab import ACTIVE_PERMIT
from plantpulse.operators.views import open_locks
from plantpulse.sources.tables import current_orders, current_permits, distinct_readings

TRAIL_SLICE = 100_000  # uses of one padlock handled by one task when carrying the running maximum


def permit_expiry_watch(permits: DataFrame, orders: DataFrame, lockouts: DataFrame, as_of: datetime,
                        hours: int = 12) -> DataFrame:
    """Approved or in-progress permits whose validity ends before ``as_of`` + ``hours``.

    Permits already past their end are kept (``expired``) because they are the
    most urgent to close or renew.  ``hours_left`` is negative for them.  The
    result is sorted by site, then by the end of validity.
    """
    now = ts_lit(as_of)
    horizon = now + F.make_dt_interval(F.lit(0), F.lit(hours))
    active = current_permits(permits).where(
        F.coalesce(F.col("status").isin(*ACTIVE_PERMIT), F.lit(False)) & (F.col("valid_to") < horizon)
    )
    o = current_orders(orders).select("order_id", F.col("number").alias("order_number"), "asset_id", "site")
    return (
        active.join(o, "order_id", "left")
        .join(open_locks(lockouts), "permit_id", "left")
        .select(
            "site",
            "permit_id",
            "number",
            "order_id",
            "order_number",
            "asset_id",
            "kind",
            "status",
            "valid_to",
            rounded_hours_between(now, F.col("valid_to")).alias("hours_left"),
            (F.col("valid_to") < now).alias("expired"),
            F.coalesce(F.col("requires_lockout"), F.lit(False)).alias("requires_lockout"),
            F.coalesce(F.col("open_locks"), F.lit(0)).cast("long").alias("open_locks"),
        )
        .orderBy(F.asc_nulls_last("site"), "valid_to", "permit_id")
    )


def padlock_trail(lockouts: DataFrame, permits: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Every use of every padlock in application order, with overlapping uses flagged.

    A use overlaps when it was applied before some earlier use of the same
    padlock had been removed (a padlock still on never ends).  Uses with no
    application time cannot be placed; their flag is null and they do not mark
    later uses.

    The running "latest end so far" is carried without a per-padlock window
    over all uses: uses are numbered by a distributed sort, cut into slices of
    ``TRAIL_SLICE``, the maximum end of each slice is carried forward over the
    (few) slices of a padlock, and each slice finishes the scan inside one task.
    """
    uses = lockouts.dropDuplicates()
    end = F.when(F.col("applied_at").isNotNull(), F.coalesce(F.col("removed_at"), F.lit("9999-12-31").cast("timestamp")))
    pos = positions_within(uses, ["padlock"], [F.col("applied_at"), F.col("lockout_id")], name="position")
    sliced = pos.withColumn("_slice", F.floor((F.col("position") - 1) / TRAIL_SLICE)).withColumn("_end", end)

    per_slice = sliced.groupBy("padlock", "_slice").agg(F.max("_end").alias("_slice_end"))
    carried = per_slice.select(
        F.col("padlock").alias("_p"),
        F.col("_slice").alias("_s"),
        F.max("_slice_end").over(
            Window.partitionBy("padlock").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    within = Window.partitionBy("padlock", "_slice").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        sliced.join(carried, sliced["padlock"].eqNullSafe(carried["_p"]) & (sliced["_slice"] == carried["_s"]), "left")
        .withColumn("_before", F.greatest(F.col("_carry"), F.max("_end").over(within)))
    )
    order_of = current_permits(permits).select("permit_id", "order_id")
    names = users.select("user_id", "name").dropDuplicates(["user_id"])
    applier = names.select(F.col("user_id").alias("applied_by"), F.col("name").alias("applied_by_name"))
    remover = names.select(F.col("user_id").alias("removed_by"), F.col("name").alias("removed_by_name"))
    held_until = F.coalesce(F.col("removed_at"), ts_lit(as_of))
    return (
        scanned.join(order_of, "permit_id", "left")
        .join(applier, "applied_by", "left")
        .join(remover, "removed_by", "left")
        .select(
            "padlock",
            F.col("position").cast("int").alias("position"),
            "lockout_id",
            "permit_id",
            "order_id",
            "isolation_point",
            "energy_kind",
            "applied_by_name",
            "applied_at",
            "removed_by_name",
            "removed_at",
            F.col("removed_at").isNull().alias("still_on"),
            rounded_hours_between(F.col("applied_at"), held_until).alias("held_hours"),
            F.when(F.col("applied_at").isNotNull(), F.coalesce(F.col("applied_at") < F.col("_before"), F.lit(False)))
            .alias("overlaps_earlier"),
        )
    )


def running_while_locked(lockouts: DataFrame, permits: DataFrame, orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Electrical padlocks under which the locked asset drew current, with the readings that show it.

    Days that a padlock covers whole use the day's totals; single readings are
    compared for its first and last day only.
    """
    runs = F.coalesce((F.col("current") > 0) & (F.col("current") < float("inf")), F.lit(False))
    day = lambda at: F.floor(at / F.lit(MICROS_PER_DAY))
    rows = distinct_readings(readings).select("asset_id", F.unix_micros("ts").alias("at"), F.when(runs, F.col("current")).alias("amps")).where(
        "at is not null").withColumn("day", day(F.col("at")))
    first, last = (readings.agg(F.unix_micros(f("ts"))).scalar() for f in (F.min, F.max))
    locks = (
        lockouts.dropDuplicates().where("energy_kind = 'ELECTRICAL' and applied_at is not null")
        .join(current_permits(permits).select("permit_id", "order_id"), "permit_id")
        .join(current_orders(orders).select("order_id", "asset_id"), "order_id")
        # Time before the first reading and after the last one has nothing to show.
        .withColumn("start", F.greatest(F.unix_micros("applied_at"), first))
        .withColumn("end", F.least(F.unix_micros("removed_at"), last + 1)).where("start < end")
        .select("lockout_id", "order_id", "asset_id", "start", "end")
    )
    days = locks.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1))))
    whole = (F.col("start") <= F.col("day") * MICROS_PER_DAY) & (F.col("end") >= (F.col("day") + 1) * MICROS_PER_DAY)
    ran = F.when(F.col("amps").isNotNull(), F.col("at"))
    totals = [F.count(F.lit(1)).alias("readings"), F.count("amps").alias("running"), F.min(ran).alias("first"), F.max(ran).alias("last"), F.max("amps").alias("amps")]
    by_lock = ["lockout_id", "order_id", "asset_id"]
    full = days.where(whole).join(rows.groupBy("asset_id", "day").agg(*totals), ["asset_id", "day"])
    edges = days.where(~whole).join(rows, ["asset_id", "day"]).where("at >= start and at < end").groupBy(*by_lock, "day").agg(*totals)
    return full.select(*edges.columns).unionByName(edges).groupBy(*by_lock).agg(
        F.sum("readings").alias("readings"), F.sum("running").alias("running"), F.timestamp_micros(F.min("first")).alias("first_running_at"),
        F.timestamp_micros(F.max("last")).alias("last_running_at"), F.max("amps").alias("max_current")).where("running > 0")


def work_outside_permit(orders: DataFrame, permits: DataFrame, as_of: datetime) -> DataFrame:
    """Orders worked on at moments that no started permit of theirs was valid for, with the uncovered hours.

    Permits that overlap cover their common time once.
    """
    done = F.when(F.col("status") == "COMPLETED", F.col("completed_at")).when(F.col("status") == "IN_PROGRESS", ts_lit(as_of))
    work = current_orders(orders).select("order_id", "site", "asset_id", F.unix_micros("started_at").alias("start"), F.unix_micros(done).alias("end")).where("start < end")
    valid = current_permits(permits).where("status in ('IN_PROGRESS', 'CLOSED') and valid_from < valid_to").select(
        "order_id", F.unix_micros("valid_from").alias("valid_from"), F.unix_micros("valid_to").alias("valid_to"))
    # The end of the work stands as one more, empty interval, so that the time after the last permit is a gap like any other.
    interval = lambda start, end: F.struct(start.alias("from"), end.alias("to"))
    end = F.col("end")
    covered = F.when((F.col("valid_from") < end) & (F.col("valid_to") > F.col("start")), interval(F.greatest("valid_from", "start"), F.least("valid_to", end)))
    pieces = work.join(valid, "order_id", "left").select(*work.columns, F.explode(F.array(covered, interval(end, end))).alias("piece")).where("piece is not null")
    earlier = Window.partitionBy("order_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    gaps = pieces.withColumn("reached", F.coalesce(F.max("piece.to").over(earlier), "start")).withColumn("gap", F.greatest(F.lit(0), F.col("piece.from") - F.col("reached")))
    hour = float(MICROS_PER_HOUR)
    return gaps.where("gap > 0").groupBy("order_id", "site", "asset_id", ((end - F.col("start")) / hour).alias("work_hours")).agg(
        (F.sum("gap") / hour).alias("uncovered_hours"), F.timestamp_micros(F.min("reached")).alias("uncovered_from"))
