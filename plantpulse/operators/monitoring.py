"""Long-run monitoring: waiting work, real downtime, faulty sensors and spells of abnormal signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, exact, ts_lit, utc_day
from plantpulse.functions.vocab import CLOSED_ORDER, SIGNALS, Signal
from plantpulse.operators.health import BASELINE_GAP, signal_deviations
from plantpulse.sources.tables import current_orders, distinct_readings, not_in, registry_ids

#: What a sensor reports when it can't measure.
ERROR_CODE = -9999.0
#: Width of the windows in which abnormal signals are looked for.
SLOT_MICROS = 6 * MICROS_PER_HOUR
#: Deviation, in units of the signal's sensitivity, from which a window is abnormal.
OFF_FROM = 0.15


def usable(signal: str) -> Column:
    """Whether a value is a measurement: finite and not the error code."""
    value = F.col(signal)
    return F.coalesce((F.abs(value) < float("inf")) & (value != ERROR_CODE), F.lit(False))


def time_in_status(history: DataFrame, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Finished and unfinished stays of orders in each open status, by the order's current site.

    An event starts a stay in its new status and ends the one before.
    """
    events = history.where((F.col("entity") == "ORDER") & (F.col("created_at") <= ts_lit(as_of))).dropDuplicates()
    of_order = Window.partitionBy("entity_id").orderBy("created_at", "event_id")
    at = F.unix_micros("created_at")
    stays = events.select("entity_id", F.col("to_status").alias("status"), at.alias("start"), F.lead(at).over(of_order).alias("end"))
    sites = current_orders(orders).select("order_id", "site")
    length, wait = F.col("end") - F.col("start"), F.unix_micros(ts_lit(as_of)) - F.col("start")
    hour = float(MICROS_PER_HOUR)
    return (
        stays.where(not_in(F.col("status"), CLOSED_ORDER)).join(sites, F.col("entity_id") == F.col("order_id"))
        .groupBy("site", "status").agg(
            F.count("end").alias("finished"), (F.try_divide(F.sum(length), F.count("end")) / hour).alias("mean_hours"),
            (F.max(length) / hour).alias("max_hours"), F.count_if(F.col("end").isNull()).alias("waiting"),
            (F.max(F.when(F.col("end").isNull(), wait)) / hour).alias("longest_wait_hours"))
    )


def downtime_calendar(orders: DataFrame) -> DataFrame:
    """Hours of each UTC day in which an asset was down, overlapping outages counted once.

    The outage of a completed order ends at its completion.
    """
    end = F.unix_micros("completed_at")
    outages = current_orders(orders).where((F.col("status") == "COMPLETED") & (F.col("downtime_hours") > 0)).select(
        "asset_id", (end - (F.col("downtime_hours") * MICROS_PER_HOUR).cast("long")).alias("start"), end.alias("end")).where("end is not null")
    day = lambda at: F.floor(at / F.lit(MICROS_PER_DAY))
    parts = outages.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1)))).select(
        "asset_id", "day", F.greatest("start", F.col("day") * MICROS_PER_DAY).alias("start"),
        F.least("end", (F.col("day") + 1) * MICROS_PER_DAY).alias("end"))
    earlier = Window.partitionBy("asset_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # Each outage adds what lies beyond the latest end so far; greatest() skips the first one's null.
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(earlier)))
    return parts.withColumn("added", added).groupBy("asset_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        (F.sum("added") / float(MICROS_PER_HOUR)).alias("down_hours"), F.count(F.lit(1)).alias("orders"))


def sensor_faults(readings: DataFrame, assets: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """Missing, failing and stuck sensors, and the longest silence of each, for every registered asset and signal.

    Gaps are measured within each day and then between days, so that an asset
    with very many readings is spread over many tasks.
    """
    ids = registry_ids(assets)
    rows = distinct_readings(readings.join(ids, "asset_id", "left_semi")).withColumn("day", utc_day("ts")).withColumn("at", F.unix_micros("ts"))
    before = Window.partitionBy("asset_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"gap_{s.name}": F.when(usable(s.name), F.col("at") - F.last(F.when(usable(s.name), F.col("at")), True).over(before)) for s in signals})

    def facts(s: Signal) -> Column:
        good = usable(s.name)
        value, at = F.when(good, F.col(s.name)), F.when(good, F.col("at"))
        return F.struct(
            F.lit(s.name).alias("signal"), F.count(F.lit(1)).alias("readings"), F.count_if(F.col(s.name).isNull()).alias("missing"),
            F.count_if(F.col(s.name).isNotNull() & ~good).alias("errors"), F.count(value).alias("good"), F.min(value).alias("low"),
            F.max(value).alias("high"), F.min(at).alias("first"), F.max(at).alias("last"), F.max(f"gap_{s.name}").alias("gap"))

    days = rows.groupBy("asset_id", "day").agg(F.array(*map(facts, signals)).alias("facts")).select("asset_id", "day", F.inline("facts"))
    past = Window.partitionBy("asset_id", "signal").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("gap", F.greatest("gap", F.col("first") - F.max("last").over(past)))
    found = days.groupBy("asset_id", "signal").agg(
        *[F.sum(c).alias(c) for c in ("readings", "missing", "errors")],
        ((F.sum("good") >= 2) & (F.min("low") == F.max("high"))).alias("stuck"),
        F.timestamp_micros(F.max("last")).alias("last_value_at"), (F.max("gap") / float(MICROS_PER_HOUR)).alias("longest_gap_hours"))
    scorable = signal_deviations(readings, assets, signals).where("deviation is not null").select("asset_id", "signal", F.lit(True).alias("scorable"))
    every = ids.withColumn("signal", F.explode(F.array(*[F.lit(s.name) for s in signals])))
    return every.join(found, ["asset_id", "signal"], "left").join(scorable, ["asset_id", "signal"], "left").fillna(
        0, ["readings", "missing", "errors"]).fillna(False, ["stuck", "scorable"])


def deviation_episodes(readings: DataFrame, assets: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """Longest unbroken runs of six-hour windows in which a signal's mean was far from its baseline.

    Windows without a usable value neither end nor extend a run.
    """
    known = readings.join(registry_ids(assets), "asset_id", "left_semi")
    ends = known.groupBy("asset_id").agg((F.unix_micros(F.max("ts")) - int(BASELINE_GAP.total_seconds() * 1e6)).alias("cut"))
    rows = distinct_readings(known).join(ends, "asset_id").withColumn("at", F.unix_micros("ts"))
    old = F.col("at") < F.col("cut")

    def sums(s: Signal) -> Column:
        value = F.when(usable(s.name), exact(s.name))
        return F.struct(F.lit(s.name).alias("signal"), F.lit(s.sensitivity).alias("sensitivity"), F.sum(value).alias("total"), F.count(value).alias("n"),
                        F.sum(F.when(old, value)).alias("old_total"), F.count(F.when(old, value)).alias("old_n"))

    slots = rows.groupBy("asset_id", F.floor(F.col("at") / F.lit(SLOT_MICROS)).alias("slot")).agg(F.array(*map(sums, signals)).alias("s"))
    slots = slots.select("asset_id", "slot", F.inline("s")).where("n > 0")
    # A series has four windows a day at most.
    series = Window.partitionBy("asset_id", "signal")
    so_far = series.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    baseline = F.try_divide(F.sum("old_total").over(series).cast("double"), F.sum("old_n").over(series))
    off = F.coalesce(F.abs(F.col("deviation")) / F.col("sensitivity") >= OFF_FROM, F.lit(False))
    marked = (
        slots.withColumn("deviation", F.try_divide(F.col("total").cast("double") / F.col("n"), baseline) - 1)
        .withColumn("off", off).withColumn("run", F.count_if(~F.col("off")).over(so_far)).withColumn("newest", F.max("slot").over(series))
    )
    start = lambda slot: F.timestamp_micros(slot * SLOT_MICROS)
    return marked.where("off").groupBy("asset_id", "signal", "run").agg(
        start(F.min("slot")).alias("started_at"), start(F.max("slot") + 1).alias("ended_at"), F.count(F.lit(1)).alias("windows"),
        F.max_by("deviation", F.struct(F.abs("deviation"), "deviation")).alias("peak_deviation"),
        (F.max("slot") == F.max("newest")).alias("ongoing")).drop("run")
