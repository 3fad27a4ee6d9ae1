"""How assets fail, drift and recover.

Survival of failure-free runs, signals on their way to a critical level, the
effect of repairs, and what followed each risk class.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, exact, exact_mean, ts_lit, utc_day
from plantpulse.functions.vocab import SIGNALS, Signal
from plantpulse.operators.health import BASELINE_GAP
from plantpulse.operators.monitoring import OFF_FROM, SLOT_MICROS, usable
from plantpulse.sources.tables import current_orders, distinct_readings, registry_ids

#: Days whose means give a signal's trend, the fewest of them that do, and how far ahead it is drawn.
TREND_DAYS, TREND_LEAST, TREND_AHEAD = 10, 3, 30
#: Hours before an order was opened, and after it was completed, that show a repair's effect.
REPAIR_HOURS = 6


def failures(orders: DataFrame) -> DataFrame:
    """Current corrective orders: each tells of a failure at ``opened_at``."""
    return current_orders(orders).where("kind = 'CORRECTIVE'").select("asset_id", "opened_at")


def failure_free_time(orders: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Kaplan-Meier survival of the runs between failures, by asset kind and whole days of length.

    The run after an asset's last failure is unfinished at ``as_of``: it counts
    as at risk up to its length and never as failed.
    """
    at = F.unix_micros("opened_at")
    moments = failures(orders).where(F.col("opened_at") < ts_lit(as_of)).select("asset_id", at.alias("at")).distinct()
    # All runs that end on the day they began have length 0, so one row a day tells all of an asset's runs.
    days = moments.groupBy("asset_id", F.floor(F.col("at") / F.lit(MICROS_PER_DAY)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    days = days.withColumn("next", F.lead("first").over(Window.partitionBy("asset_id").orderBy("day")))
    length = F.floor((F.coalesce("next", F.unix_micros(ts_lit(as_of))) - F.col("last")) / F.lit(MICROS_PER_DAY))
    run = lambda days, runs, failed: F.struct(days.cast("int").alias("days"), runs.cast("long").alias("runs"), failed.cast("long").alias("failed"))
    within = F.col("n") - 1
    runs = days.select("asset_id", F.inline(F.array(run(F.lit(0), within, within), run(length, F.lit(1), F.col("next").isNotNull()))))
    kinds = assets.groupBy("asset_id").agg(F.min(F.upper("kind")).alias("kind"))
    lengths = runs.join(kinds, "asset_id").groupBy("kind", "days").agg(F.sum("runs").alias("runs"), F.sum("failed").alias("failed"))
    by_kind = Window.partitionBy("kind")
    longer = by_kind.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = by_kind.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        lengths.withColumn("at_risk", F.sum("runs").over(longer))
        .withColumn("survival", F.product(1 - F.col("failed") / F.col("at_risk")).over(shorter))
        .where("failed > 0").select("kind", "days", "at_risk", "failed", "survival")
    )


def signal_days(readings: DataFrame, assets: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """Sums and counts of the usable values of each registered asset, signal and UTC day.

    ``old_total`` and ``old_n`` cover the values that are old enough for the asset's baseline.
    """
    known = readings.join(registry_ids(assets), "asset_id", "left_semi")
    ends = known.groupBy("asset_id").agg(F.max("ts").alias("_end"))
    old = F.unix_micros("ts") < F.unix_micros("_end") - int(BASELINE_GAP.total_seconds() * 1e6)

    def sums(s: Signal) -> Column:
        value = F.when(usable(s.name), exact(s.name))
        return F.struct(F.lit(s.name).alias("signal"), F.lit(s.sensitivity).alias("sensitivity"), F.sum(value).alias("total"), F.count(value).alias("n"),
                        F.sum(F.when(old, value)).alias("old_total"), F.count(F.when(old, value)).alias("old_n"))

    days = distinct_readings(known).join(ends, "asset_id").groupBy("asset_id", utc_day("ts").alias("day")).agg(
        utc_day(F.max("_end")).alias("last_day"), F.array(*map(sums, signals)).alias("s"))
    return days.select("asset_id", "day", "last_day", F.inline("s"))


def baseline() -> Column:
    """Mean of the old values over rows of ``signal_days``."""
    return F.try_divide(F.sum("old_total").cast("double"), F.sum("old_n"))


def drift_forecast(readings: DataFrame, assets: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """Where each signal will be in 30 days if it keeps drifting as in the last ten, and when it turns critical.

    A straight line is fitted to the daily means.  A signal is critical when it
    is away from its baseline by its sensitivity or more.
    """
    x = F.datediff("day", "last_day")
    mean = F.when((x > -TREND_DAYS) & (F.col("n") > 0), F.col("total").cast("double") / F.col("n"))
    lines = signal_days(readings, assets, signals).groupBy("asset_id", "signal", "sensitivity").agg(
        baseline().alias("baseline"), F.count(mean).alias("points"),
        F.regr_slope(mean, x).alias("slope"), F.regr_intercept(mean, x).alias("level"))
    margin = F.col("sensitivity") * F.abs("baseline")
    high, low = F.col("baseline") + margin, F.col("baseline") - margin
    ahead = F.when((F.col("level") >= high) | (F.col("level") <= low), 0.0).otherwise(
        F.try_divide(F.when(F.col("slope") > 0, high).otherwise(low) - F.col("level"), F.col("slope")))
    return lines.where((F.col("points") >= TREND_LEAST) & (F.col("baseline") != 0)).select(
        "asset_id", "signal", "level", (F.col("level") + TREND_AHEAD * F.col("slope")).alias("level_in_30_days"),
        F.when(ahead <= TREND_AHEAD, ahead).alias("days_to_critical"))


def repair_effect(orders: DataFrame, readings: DataFrame, assets: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """Whether each signal was off before a corrective order was opened, and after it was completed.

    Readings meet the hours around a repair by asset and six-hour slot, so an
    asset with very many of both is spread over many tasks.
    """
    repairs = current_orders(orders).where("kind = 'CORRECTIVE' and status = 'COMPLETED' and completed_at is not null").join(
        registry_ids(assets), "asset_id", "left_semi").select("order_id", "asset_id", "opened_at", "completed_at")
    span = REPAIR_HOURS * MICROS_PER_HOUR
    window = lambda after, start: F.struct(F.lit(after).alias("after"), start.alias("start"), (start + span).alias("end"))
    windows = repairs.select("order_id", "asset_id", F.inline(F.array(
        window(False, F.unix_micros("opened_at") - span), window(True, F.unix_micros("completed_at"))))).where("start is not null")
    slot = lambda at: F.floor(at / F.lit(SLOT_MICROS))
    windows = windows.withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("end") - 1))))
    rows = readings.withColumn("at", F.unix_micros("ts")).withColumn("slot", slot(F.col("at")))
    rows = distinct_readings(rows.join(windows.select("asset_id", "slot").distinct(), ["asset_id", "slot"], "left_semi"))
    mean = lambda s, side: exact_mean(F.when(side & usable(s.name), F.col(s.name))).cast("double")
    means = windows.join(rows, ["asset_id", "slot"]).where("at >= start and at < end").groupBy("order_id").agg(*[
        F.struct(mean(s, ~F.col("after")).alias("before"), mean(s, F.col("after")).alias("after")).alias(s.name) for s in signals])
    each = F.inline(F.array(*[F.struct(
        F.lit(s.name).alias("signal"), F.lit(s.sensitivity).alias("sensitivity"), F.col(f"{s.name}.before"), F.col(f"{s.name}.after")) for s in signals]))
    usual = signal_days(readings, assets, signals).groupBy("asset_id", "signal").agg(baseline().alias("baseline"))
    found = repairs.join(means, "order_id", "left").select("order_id", "asset_id", each).join(usual, ["asset_id", "signal"], "left")
    off = lambda side: F.abs(F.try_divide(F.col(side), F.col("baseline")) - 1) / F.col("sensitivity") >= OFF_FROM
    effect = (
        F.when(off("before").isNull() | off("after").isNull(), "unknown")
        .when(off("before") & off("after"), "still_off").when(off("before"), "restored").when(off("after"), "went_off").otherwise("normal")
    )
    return found.select("order_id", "asset_id", "signal", "baseline", "before", "after", effect.alias("effect"))


def failures_after(versions: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """How often, and how soon, a failure came within ``days`` of each ``risk`` in ``versions`` (``asset_id``, ``day``, ``risk``)."""
    opened = utc_day("opened_at")
    # A failure follows the versions of its own day and of those before it.
    first = failures(orders).withColumn("day", F.explode(F.sequence(F.date_sub(opened, days - 1), opened))).groupBy("asset_id", "day").agg(
        F.min("opened_at").alias("failed_at"))
    hours = (F.unix_micros("failed_at") - F.unix_date("day") * F.lit(MICROS_PER_DAY)) / float(MICROS_PER_HOUR)
    return versions.join(first, ["asset_id", "day"], "left").groupBy("risk").agg(
        F.count(F.lit(1)).alias("asset_days"), F.count("failed_at").alias("followed"),
        (F.count("failed_at") / F.count(F.lit(1))).alias("follow_rate"), F.avg(hours).alias("mean_hours_to_failure"))
