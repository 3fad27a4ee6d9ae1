"""Health and KPIs as they stood at the start of each day, all days from one pass over the inputs.

The version of a day sees the readings received and the orders opened before
its midnight.  A reading joins an asset's baseline in one version and stays
there; it is recent from one version to another; an order is open from one to another.
So each row gives a few additions and subtractions, which are summed by version, and running
sums over the versions give every day's figures.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import exact, utc_day
from plantpulse.functions.vocab import SIGNALS, is_open_order
from plantpulse.operators.health import BASELINE_GAP, RECENT_SPAN, kpi_rows, score_health, with_deviations
from plantpulse.sources.tables import current_orders, distinct_readings, registry

MEAN = "decimal(32,14)"


class Days:
    """The days ``first`` to ``last``, numbered from 0; each stands for its midnight in UTC."""

    def __init__(self, first: date, last: date):
        self.first, self.count = first, (last - first).days + 1

    def after(self, ts: Column) -> Column:
        """Number of the first day whose midnight lies after ``ts``; null if ``ts`` is null."""
        return F.greatest(F.lit(0), F.datediff(utc_day(ts), F.lit(self.first)) + 1) + F.when(ts.isNull(), F.lit(None).cast("int")).otherwise(0)

    def running(self, changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
        """Sums of the ``values`` of all ``changes`` up to each day, by ``keys``; one row for each day from the first change on."""
        summed = changes.where(F.col("at") < self.count).groupBy(*keys, "at").agg(*[F.sum(v).alias(v) for v in values])
        until = F.lead("at", 1, self.count).over(Window.partitionBy(*keys).orderBy("at"))
        upto = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        steps = summed.select(*keys, "at", until.alias("_until"), *[F.sum(v).over(upto).alias(v) for v in values])
        day = F.explode(F.transform(F.sequence("at", F.col("_until") - 1), lambda at: F.date_add(F.lit(self.first), at)))
        return steps.select(*keys, day.alias("day"), *values)


def health_windows(readings: DataFrame, assets: DataFrame, days: Days) -> DataFrame:
    """By asset and day: last reading, and baseline and recent mean of each signal."""
    known = readings.join(assets.select("asset_id").distinct(), "asset_id", "left_semi").withColumn("_seen", days.after(F.col("received_at")))
    known = known.where(F.col("_seen") < days.count)
    newest = known.groupBy("asset_id", "_seen").agg(F.max("ts").alias("ts"))
    # At most one entry for each day.
    newest = newest.groupBy("asset_id").agg(F.collect_list(F.struct("_seen", "ts")).alias("_newest"))
    until = lambda v: F.array_max(F.transform(F.filter("_newest", lambda x: x["_seen"] <= v), lambda x: x["ts"]))
    ends = newest.select("asset_id", F.transform(F.sequence(F.lit(0), F.lit(days.count - 1)), until).alias("_ends"))

    def first_over(span) -> Column:
        """The first day on which the reading is older than ``span`` before the asset's last one."""
        back = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(span.total_seconds()))
        return F.size(F.filter("_ends", lambda end: end.isNull() | (end - back <= F.col("ts"))))

    rows = known.join(F.broadcast(ends), "asset_id").withColumns({"_old": F.greatest("_seen", first_over(BASELINE_GAP)), "_stale": first_over(RECENT_SPAN)})
    # Rows that are in neither window on any day are dropped before the de-duplicating shuffle.
    rows = distinct_readings(rows.where((F.col("_old") < days.count) | (F.col("_stale") > F.col("_seen"))).drop("_ends"))
    change = lambda at, base, recent: F.struct(at.alias("at"), F.lit(base).alias("base"), F.lit(recent).alias("recent"))
    recent = F.col("_stale") > F.col("_seen")
    changes = F.array(change(F.col("_old"), 1, 0), F.when(recent, change(F.col("_seen"), 0, 1)), F.when(recent, change(F.col("_stale"), 0, -1)))
    rows = rows.withColumn("_change", F.explode(changes)).where("_change is not null")
    parts = {}
    for s in SIGNALS:
        for window, sign in (("baseline", F.col("_change.base")), ("recent", F.col("_change.recent"))):
            x = exact(s.name)
            parts[f"{window}_{s.name}"] = F.when(sign == 1, x).when(sign == -1, -x).otherwise(F.lit(0).cast("decimal(28,10)"))
            parts[f"{window}_{s.name}_n"] = F.when(x.isNotNull(), sign).otherwise(0)
    sums = days.running(rows.select("asset_id", "_change.at", *[c.alias(n) for n, c in parts.items()]), ["asset_id"], list(parts))
    means = [
        F.when(F.col(f"{n}_n") > 0, (F.col(n).cast("decimal(28,10)") / F.col(f"{n}_n")).cast(MEAN).cast("double")).alias(n)
        for n in parts if not n.endswith("_n")
    ]
    last = F.get("_ends", F.datediff("day", F.lit(days.first)))
    return sums.join(ends, "asset_id").select("asset_id", "day", last.alias("last_reading_at"), *means)


def open_changes(orders: DataFrame, days: Days) -> DataFrame:
    """The current orders with the days ``_from`` and ``_to`` between which each is open, and ``_done``, when it closed."""
    closed = F.when(~is_open_order("status"), F.coalesce("completed_at", "updated_at"))
    start = days.after(F.col("opened_at"))
    return current_orders(orders).withColumns({"_from": start, "_to": F.greatest(start, days.after(closed))}).withColumn(
        "_to", F.when(closed.isNotNull(), F.col("_to")).otherwise(days.count))


def scored_days(readings: DataFrame, assets: DataFrame, orders: DataFrame, first: date, last: date) -> DataFrame:
    """Scores of every asset on each day from ``first`` to ``last``, with the deviations behind them."""
    days = Days(first, last)
    corrective = open_changes(orders, days).where("kind = 'CORRECTIVE'")
    change = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("n")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("n"))))
    open_corrective = days.running(corrective.select("asset_id", change.alias("c")).select("asset_id", "c.*"), ["asset_id"], ["n"])
    keys = ("asset_id", "day")
    wide = with_deviations(health_windows(readings, assets, days), keys=keys)
    return score_health(wide, open_corrective.withColumnRenamed("n", "open_corrective"), keys=keys)


def health_history(readings: DataFrame, assets: DataFrame, orders: DataFrame, first: date, last: date) -> DataFrame:
    """Health result of every asset on each day from ``first`` to ``last``, from what was known at its midnight."""
    scored = scored_days(readings, assets, orders, first, last)
    sites = registry(assets).select("asset_id", "site").dropDuplicates(["asset_id"])
    return scored.join(sites, "asset_id").select("asset_id", "site", "day", "health_score", "risk", "failure_prob_30d", "dominant_signal", "open_corrective", "last_reading_at")


def risk_days(readings: DataFrame, assets: DataFrame, orders: DataFrame, first: date, last: date) -> DataFrame:
    """Risk class of every asset on each day; UNSCORED where a signal has no deviation, as its full score then says nothing."""
    unknown = reduce(Column.__or__, [F.col(f"deviation_{s.name}").isNull() for s in SIGNALS])
    return scored_days(readings, assets, orders, first, last).select("asset_id", "day", F.when(unknown, "UNSCORED").otherwise(F.col("risk")).alias("risk"))


def score_changes(history: DataFrame) -> DataFrame:
    """Each asset's score and risk by day, with its score of the day before and the change since."""
    before = history.select("asset_id", F.date_add("day", 1).alias("day"), F.col("health_score").alias("previous_score"))
    return history.join(before, ["asset_id", "day"], "left").select(
        "asset_id", "day", "health_score", "risk", "previous_score", F.round(F.col("health_score") - F.col("previous_score"), 1).alias("change"))


def kpi_history(assets: DataFrame, orders: DataFrame, health: DataFrame, first: date, last: date) -> DataFrame:
    """KPIs of every site on each day from ``first`` to ``last``; ``health`` is the health history of the same days."""
    days = Days(first, last)
    o = open_changes(orders, days)
    cents = F.when((F.col("status") == "COMPLETED") & F.col("completed_at").isNotNull(), (F.col("downtime_hours") * 100).cast("long"))
    repair = F.when(F.col("kind") == "CORRECTIVE", cents)
    over = days.after(F.col("completed_at") + F.make_dt_interval(F.lit(30)))
    done = F.greatest("_from", days.after(F.col("completed_at")))

    def change(at: Column, sign: int, booked: bool) -> Column:
        """A struct that adds an order to the backlog, or its downtime to what is ``booked``, or takes it off again."""
        value = lambda c: (F.coalesce(c, F.lit(0)) * sign if booked else F.lit(0)).cast("long")
        return F.struct(at.alias("at"), value(cents).alias("_down_c"), value(repair).alias("_mttr_c"),
                        value(repair.isNotNull().cast("long")).alias("_mttr_n"), F.lit(0 if booked else sign).cast("long").alias("_backlog"))

    changes = F.array(change(F.col("_from"), 1, False), change(F.col("_to"), -1, False), change(done, 1, True), change(F.greatest(done, over), -1, True))
    moved = o.select("site", F.explode(changes).alias("c")).select("site", "c.*").where("at is not null")
    sums = days.running(moved, ["site"], ["_down_c", "_mttr_c", "_mttr_n", "_backlog"])
    sites = registry(assets).groupBy("site").agg(F.countDistinct("asset_id").alias("_n"))
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    return kpi_rows(sites.select("site", "_n", dates), sums, health, ("site", "day"))


#: KPI, the name of its change, and the places it is rounded to.
KPI_CHANGES = (
    ("availability_pct", "availability_change", 2), ("mttr_hours", "mttr_change", 1), ("backlog", "backlog_change", 0),
    ("high_risk_assets", "high_risk_change", 0), ("mean_health", "mean_health_change", 1),
)


def kpi_changes(history: DataFrame, sites: list[str] | None = None, first: date | None = None, last: date | None = None) -> DataFrame:
    """KPIs of the chosen ``sites`` and days, by default all, each with its change since the day before.

    The day before the first chosen one still serves for comparison.
    """
    chosen = history if sites is None else history.where(F.col("site").isin(sites))
    before = chosen.select("site", F.date_add("day", 1).alias("day"), *[F.col(k).alias(f"_{k}") for k, _, _ in KPI_CHANGES])
    if first:
        chosen = chosen.where(F.col("day") >= F.lit(first))
    if last:
        chosen = chosen.where(F.col("day") <= F.lit(last))
    changes = [F.round(F.col(k) - F.col(f"_{k}"), places).alias(name) for k, name, places in KPI_CHANGES]
    return chosen.join(before, ["site", "day"], "left").select("site", "day", *[k for k, _, _ in KPI_CHANGES], *changes)
