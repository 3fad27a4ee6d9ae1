"""Time-series roll-ups and the asset health model.

The health model compares each signal's recent mean (the last 6 hours before
the asset's own latest reading) with its baseline mean (everything older than
10 days before it), scales the relative change by the signal's sensitivity and
turns the worst and the mean of those into a 0-100 score, a risk class, a
30-day failure probability, the dominant signal and a recommended action.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.columns import exact, exact_mean, half_up_ratio, round_half_up, ts_lit, utc_day
from plantpulse.functions.vocab import KEEP_PLAN, SIGNALS, Signal, is_open_order
from plantpulse.sources.tables import current_orders, distinct_readings, registry

BASELINE_GAP = timedelta(days=10)
RECENT_SPAN = timedelta(hours=6)
RISK_CUTS = (40.0, 60.0, 80.0)
DOMINANCE_FLOOR = 0.15


def daily_readings(readings: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """Mean of each signal per asset and UTC day, rounded per signal.

    Identical rows count once.  The de-duplication shuffles rows by asset and
    time, which spreads a hot asset evenly; the daily aggregate then combines
    map-side, so only one partial row per asset-day and task crosses the network.
    """
    return daily_means(distinct_readings(readings), signals)


def daily_means(distinct: DataFrame, signals: tuple[Signal, ...] = SIGNALS) -> DataFrame:
    """As ``daily_readings``, for rows that are known to be distinct."""
    return (
        distinct.groupBy("asset_id", utc_day("ts").alias("day"))
        .agg(*[round_half_up(F.round(exact_mean(s.name), s.daily_places), s.daily_places).alias(s.name) for s in signals])
    )


def _windows(readings: DataFrame, assets: DataFrame, signals, gap: timedelta, span: timedelta) -> DataFrame:
    """Per registered asset: last reading time, and baseline and recent means per signal."""
    ids = assets.select("asset_id").distinct()
    known = readings.join(ids, "asset_id", "left_semi")
    ends = known.groupBy("asset_id").agg(F.max("ts").alias("last_reading_at"))
    base_cut = F.col("last_reading_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap.total_seconds()))
    recent_cut = F.col("last_reading_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(span.total_seconds()))
    in_base = F.col("ts") < base_cut
    in_recent = F.col("ts") >= recent_cut
    # Rows between the two windows are never used: drop them before the
    # de-duplicating shuffle.  ``ends`` has one row per registered asset.
    used = (
        distinct_readings(known.join(F.broadcast(ends), "asset_id").where(in_base | in_recent))
        .withColumn("_base", in_base)
        .withColumn("_recent", in_recent)
    )
    aggs = [F.max("last_reading_at").alias("last_reading_at")]
    for s in signals:
        aggs.append(F.avg(F.when(F.col("_base"), exact(s.name))).cast("double").alias(f"baseline_{s.name}"))
        aggs.append(F.avg(F.when(F.col("_recent"), exact(s.name))).cast("double").alias(f"recent_{s.name}"))
    # The last reading itself always falls in the recent window, so every
    # monitored asset has used rows and gets its row here.
    return used.groupBy("asset_id").agg(*aggs)


def _deviation(baseline: Column, recent: Column) -> Column:
    return F.when(baseline != 0, F.try_divide(recent, baseline) - 1)


def deviations_wide(
    readings: DataFrame,
    assets: DataFrame,
    signals: tuple[Signal, ...] = SIGNALS,
    gap: timedelta = BASELINE_GAP,
    span: timedelta = RECENT_SPAN,
) -> DataFrame:
    """One row per monitored asset with baseline, recent, deviation and normalized value per signal."""
    return with_deviations(_windows(readings, assets, signals, gap, span), signals)


def with_deviations(windows: DataFrame, signals: tuple[Signal, ...] = SIGNALS, keys: tuple[str, ...] = ("asset_id",)) -> DataFrame:
    """Baseline and recent means, deviation and normalized value per signal of every row of ``windows``."""
    cols = [F.col(k) for k in (*keys, "last_reading_at")]
    for s in signals:
        b, r = F.col(f"baseline_{s.name}"), F.col(f"recent_{s.name}")
        d = _deviation(b, r)
        cols += [b, r, d.alias(f"deviation_{s.name}"), (F.abs(d) / F.lit(s.sensitivity)).alias(f"n_{s.name}")]
    return windows.select(*cols)


def signal_deviations(
    readings: DataFrame,
    assets: DataFrame,
    signals: tuple[Signal, ...] = SIGNALS,
    gap: timedelta = BASELINE_GAP,
    span: timedelta = RECENT_SPAN,
) -> DataFrame:
    """Baseline and recent mean of each signal, one row per asset and signal."""
    wide = deviations_wide(readings, assets, signals, gap, span)
    per_signal = F.explode(
        F.array(*[
            F.struct(
                F.lit(s.name).alias("signal"),
                F.col(f"baseline_{s.name}").alias("baseline"),
                F.col(f"recent_{s.name}").alias("recent"),
                F.col(f"deviation_{s.name}").alias("deviation"),
                F.lit(s.sensitivity).alias("sensitivity"),
                F.col(f"n_{s.name}").alias("normalized"),
            )
            for s in signals
        ])
    ).alias("x")
    return wide.select("asset_id", "last_reading_at", per_signal).select(
        "asset_id", "x.signal", "last_reading_at", "x.baseline", "x.recent", "x.deviation", "x.sensitivity", "x.normalized"
    )


def open_orders_per_asset(orders: DataFrame) -> DataFrame:
    """Open and open-corrective counts per asset over the current orders."""
    cur = current_orders(orders)
    is_open = is_open_order("status")
    return cur.groupBy("asset_id").agg(
        F.count_if(is_open).alias("open_orders"),
        F.count_if(is_open & (F.col("kind") == "CORRECTIVE")).alias("open_corrective"),
    )


def risk_band(score: Column, cuts: tuple[float, float, float] = RISK_CUTS) -> Column:
    """Risk class of a score: below the first cut CRITICAL, then HIGH, MEDIUM, else LOW."""
    return (
        F.when(score < cuts[0], "CRITICAL")
        .when(score < cuts[1], "HIGH")
        .when(score < cuts[2], "MEDIUM")
        .when(score.isNotNull(), "LOW")
    )


def failure_probability(score: Column) -> Column:
    """Logistic 30-day failure probability of a score, to 3 places."""
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp((score - F.lit(45.0)) / F.lit(8.0))), 3)


def score_health(wide: DataFrame, open_corrective: DataFrame, signals: tuple[Signal, ...] = SIGNALS, keys: tuple[str, ...] = ("asset_id",)) -> DataFrame:
    """Score, risk, probability, dominant signal and recommendation from wide deviations.

    ``open_corrective`` has the ``keys`` and ``open_corrective``; assets missing
    from it have none.
    """
    n = [F.col(f"n_{s.name}") for s in signals]
    worst = F.greatest(*n)
    mean_n = sum(n[1:], n[0]) / F.lit(float(len(n)))
    any_null = F.lit(False)
    for c in n:
        any_null = any_null | c.isNull()
    oc = F.coalesce(F.col("open_corrective"), F.lit(0)).cast("long")
    raw = F.lit(100.0) - 60.0 * worst - 15.0 * mean_n - 5.0 * oc
    score = F.when(any_null, F.lit(100.0)).otherwise(F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw)), 1))

    first_worst = F.lit(None).cast("string")
    for s in reversed(signals):
        first_worst = F.when(F.col(f"n_{s.name}") == F.col("_worst"), F.lit(s.name)).otherwise(first_worst)
    dominant = (
        F.when(F.col("_worst").isNull(), F.lit(None).cast("string"))
        .when(F.col("_worst") < DOMINANCE_FLOOR, F.lit("none"))
        .otherwise(F.col("_first_worst"))
    )
    def dev_of(name_col: Column) -> Column:
        return F.coalesce(*[F.when(name_col == s.name, F.col(f"deviation_{s.name}")) for s in signals])

    action = F.lit(signals[-1].action)
    for s in reversed(signals[:-1]):
        action = F.when(F.col("_first_worst") == s.name, F.lit(s.action)).otherwise(action)

    scored = (
        wide.join(open_corrective.select(*keys, "open_corrective"), list(keys), "left")
        .withColumn("open_corrective", oc)
        .withColumn("_worst", worst)
        .withColumn("_first_worst", first_worst)
        .withColumn("health_score", score)
        .withColumn("dominant_signal", dominant)
    )
    dom_dev = dev_of(F.col("dominant_signal"))
    return (
        scored.withColumn("risk", risk_band(F.col("health_score")))
        .withColumn("failure_prob_30d", failure_probability(F.col("health_score")))
        .withColumn("dominant_direction", F.when(dom_dev.isNotNull(), F.when(dom_dev > 0, "above").otherwise("below")))
        .withColumn("dominant_pct", F.bround(F.abs(dom_dev) * 100.0, 0).cast("long"))
        .withColumn("recommendation", F.when(F.col("health_score") >= 80, F.lit(KEEP_PLAN)).otherwise(action))
        .withColumn("has_baseline", F.lit(True))
    )


def asset_health(
    readings: DataFrame,
    assets: DataFrame,
    orders: DataFrame,
    updated_at: datetime | None = None,
    signals: tuple[Signal, ...] = SIGNALS,
) -> DataFrame:
    """Health result per monitored asset (registered and with at least one reading)."""
    wide = deviations_wide(readings, assets, signals)
    oc = open_orders_per_asset(orders).select("asset_id", "open_corrective")
    scored = score_health(wide, oc, signals)
    has_baseline = F.lit(True)
    for s in signals:
        has_baseline = has_baseline & F.col(f"baseline_{s.name}").isNotNull()
    sites = registry(assets).select("asset_id", "site").dropDuplicates(["asset_id"])
    stamp = ts_lit(updated_at) if updated_at is not None else F.current_timestamp()
    return scored.join(sites, "asset_id", "left").select(
        "asset_id",
        "site",
        "health_score",
        "risk",
        "failure_prob_30d",
        "dominant_signal",
        "dominant_direction",
        "dominant_pct",
        "recommendation",
        "open_corrective",
        "last_reading_at",
        has_baseline.alias("has_baseline"),
        stamp.alias("updated_at"),
    )


def site_kpis(
    assets: DataFrame,
    orders: DataFrame,
    health: DataFrame,
    as_of: datetime,
    updated_at: datetime | None = None,
) -> DataFrame:
    """Daily maintenance KPIs per registry site, dated ``as_of``.

    Availability books the downtime of orders completed in the last 30 days
    against 720 hours per registered asset; MTTR is the mean downtime of the
    corrective ones; backlog counts open orders; the health columns summarise
    ``health`` by its site column.
    """
    reg = registry(assets)
    n = reg.groupBy("site").agg(F.countDistinct("asset_id").alias("_n"))
    cur = current_orders(orders)
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(30))
    recent_done = (F.col("status") == "COMPLETED") & (F.col("completed_at") >= since)
    recent_corrective = recent_done & (F.col("kind") == "CORRECTIVE") & F.col("downtime_hours").isNotNull()
    cents = (F.col("downtime_hours") * 100).cast("long")
    o = cur.groupBy("site").agg(
        F.sum(F.when(recent_done, cents)).alias("_down_c"),
        F.sum(F.when(recent_corrective, cents)).alias("_mttr_c"),
        F.count_if(recent_corrective).alias("_mttr_n"),
        F.count_if(is_open_order("status")).alias("_backlog"),
    )
    day = utc_day(ts_lit(as_of))
    stamp = ts_lit(updated_at) if updated_at is not None else F.current_timestamp()
    return kpi_rows(n.withColumn("day", day), o, health, ("site",)).withColumn("updated_at", stamp)


def kpi_rows(sites: DataFrame, orders: DataFrame, health: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """KPIs of each row of ``sites``, which has ``site``, ``day`` and the number of assets ``_n``.

    ``orders`` has by ``keys`` the cents of downtime ``_down_c`` and ``_mttr_c``, the number of repairs ``_mttr_n`` and the
    ``_backlog``; ``health`` has a score and a risk per asset with the same keys.
    """
    h = health.groupBy(*keys).agg(
        F.count_if(F.col("risk").isin("HIGH", "CRITICAL")).alias("_high"),
        F.sum(F.round(F.col("health_score") * 10).cast("long")).alias("_h_t"),
        F.count("health_score").alias("_h_n"),
    )
    # Exact half-up rounding through integer arithmetic:
    # availability in hundredths = (360000 n - 5 cents) / (36 n),
    # MTTR in tenths = cents / (10 count), mean score in tenths = tenths / count.
    return (
        sites.join(orders, list(keys), "left")
        .join(h, list(keys), "left")
        .withColumn("_av_num", F.lit(360000) * F.col("_n") - 5 * F.coalesce(F.col("_down_c"), F.lit(0)))
        .withColumn("_av_den", F.lit(36) * F.col("_n"))
        .withColumn("_mt_den", F.lit(10) * F.col("_mttr_n"))
        .select(
            "site",
            "day",
            (half_up_ratio("_av_num", "_av_den") / 100.0).alias("availability_pct"),
            F.when(F.col("_mttr_n") > 0, half_up_ratio("_mttr_c", "_mt_den") / 10.0).alias("mttr_hours"),
            F.coalesce(F.col("_backlog"), F.lit(0)).cast("long").alias("backlog"),
            F.coalesce(F.col("_high"), F.lit(0)).cast("long").alias("high_risk_assets"),
            F.when(F.col("_h_n") > 0, half_up_ratio("_h_t", "_h_n") / 10.0).alias("mean_health"),
        )
    )
