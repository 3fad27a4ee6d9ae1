"""Load-test statistics over a request log: per-operation latency summaries,
costliest statements, rolling windows and windowed throughput.

Exact percentiles follow the nearest-rank rule sorted[min(n - 1, floor(n q))]
(zero-based).  They are found by numbering samples in a distributed sort and
joining back the wanted ranks, so an operation with a third of all requests is
still sorted by many tasks rather than collected into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import exact
from plantpulse.functions.ordering import positions_within

ROLLING_BUCKET = 100_000  # samples per task-sized slice of an operation's series


def samples(log: DataFrame) -> DataFrame:
    """Measured, successful requests."""
    return log.where((F.col("failed") == F.lit(False)) & F.col("latency_ms").isNotNull())


def exact_percentiles(s: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: n and, per name, the sample at zero-based rank min(n-1, floor(n*pct/100))."""
    ranked = positions_within(s.select(group, value, *[c for c in ("request_id",) if c in s.columns]), [group],
                              [F.col(value), *([F.col("request_id")] if "request_id" in s.columns else [])], name="_pos")
    n = s.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    out = n
    for name, pct in percents.items():
        idx = F.least(F.col("n") - 1, F.expr(f"(n * {pct}) div 100")) + 1
        target = n.select(group, idx.alias("_pos"))
        picked = ranked.join(target, [group, "_pos"]).select(group, F.col(value).alias(name))
        out = out.join(picked, group, "left")
    return out


def latency_summary(log: DataFrame) -> DataFrame:
    """Executions, errors, mean, p50, p95 and overall rate per operation, plus an ALL row."""
    s = samples(log)
    span = log.agg((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1e6)).scalar()
    both = s.select("operation", "latency_ms", "request_id").unionByName(
        s.select(F.lit("ALL").alias("operation"), "latency_ms", "request_id")
    )
    everything = log.select("operation", "failed").unionByName(log.select(F.lit("ALL").alias("operation"), "failed"))
    errors = everything.groupBy("operation").agg(F.count_if(F.col("failed") == F.lit(True)).alias("errors"))
    means = both.groupBy("operation").agg(F.round(F.avg(exact("latency_ms")), 1).cast("double").alias("mean_ms"))
    pct = exact_percentiles(both, "operation", "latency_ms", {"p50": 50, "p95": 95})
    return (
        errors.join(pct, "operation", "left")
        .join(means, "operation", "left")
        .select(
            "operation",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("executions"),
            F.col("errors").cast("long"),
            "mean_ms",
            F.round("p50", 1).alias("p50_ms"),
            F.round("p95", 1).alias("p95_ms"),
            F.try_divide(F.coalesce(F.col("n"), F.lit(0)).cast("double"), span).alias("rate_per_s"),
        )
    )


def top_statements(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` statements with the most total time; white space collapsed, text cut to 90 characters."""
    s = samples(log).withColumn("_key", F.regexp_replace("statement", "[ \\t\\n]+", " "))
    agg = s.groupBy("_key").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg(exact("latency_ms")).alias("_mean"),
        F.sum(exact("latency_ms")).alias("_total"),
    )
    order = [F.desc("_total"), F.asc("_key")]
    top = agg.orderBy(*order).limit(k)
    return top.select(
        F.substring("_key", 1, 90).alias("text"),
        "calls",
        F.round("_mean", 2).cast("double").alias("mean_ms"),
        F.round(F.col("_total") / 1000, 1).cast("double").alias("total_s"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def rolling_latency(log: DataFrame, n: int = 30) -> DataFrame:
    """Each sample with the mean and max of its last ``n`` samples of the same operation.

    Samples are numbered within their operation by a distributed sort, cut
    into slices of ``ROLLING_BUCKET``; each slice also receives the last
    ``n - 1`` samples of the slice before it, so every window is complete and
    no task holds more than one slice.
    """
    s = samples(log).select("request_id", "operation", "ts", "latency_ms")
    pos = positions_within(s, ["operation"], [F.col("ts"), F.col("request_id")], name="_pos")
    b = F.floor((F.col("_pos") - 1) / ROLLING_BUCKET)
    own = pos.withColumn("_b", b).withColumn("_halo", F.lit(False))
    tail = pos.where(((F.col("_pos") - 1) % ROLLING_BUCKET) >= ROLLING_BUCKET - (n - 1)).withColumn(
        "_b", b + 1
    ).withColumn("_halo", F.lit(True))
    w = Window.partitionBy("operation", "_b").orderBy("_pos").rowsBetween(-(n - 1), 0)
    return (
        own.unionByName(tail)
        .select(
            "*",
            F.avg("latency_ms").over(w).alias("rolling_mean"),
            F.max("latency_ms").over(w).alias("rolling_max"),
            F.count("latency_ms").over(w).cast("int").alias("samples"),
        )
        .where(~F.col("_halo"))
        .select("request_id", "operation", "ts", "latency_ms", "rolling_mean", "rolling_max", "samples")
    )


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per operation (rank error about n / accuracy), exact n."""
    s = samples(log)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return s.groupBy("operation").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "operation", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")
    )


def windowed_throughput(log: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Requests, rate, p50, p95 and errors per epoch-aligned window of ``width_seconds``."""
    width_us = width_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / width_us).cast("long") * width_us)
    tagged = log.withColumn("window_start", start)
    counts = tagged.groupBy("window_start").agg(
        F.count_if((F.col("failed") == F.lit(False)) & F.col("latency_ms").isNotNull()).alias("requests"),
        F.count_if(F.col("failed") == F.lit(True)).alias("errors"),
    )
    s = samples(tagged).select("window_start", "latency_ms", "request_id")
    pct = exact_percentiles(s, "window_start", "latency_ms", {"p50": 50, "p95": 95}).drop("n")
    return counts.join(pct, "window_start", "left").select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + width_us).alias("window_end"),
        F.col("requests").cast("long"),
        (F.col("requests") / F.lit(float(width_seconds))).alias("rate_per_s"),
        F.round("p50", 1).alias("p50_ms"),
        F.round("p95", 1).alias("p95_ms"),
        F.col("errors").cast("long"),
    )
