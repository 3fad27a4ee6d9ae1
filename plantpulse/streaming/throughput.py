"""Windowed request throughput from a request-log stream.

Raw requests are stored (de-duplicated by request id) and every window a
micro-batch touches is recomputed exactly from the stored rows, so the final
table equals the batch computation and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import latency, merge
from plantpulse.plans.store import TableStore, path_exists
from plantpulse.session import checkpoint_root
from plantpulse.streaming.common import run_until_done


def windowed_throughput_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                               width_seconds: int = 10) -> DataFrame:
    """Run the windowed statistics to completion; return the stored window table."""
    store = TableStore(spark, f"{root}/tables")
    width_us = width_seconds * 1_000_000
    win = F.floor(F.unix_micros("ts") / width_us).cast("long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        rows = batch.dropDuplicates(["request_id"]).withColumn("_w", win).checkpoint(eager=True)
        new = rows
        if path_exists(spark, f"{root}/raw"):
            stored = spark.read.parquet(f"{root}/raw")
            new = rows.join(stored.select("request_id"), "request_id", "left_anti").checkpoint(eager=True)
        new.write.mode("append").parquet(f"{root}/raw")
        # From the whole batch: a replay finds its rows stored and still revises their windows.
        touched = rows.select("_w").distinct()
        raw = spark.read.parquet(f"{root}/raw").join(touched, "_w", "left_semi").drop("_w")
        fresh = latency.windowed_throughput(raw, width_seconds)
        current = store.current("windows", fresh.schema) if store.exists("windows") else None
        store.write("windows", fresh if current is None else merge.upsert(current, fresh, ["window_start"]))

    run_until_done(stream, handle, checkpoint, "windowed_throughput")
    return store.current("windows")
