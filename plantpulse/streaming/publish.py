"""Always-on publication of a change stream to a serving copy.

Each micro-batch is applied as one keyed merge.  The copy remembers, per key,
the version of the change last applied (deleted keys stay as tombstones), so a
change older than what is already applied, or a replayed batch, is ignored:
per key the highest version wins, and within a version a post-image wins over
a pre-image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.plans.store import TableStore
from plantpulse.streaming.common import run_until_done

IMAGE_RANK = {"update_preimage": 0, "delete": 1, "insert": 2, "update_postimage": 2}


def _rank() -> F.Column:
    m = F.create_map(*[x for kv in IMAGE_RANK.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(m, F.col("change_type")), F.lit(-1))


def seed_copy(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Start a serving copy from a full table (applied version 0)."""
    return store.write(name, rows.withColumn("_version", F.lit(0).cast("long")).withColumn("_deleted", F.lit(False)))


def apply_change_batch(store: TableStore, name: str, changes: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Merge one batch of versioned changes into the copy; return the new copy version."""
    latest = (
        changes.withColumn("_rank", _rank())
        .groupBy(*keys)
        .agg(F.max_by(F.struct("change_type", "version", *value_cols), F.struct("version", "_rank")).alias("c"))
        .select(*keys, "c.*")
        .where(F.col("change_type") != "update_preimage")
    )
    incoming = latest.select(
        *keys, *value_cols, F.col("version").cast("long").alias("_version"),
        (F.col("change_type") == "delete").alias("_deleted"),
    )
    copy = store.current(name)
    c, i = copy.alias("c"), incoming.alias("i")
    j = c.join(i, keys, "full_outer")
    take_new = F.col("i._version").isNotNull() & (F.col("c._version").isNull() | (F.col("i._version") >= F.col("c._version")))
    merged = j.select(
        *keys,
        *[F.when(take_new, F.col(f"i.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in value_cols + ["_version", "_deleted"]],
    )
    return store.write(name, merged)


def serving_rows(copy: DataFrame) -> DataFrame:
    """The live rows of a serving copy, without bookkeeping columns."""
    return copy.where(~F.col("_deleted")).drop("_version", "_deleted")


def continuous_publish(spark: SparkSession, stream: DataFrame, store: TableStore, name: str, keys: list[str],
                       value_cols: list[str], checkpoint: str) -> DataFrame:
    """Apply a versioned change stream to the copy until all input is processed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count():
            apply_change_batch(store, name, batch, keys, value_cols)

    run_until_done(stream, handle, checkpoint, f"publish_{name}")
    return serving_rows(store.current(name))
