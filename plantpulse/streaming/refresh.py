"""Continuous refresh of the derived tables from a reading stream.

Each micro-batch stores its new readings, revises the daily means of the
(asset, day) keys it touched, recomputes health for the assets it touched and
for every asset whose open corrective orders changed since the stored health
row, recomputes the site KPIs from the stored health, upserts the three tables
and publishes their changed rows.  A stream of changed orders may feed the same
query: an order change alone starts a pass too.  A failed pass is
logged; its keys stay pending, and the next pass revises them with its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantpulse.functions.columns import utc_day
from plantpulse.operators import health
from plantpulse.plans.refresh import PassReport, commit_and_publish
from plantpulse.plans.store import TableStore, path_exists
from plantpulse.session import checkpoint_root
from plantpulse.sources import schemas
from plantpulse.sources.ingest import READING_COLS
from plantpulse.sources.tables import distinct_readings
from plantpulse.streaming.common import guarded, run_until_done, start
from plantpulse.streaming.readings import _append_batch


class ContinuousRefresh:
    """Stored derived tables kept current by micro-batches of readings."""

    def __init__(self, spark: SparkSession, root: str, load_assets, load_orders, as_of: datetime):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, f"{root}/derived")
        self.serving = TableStore(spark, f"{root}/serving")
        self.load_assets = load_assets
        self.load_orders = load_orders
        self.as_of = as_of

    def raw(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/raw"):
            return self.spark.createDataFrame([], schemas.READINGS)
        return self.spark.read.schema(schemas.READINGS).parquet(f"{self.root}/raw").select(*READING_COLS)

    def _pass(self, new: DataFrame | None) -> PassReport:
        checkpoint_root(self.spark)
        assets, orders = self.load_assets(), self.load_orders()
        report = PassReport()
        raw = self.raw()
        if new is not None:
            touched = new.select("asset_id", "day").distinct()
            fresh_daily = health.daily_readings(
                raw.withColumn("day", utc_day("ts")).join(touched, ["asset_id", "day"], "left_semi").select(*READING_COLS)).checkpoint(eager=True)
            commit_and_publish(self.store, self.serving, "daily_readings", fresh_daily, report)
            touched_assets = new.select("asset_id").distinct()
        else:
            touched_assets = self.spark.createDataFrame([], "asset_id string")
        stored_h = self.store.current("asset_health", schemas.ASSET_HEALTH)
        oc = health.open_orders_per_asset(orders).select("asset_id", "open_corrective")
        moved = stored_h.select("asset_id", F.col("open_corrective").alias("_was")).join(oc, "asset_id", "left").where(
            ~F.coalesce(F.col("open_corrective"), F.lit(0)).eqNullSafe(F.col("_was"))).select("asset_id")
        affected = touched_assets.unionByName(moved).distinct()
        h = health.asset_health(raw.join(affected, "asset_id", "left_semi"), assets, orders, updated_at=self.as_of)
        h = h.checkpoint(eager=True)
        all_h = commit_and_publish(self.store, self.serving, "asset_health", h, report)
        k = health.site_kpis(assets, orders, all_h, self.as_of, updated_at=self.as_of)
        commit_and_publish(self.store, self.serving, "site_kpis", k, report)
        return report

    def batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch and makes a pass."""
        self.store_readings(batch, batch_id)
        self.pending_pass()

    def streamed_batch(self, batch: DataFrame, batch_id: int) -> None:
        """As ``batch``, but a failed pass is left to the next one.

        Readings that can't be stored stop the stream, which brings them again.
        """
        self.store_readings(batch, batch_id)
        guarded(lambda *_: self.pending_pass(), "continuous_refresh")(batch, batch_id)

    def store_readings(self, batch: DataFrame, batch_id: int) -> None:
        """Appends the readings of ``batch`` and notes what the next pass must revise; a changed order is noted without an asset."""
        changed = None
        if "changed_order" in batch.columns:
            changed, batch = batch.where("changed_order is not null"), batch.where("changed_order is null")
        rows = distinct_readings(batch.select(*READING_COLS)).withColumn("day", utc_day("ts"))
        rows = rows.checkpoint(eager=True)
        keys = rows.select("asset_id", "day").distinct()
        if changed is not None:
            keys = keys.unionByName(changed.limit(1).select(F.lit(None).cast("string").alias("asset_id"), F.lit(None).cast("date").alias("day")))
        keys.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{self.root}/touched")
        if not rows.isEmpty():
            _append_batch(self.spark, rows, f"{self.root}/raw", READING_COLS + ["day"], ["day"])

    def pending(self) -> DataFrame:
        """Keys and batch numbers of readings that no finished pass has covered yet."""
        if not path_exists(self.spark, f"{self.root}/touched"):
            return self.spark.createDataFrame([], "asset_id string, day date, batch long")
        done = self.store.current("passes", T.StructType.fromDDL("batch long")).agg(F.max("batch")).first()[0]
        keys = self.spark.read.parquet(f"{self.root}/touched")
        return keys if done is None else keys.where(F.col("batch") > done)

    def pending_pass(self) -> None:
        """One pass over all pending keys, which are cleared once it has committed."""
        keys = self.pending().checkpoint(eager=True)
        last = keys.agg(F.max("batch")).first()[0]
        if last is not None:
            self._pass(keys)
            self.store.write("passes", self.spark.createDataFrame([(last,)], "batch long"))

    def orders_changed_pass(self) -> PassReport:
        """A pass started by an order change rather than by new readings."""
        return self._pass(None)

    def run(self, stream: DataFrame, checkpoint: str, orders: DataFrame | None = None) -> DataFrame:
        """Takes in all readings and changed orders available now and returns the KPIs."""
        run_until_done(self._source(stream, orders), self.streamed_batch, checkpoint, "continuous_refresh")
        self.pending_pass()  # what failed in the last micro-batches
        return self.store.current("site_kpis", schemas.SITE_KPIS)

    def start(self, stream: DataFrame, checkpoint: str, orders: DataFrame | None = None, interval: str = "1 minute") -> StreamingQuery:
        """Starts a query that makes a pass in every ``interval`` in which readings or changed orders arrived."""
        return start(self._source(stream, orders), self.streamed_batch, checkpoint, "continuous_refresh", interval)

    @staticmethod
    def _source(readings: DataFrame, orders: DataFrame | None) -> DataFrame:
        """Both streams as one, so that one pass takes in what arrived in either."""
        if orders is None:
            return readings
        changed = orders.select(F.col("order_id").alias("changed_order"))
        return readings.select(*READING_COLS).unionByName(changed, allowMissingColumns=True)
