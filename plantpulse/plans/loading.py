"""Loads of raw extracts into stored tables: the first one, and readings that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.health import daily_means
from plantpulse.plans.store import TableStore, ensure_table, path_exists
from plantpulse.session import checkpoint_root
from plantpulse.sources import schemas
from plantpulse.sources.ingest import READING_COLS, append_new, not_stored, split_readings
from plantpulse.sources.tables import Tables, latest_version

#: The tables of a new installation with their comments.
LOADED = {
    "assets": "equipment registry, one row per asset",
    "readings": "clean sensor readings",
    "users": "operational users",
    "work_orders": "current state of each work order",
    "permits": "current state of each work permit",
    "lockouts": "padlock intervals on permits",
    "status_history": "audit trail of orders and permits",
}
DERIVED_COMMENTS = {
    "daily_readings": "daily mean of each signal per asset",
    "asset_health": "health result per asset",
    "site_kpis": "daily maintenance KPIs per site",
}
VERSIONED = {"work_orders": "order_id", "permits": "permit_id"}


def initial_load(tables: Tables, store: TableStore) -> DataFrame:
    """Loads every raw table into ``store`` and tells what became of each row.

    Repeated rows are stored once, orders and permits in their highest version only, and
    readings of assets outside the registry go to ``quarantined_readings`` with a reason.
    Rows are counted while they are written.  Loading the same extracts again leaves the same tables.
    """
    spark, account = store.spark, []
    for name, comment in LOADED.items():
        raw = tables.table(name)  # refused if it does not match its declared schema
        ensure_table(store, name, raw.schema, comment)
        read, different = Observation(), Observation()
        rows = raw.observe(read, F.count(F.lit(1)).alias("n")).dropDuplicates().observe(different, F.count(F.lit(1)).alias("n"))
        quarantined = 0
        if name in VERSIONED:
            rows = latest_version(rows, VERSIONED[name]).select(*raw.columns)
        elif name == "readings":
            rows = rows.join(tables.assets.select("asset_id").distinct(), "asset_id", "left_semi")
            unknown = split_readings(raw, tables.assets)[1]
            quarantined = store.write("quarantined_readings", unknown).count()
        stored = store.write(name, rows).count()
        n, distinct = (raw.count() and o.get["n"] for o in (read, different))
        account.append((name, n, n - distinct, distinct - quarantined - stored, quarantined, stored))
    for name, comment in DERIVED_COMMENTS.items():
        ensure_table(store, name, schemas.DERIVED[name], comment)
    return spark.createDataFrame(account, "table_name string, rows_read long, repeats long, superseded long, quarantined long, rows_stored long")


class ReadingsStore:
    """Clean readings and their daily means, both in folders by day, which are extended in place."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.readings_path, self.daily_path, self.quarantine_path = (f"{root}/{x}" for x in ("readings", "daily_readings", "quarantined_readings"))

    def _stored(self, path: str, schema: str) -> DataFrame:
        declared = self.spark.createDataFrame([], schema).schema
        return self.spark.read.schema(declared).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], declared)

    def readings(self) -> DataFrame:
        return self._stored(self.readings_path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.READINGS.fields) + ", day date")

    def daily(self) -> DataFrame:
        return self._stored(self.daily_path, "asset_id string, vibration double, temperature double, pressure double, current double, day date")

    def load(self, extract: DataFrame, assets: DataFrame) -> DataFrame:
        """Adds the rows of ``extract`` that aren't stored yet, and returns the asset-days that gained any.

        Only the folders of those days are read and only their daily means are written again.  The
        means go first: a load that fails before the readings are appended finds
        the same new rows when it is repeated, and ends the same.
        """
        checkpoint_root(self.spark)
        clean, unknown = split_readings(extract, assets)
        clean = clean.checkpoint(eager=True)
        # One entry for each day of the extract.
        of_days = lambda rows, days: rows.where(F.col("day").isin(days) if days else F.lit(False))
        days = lambda rows: [r["day"] for r in rows.select("day").distinct().collect()]
        new = clean
        if path_exists(self.spark, self.readings_path):
            new = not_stored(clean, of_days(self.readings(), days(clean)), [*READING_COLS, "day"]).checkpoint(eager=True)
        touched = days(new)
        before = of_days(self.readings(), touched).checkpoint(eager=True)
        keys = ["asset_id", "day"]
        gained = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_added"))
        had = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_before"))
        # Stored rows are distinct, and none of the new ones is among them.
        daily = daily_means(before.unionByName(new).join(gained, keys, "left_semi").select(*READING_COLS)).checkpoint(eager=True)
        others = of_days(self.daily(), touched).join(daily, keys, "left_anti").checkpoint(eager=True)
        if touched:
            whole = others.unionByName(daily.select(*others.columns)).repartition("day")
            whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.daily_path)
            new.repartition("day", F.pmod(F.xxhash64("asset_id", "ts"), F.lit(8))).write.mode("append").partitionBy("day").parquet(self.readings_path)
        stored = self.spark.read.parquet(self.quarantine_path) if path_exists(self.spark, self.quarantine_path) else None
        append_new(unknown, stored, self.quarantine_path, [*READING_COLS, "reason"])
        counts = gained.join(had, keys, "left").select(*keys, F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_added")
        change = F.when(F.col("rows_before") == 0, "insert").otherwise("update").alias("change")
        return counts.join(daily, keys).select(*keys, change, "rows_before", "rows_added", "vibration", "temperature", "pressure", "current")
