"""The equipment registry: CSV export in, keyed merge into the registry table,
and reads that fall back from the published table to the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.merge import upsert
from plantpulse.plans.store import TableStore
from plantpulse.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_assets_csv(assets: DataFrame, path: str) -> None:
    """Export the registry as UTF-8 CSV with a header; nulls become empty fields, text is kept as is."""
    assets.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_assets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry export under the declared schema; empty power or date fields read as null."""
    return spark.read.schema(schemas.ASSETS).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


def load_asset_registry(spark: SparkSession, store: TableStore, csv_path: str) -> DataFrame:
    """Merge a registry export into the registry table by asset_id, creating it if absent."""
    incoming = read_assets_csv(spark, csv_path).dropDuplicates()
    current = store.current("assets", schemas.ASSETS)
    return store.write("assets", upsert(current, incoming, ["asset_id"]))


def registry_with_fallback(spark: SparkSession, store: TableStore, csv_path: str) -> DataFrame:
    """Published registry labelled 'table' when it exists, else the CSV export labelled 'csv'."""
    if store.exists("assets"):
        return store.current("assets").dropDuplicates().withColumn("source", F.lit("table"))
    return read_assets_csv(spark, csv_path).dropDuplicates().withColumn("source", F.lit("csv"))


def derived_or_empty(store: TableStore, name: str) -> DataFrame:
    """A derived table's current version, or an empty table of its schema when it was never written."""
    return store.current(name, schemas.DERIVED[name])
