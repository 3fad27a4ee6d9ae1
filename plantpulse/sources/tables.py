"""Reading the operational tables under their declared schemas.

A table folder holds one parquet dataset per table (``<folder>/<name>.parquet``).
Reads are lazy: nothing is scanned until an action runs, so the optimizer can
push filters and column selections of the calling query into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.sources import schemas


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        return all(f.name in fa and _same_type(fa[f.name], f.dataType) for f in b.fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(
        b, (T.TimestampType, T.TimestampNTZType)
    ):
        return True
    return a == b


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Refuse a dataset whose columns or types differ from the declared ones."""
    have = {f.name: f.dataType for f in found.fields}
    bad = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (have[f.name].simpleString() if f.name in have else "nothing")
        for f in declared.fields
        if f.name not in have or not _same_type(have[f.name], f.dataType)
    ]
    if bad:
        raise SchemaMismatch(f"{where} does not match its declared schema: " + "; ".join(bad))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a parquet dataset under ``schema``.

    With ``strict`` the footer schema is compared first (a metadata-only read)
    and a mismatch is refused rather than coerced.  Timestamps stored without a
    zone are read as UTC instants.
    """
    raw = spark.read.parquet(path)
    if strict:
        check_schema(raw.schema, schema, path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(raw.schema[f.name].dataType, T.TimestampNTZType):
            c = F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


class Tables:
    """Lazy accessor for the tables of one folder, read under declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.OPERATIONAL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_parquet(self.spark, self.path(name), schemas.OPERATIONAL[name])
        return self._cache[name]

    def use(self, name: str, rows: DataFrame) -> None:
        """Takes ``rows`` for table ``name`` from now on."""
        self._cache[name] = rows

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def latest_version(df: DataFrame, key: str | list[str], version: str = "version") -> DataFrame:
    """One row per key: the row with the highest ``version``.

    Rows that share key and version are copies, so any of them will do.  Done
    as an aggregate with ``max_by`` so it combines map-side before the shuffle
    instead of sorting every row of a key in one task.  Each column has its own
    aggregate: those that a query doesn't use are never read.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = [F.max(c).alias(c) if c == version else F.max_by(c, version).alias(c) for c in others]
    return df.groupBy(*keys).agg(*latest) if latest else df.select(*keys).distinct()


def current_orders(work_orders: DataFrame) -> DataFrame:
    """Current state of each order: its highest version."""
    return latest_version(work_orders, "order_id")


def current_permits(permits: DataFrame) -> DataFrame:
    """Current state of each permit: its highest version."""
    return latest_version(permits, "permit_id")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """``readings`` without identical repeats.

    Nearly all readings differ, so ``dropDuplicates`` would hold the rows of a
    whole file split in memory before its shuffle, and twice those of a shuffled
    partition after it.  Here the rows are shuffled first and then sorted, which
    holds them once and spills.
    """
    same = Window.partitionBy(*readings.columns).orderBy(F.lit(1))
    return readings.repartition("asset_id", "ts").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def registry(assets: DataFrame) -> DataFrame:
    """Distinct registry rows (the export repeats some lines exactly)."""
    return assets.dropDuplicates()


def registry_ids(assets: DataFrame) -> DataFrame:
    """Distinct registered asset ids."""
    return assets.select("asset_id").distinct()


def not_in(col: Column, values) -> Column:
    """``col`` is known and differs from every value; a null compares as not in the set."""
    return ~F.coalesce(col.isin(list(values)), F.lit(False))
