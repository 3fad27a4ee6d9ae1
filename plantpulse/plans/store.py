"""Versioned table storage on any Hadoop-compatible file system.

A table is a folder of numbered versions (``v000001``, ``v000002`` ...), each a
complete parquet dataset.  A merge writes the next version and never
overwrites the one it read; a version counts only once Spark's commit marker
(``_SUCCESS``) is in place, so a failed write leaves the previous version
current and readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """``path`` and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


class TableStore:
    """Named, versioned parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, name: str) -> list[int]:
        """Numbers of all version folders of ``name``, those of failed writes included."""
        p, fs = file_system(self.spark, f"{self.root}/{name}")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first."""
        return [v for v in self._folders(name) if path_exists(self.spark, f"{self.path(name, v)}/_SUCCESS")]

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed version, or an empty table of ``schema`` when there is none."""
        vs = self.versions(name)
        if vs:
            return self.spark.read.parquet(self.path(name, vs[-1]))
        if schema is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Commit ``df`` as the next version of ``name`` and return it as read back."""
        # A failed write leaves its folder behind, so its number is not used again.
        target = self.path(name, max(self._folders(name), default=0) + 1)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        return self.spark.read.parquet(target)


def ensure_table(store: TableStore, name: str, schema: T.StructType, comment: str = "") -> DataFrame:
    """Create ``name`` as an empty table of ``schema`` if it has no version yet, then return its current rows.

    Idempotent: an existing table is left as it is.  The comment is kept as
    column metadata of the first version.
    """
    if not store.exists(name):
        empty = store.spark.createDataFrame([], schema)
        if comment:
            from pyspark.sql import functions as F
            empty = empty.select(*[F.col(f.name).alias(f.name, metadata={"comment": comment}) for f in schema.fields])
        store.write(name, empty)
    return store.current(name)
