"""Serving copies that take in changed rows without being written anew.

A copy lies in folders by a hash of its key.  Changes are staged beside it, and
only the folders that hold a changed key are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.merge import apply_changes, change_counts, upsert_changed
from plantpulse.plans.store import TableStore
from plantpulse.session import checkpoint_root

#: Folders of a copy by default.  With more, a change replaces fewer rows.
BUCKETS = 64


class ServingCopy:
    """A copy of a table under ``root``, kept by its ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.keys, self.buckets = spark, keys, buckets
        self.path, self.log = f"{root}/copy", TableStore(spark, root)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _replace(self, rows: DataFrame, buckets: DataFrame) -> None:
        """Writes ``rows`` in place of all that the ``buckets`` hold; a mark in each keeps emptied ones from being skipped."""
        kept = rows.withColumns({"_row": F.lit(True), "_bucket": self._bucket()})
        marks = buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], F.lit(False).alias("_row"), "_bucket")
        whole = kept.unionByName(marks).repartition("_bucket").checkpoint(eager=True)
        whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(self.path)

    def fill(self, rows: DataFrame) -> None:
        """Starts the copy with ``rows``."""
        checkpoint_root(self.spark)
        self._replace(rows, self.spark.range(self.buckets).select(F.col("id").cast("int").alias("_bucket")))

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path).where("_row").drop("_row", "_bucket")

    def publish(self, feed: DataFrame) -> dict[str, int]:
        """Stages the changes of ``feed``, applies them in one merge and returns how many keys were inserted, updated and deleted.

        The staged rows and the counts can be read from ``log``.  The same feed once more changes nothing.
        """
        checkpoint_root(self.spark)
        staged = self.log.write("staged_changes", feed)
        touched = staged.select(self._bucket().alias("_bucket")).distinct().checkpoint(eager=True)
        numbers = [r[0] for r in touched.collect()]  # at most one for each folder
        if numbers:
            old = self.spark.read.parquet(self.path).where(F.col("_bucket").isin(numbers) & F.col("_row")).drop("_row", "_bucket")
            self._replace(apply_changes(old, staged, self.keys), touched)
        return self.log.write("change_counts", change_counts(staged)).first().asDict()

    def upsert_changed(self, source: DataFrame, compare: list[str]) -> DataFrame:
        """Takes in the rows of ``source`` that are new or differ in a column of ``compare``, and tells what happened to each key."""
        found = self.log.write("outcomes", upsert_changed(self.rows(), source, self.keys, compare))
        kinds = F.when(F.col("action") == "inserted", "insert").when(F.col("action") == "updated", "update_postimage")
        self.publish(found.withColumn("change_type", kinds).where("change_type is not null").drop("action"))
        return found
