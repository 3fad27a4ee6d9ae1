"""Operational tables over JDBC: partitioned reads and staged publication.

A partitioned read splits the table by ranges of a numeric column, so each
task reads its own slice over its own connection; filters and selected
columns are pushed into the generated queries.  Publication writes only the
changed rows to a staging table in one parallel bulk insert; the keyed merge
from staging into the serving table then runs inside the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_operational(spark: SparkSession, url: str, table: str, column: str | None = None,
                     lower: int | None = None, upper: int | None = None, partitions: int = 8,
                     properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of ``column`` (one query per task) or in one query."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) b",
                                 properties=props).first()
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=partitions, properties=props)


def publish_snapshot_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the serving table's rows, keeping its definition (truncate, then bulk insert)."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def stage_changes_jdbc(feed: DataFrame, url: str, staging_table: str, properties: dict | None = None) -> int:
    """Write the post-images and delete markers of a change feed to a staging table; return the row count."""
    staged = feed.where(F.col("change_type") != "update_preimage")
    staged.write.option("truncate", "true").jdbc(url, staging_table, mode="overwrite", properties=dict(properties or {}))
    return staged.count()
