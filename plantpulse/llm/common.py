"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.session import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later passes read the files instead of computing ``df`` again, and they
    survive the loss of any executor.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of text that Python workers get at a time.
BATCH_ROWS = 1000


def short_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batches to ``BATCH_ROWS``, so that workers hold few long texts at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


#: Byte table that lower-cases A-Z and turns every other ASCII byte outside
#: 0-9 and a-z into a space; bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased UTF-8 words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def tokens(text: str | None) -> list[bytes]:
    """UTF-8 tokens between ASCII white space, with A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def text_runs(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of ``texts`` with about ``size`` bytes each, one text at least."""
    start, total = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > start and total + n > size:
            yield start, i
            start, total = i, 0
        total += n
    if len(texts):
        yield start, len(texts)


#: A group with over this share of all rows is joined by broadcast; there are at most 1,000 of them.
LARGE_GROUP = 1 / 1000


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Each of ``rows`` with the columns of its group.

    ``groups`` has one row for each ``key`` with its number of rows in ``size``;
    ``total`` is the number of all rows.  Large groups are sent to every task, so that
    their rows stay where they are; only the rows of the others are shuffled.
    """
    large = F.col(size) > total * LARGE_GROUP
    spread = rows.join(F.broadcast(groups.where(large)), key)
    rest = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti")
    return spread.unionByName(rest.join(groups.where(~large), key))
