"""Consecutive positions over a whole DataFrame without a single-task window.

``Window.orderBy`` with no partition puts every row in one task.  Here the rows
are range-partitioned and sorted in parallel, each task numbers its own rows,
and a tiny table of per-partition counts (one row per partition) gives each
partition its starting offset.  The sorted, numbered rows are checkpointed to
the session's checkpoint folder first, so the count pass and the numbering pass
see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.session import checkpoint_root


def global_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    Without ``partitions`` Spark fits their number to the size of ``df``.
    """
    checkpoint_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(*([partitions] if partitions else []), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    # One row per partition: a bounded broadcast.
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local") + 1))
        .drop("_pid", "_local", "_off")
    )


def positions_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "position",
) -> DataFrame:
    """Positions 1, 2, ... within each key group.

    Computed from global positions, so a group larger than one task's memory
    is still numbered in parallel: position = global position - first global
    position of the group + 1.
    """
    ranked = global_positions(df, [*[F.col(k) for k in keys], *order], name="_g")
    first = ranked.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.min("_g").alias("_g0"))
    cond = [ranked[k].eqNullSafe(first[f"_k_{k}"]) for k in keys]
    return (
        ranked.join(first, cond)
        .withColumn(name, F.col("_g") - F.col("_g0") + 1)
        .drop("_g", "_g0", *[f"_k_{k}" for k in keys])
    )


RUNNING_SLICE = 100_000  # rows of one key group summed inside one task


def running_total_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    name: str = "running_total",
    slice_rows: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = sum of ``value`` over its key group's rows up to and including this one.

    No task holds a whole group: rows are numbered within their group by the
    distributed sort of ``positions_within``, cut into slices of
    ``slice_rows`` positions, each slice's total is carried forward over the
    (few) slices of its group, and each slice finishes its running sum alone.
    """
    size = slice_rows or RUNNING_SLICE
    pos = positions_within(df, keys, order, name="_rpos")
    sliced = pos.withColumn("_rs", F.floor((F.col("_rpos") - 1) / size))
    totals = sliced.groupBy(*keys, "_rs").agg(F.sum(value).alias("_stot"))
    carried = totals.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.col("_rs").alias("_c_rs"),
        F.sum("_stot").over(
            Window.partitionBy(*keys).orderBy("_rs").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    cond = [sliced[k].eqNullSafe(carried[f"_c_{k}"]) for k in keys] + [sliced["_rs"] == carried["_c_rs"]]
    within = Window.partitionBy(*keys, "_rs").orderBy("_rpos").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(carried, cond, "left")
        .withColumn(name, F.coalesce(F.col("_carry"), F.lit(0)) + F.sum(value).over(within))
        .drop("_rpos", "_rs", "_carry", "_c_rs", *[f"_c_{k}" for k in keys])
    )
