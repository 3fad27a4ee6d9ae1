"""Keyed merges between DataFrames: upserts, change feeds and their application.

Parquet has no MERGE, so a merge is a join that produces the next version of
a table; the caller writes it to a new location (see ``plans.store``) and
never over the version being read.  Every merge is an equi-join on the key, so
it shuffles each side once by key, or broadcasts a side the optimizer has
measured as small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.sources.tables import latest_version


class DuplicateKeys(ValueError):
    """A merge source holds the same key more than once."""


def assert_unique(df: DataFrame, keys: list[str], what: str = "source") -> None:
    """Refuse ``df`` when some key occurs twice (one small aggregate job)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"{what} repeats key {[dup[0][k] for k in keys]}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Source rows replace matched target rows; new rows are added; target-only rows stay."""
    if check:
        assert_unique(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_changed(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str], check: bool = True) -> DataFrame:
    """Upsert that reports per key: inserted, updated, unchanged or kept (null-safe comparison).

    Value columns hold the source values for inserted and updated keys and the
    target values otherwise.
    """
    if check:
        assert_unique(source, keys)
    t, s = target.alias("t"), source.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    in_t = F.col(f"t.{keys[0]}").isNotNull()
    in_s = F.col(f"s.{keys[0]}").isNotNull()
    changed = reduce(lambda x, y: x | y, [~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in compare])
    action = F.when(~in_t, "inserted").when(~in_s, "kept").when(changed, "updated").otherwise("unchanged")
    use_s = action.isin("inserted", "updated")
    others = [c for c in target.columns if c not in keys]
    return j.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        *[F.when(use_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in others],
        action.alias("action"),
    )


def insert_if_absent(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows unchanged, plus source rows whose key is new (existing rows win)."""
    new = source.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def change_feed(before: DataFrame, after: DataFrame, keys: list[str], compare: list[str] | None = None) -> DataFrame:
    """Row-level changes from ``before`` to ``after``.

    ``insert`` rows carry after-values, ``delete`` rows before-values, and a
    changed key gives an ``update_preimage`` and an ``update_postimage``.
    """
    cols = before.columns
    compare = compare or [c for c in cols if c not in keys]
    b, a = before.alias("b"), after.alias("a")
    cond = [F.col(f"b.{k}") == F.col(f"a.{k}") for k in keys]
    j = b.join(a, cond, "full_outer")
    in_b = F.col(f"b.{keys[0]}").isNotNull()
    in_a = F.col(f"a.{keys[0]}").isNotNull()
    changed = reduce(lambda x, y: x | y, [~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in compare])
    def img(side: str, tag: str) -> Column:
        return F.struct(F.lit(tag).alias("change_type"), *[F.col(f"{side}.{c}").alias(c) for c in cols])

    rows = F.when(~in_b, F.array(img("a", "insert"))).when(~in_a, F.array(img("b", "delete"))).when(
        changed, F.array(img("b", "update_preimage"), img("a", "update_postimage"))
    )
    return j.select(F.explode(rows).alias("x")).select("x.*")


def apply_changes(copy: DataFrame, feed: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a change feed to a copy by key: inserts added, deletes removed, updates replaced."""
    touched = feed.select(*keys).distinct()
    post = feed.where(F.col("change_type").isin("insert", "update_postimage")).select(*copy.columns)
    return copy.join(touched, keys, "left_anti").unionByName(post)


def change_counts(feed: DataFrame) -> DataFrame:
    """Inserted, updated and deleted key counts of a feed."""
    return feed.agg(
        F.count_if(F.col("change_type") == "insert").alias("inserted"),
        F.count_if(F.col("change_type") == "update_postimage").alias("updated"),
        F.count_if(F.col("change_type") == "delete").alias("deleted"),
    )


def merge_latest(stored: DataFrame | None, extract: DataFrame, key: str, version: str = "version") -> DataFrame:
    """Fold an extract into a current-state table: per key, the highest version seen so far wins."""
    rows = extract if stored is None else stored.unionByName(extract.select(*stored.columns))
    return latest_version(rows, key, version)


def evolve_schema(df: DataFrame, schema, defaults: dict[str, object]) -> DataFrame:
    """Read rows written under an older schema as ``schema``; missing or null columns get ``defaults``."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (rows kept, rows deleted); a null predicate keeps the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.where(~hit), df.where(hit)
