"""One refresh pass of the derived tables, and their publication.

The pass reads one snapshot of readings, registry and orders, computes daily
readings, asset health and site KPIs (KPIs from the health version just
committed), upserts each into its stored table as a new version, derives the
row-level change feed between the old and new versions (ignoring the refresh
stamp) and applies only the changed rows to the serving copies.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from plantpulse.operators import health, merge
from plantpulse.plans.store import TableStore
from plantpulse.session import checkpoint_root
from plantpulse.sources import schemas

DERIVED_KEYS = {
    "daily_readings": ["asset_id", "day"],
    "asset_health": ["asset_id"],
    "site_kpis": ["site", "day"],
}


@dataclass
class PassReport:
    """Stored tables after a pass and the number of changed rows per table."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    changes: dict[str, dict[str, int]] = field(default_factory=dict)


def _compare_cols(name: str) -> list[str]:
    keys = DERIVED_KEYS[name]
    return [f.name for f in schemas.DERIVED[name].fields if f.name not in keys and f.name != "updated_at"]


def commit_and_publish(store: TableStore, serving: TableStore | None, name: str, result: DataFrame,
                       report: PassReport) -> DataFrame:
    """Upsert ``result`` into the stored table, publish its changed rows, record the counts."""
    keys = DERIVED_KEYS[name]
    before = store.current(name, schemas.DERIVED[name])
    after = store.write(name, merge.upsert(before, result.select(*before.columns), keys))
    checkpoint_root(store.spark)
    # Unlike cached rows, checkpointed ones get partitions that fit their size; the copy has as many files.
    feed = merge.change_feed(before, after, keys, _compare_cols(name)).checkpoint(eager=True)
    counts = merge.change_counts(feed).first().asDict()
    if serving is not None:
        copy = serving.current(name, schemas.DERIVED[name])
        serving.write(name, merge.apply_changes(copy, feed, keys))
    report.tables[name] = after
    report.changes[name] = counts
    return after


def refresh_pass(readings: DataFrame, assets: DataFrame, orders: DataFrame, store: TableStore,
                 serving: TableStore | None, as_of: datetime) -> PassReport:
    """Recompute, upsert and publish the three derived tables from one input snapshot."""
    report = PassReport()
    checkpoint_root(store.spark)
    # A merge reads its source several times: the daily means are made once, from one shuffle of the readings.
    daily = health.daily_readings(readings).checkpoint(eager=True)
    commit_and_publish(store, serving, "daily_readings", daily, report)
    # The pass's own health rows feed the KPIs; materialize them once so the
    # upsert and the KPI aggregate read the same rows without recomputing them.
    h = health.asset_health(readings, assets, orders, updated_at=as_of).checkpoint(eager=True)
    commit_and_publish(store, serving, "asset_health", h, report)
    commit_and_publish(store, serving, "site_kpis", health.site_kpis(assets, orders, h, as_of, updated_at=as_of), report)
    return report


def publish_snapshot(serving: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fully replace each serving copy with the given table (a new version each)."""
    return {name: serving.write(name, df) for name, df in tables.items()}

