"""Ready-to-run jobs: each takes a session and a folder of input tables.

A job reads the tables it needs from ``<folder>/<table>.parquet`` under the
declared schemas, pins the moment it reports on (``as_of``) and returns the
lazy result DataFrame.  The operators themselves never read the clock.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import health, joint, metrics, monitoring, reliability, safety, timeline, views
from plantpulse.operators.merge import upsert
from plantpulse.plans import backlog
from plantpulse.plans.loading import ReadingsStore
from plantpulse.plans.loading import initial_load as load_all
from plantpulse.plans.maintenance import maintenance_loop as run_loop
from plantpulse.plans.refresh import DERIVED_KEYS
from plantpulse.plans.store import TableStore
from plantpulse.session import work_folder
from plantpulse.sources.tables import Tables, registry

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
#: Days whose versions of the derived tables are kept.
FIRST_DAY, LAST_DAY = date(2026, 5, 3), date(2026, 6, 1)
log = logging.getLogger("plantpulse.jobs")


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _health(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    return health.asset_health(t.readings, t.assets, t.work_orders, updated_at=as_of)


def _stored_table(spark: SparkSession, name: str, rows: DataFrame, store: TableStore | None = None) -> DataFrame:
    """``rows`` upserted by key into table ``name`` of ``store``, by default a new one under the work folder, as read back."""
    store = store or TableStore(spark, work_folder(spark, "derived"))
    if store.exists(name):
        rows = upsert(store.current(name), rows, DERIVED_KEYS[name], check=False)
    return store.write(name, rows)


# --- time series and health -------------------------------------------------

def daily_readings(spark, folder, store=None):
    """Mean of each signal per asset and UTC day, upserted into the stored table."""
    return _stored_table(spark, "daily_readings", health.daily_readings(_t(spark, folder).readings), store)


def signal_deviations(spark, folder):
    """Baseline and recent means per asset and signal, with deviations."""
    t = _t(spark, folder)
    return health.signal_deviations(t.readings, t.assets)


def asset_health(spark, folder, store=None):
    """Health score, risk, failure probability, dominant signal and action per monitored asset, upserted into the stored table."""
    return _stored_table(spark, "asset_health", _health(_t(spark, folder)), store)


def site_kpis(spark, folder, store=None):
    """Daily maintenance KPIs per site at the reporting moment, upserted into the stored table."""
    t = _t(spark, folder)
    return _stored_table(spark, "site_kpis", health.site_kpis(t.assets, t.work_orders, _health(t), AS_OF, updated_at=AS_OF), store)


def asset_trend(spark, folder):
    """Daily series of the registry's generators."""
    t = _t(spark, folder)
    chosen = registry(t.assets).where(F.col("kind") == "GENERATOR").select("asset_id")
    return views.asset_trend(health.daily_readings(t.readings), chosen)


def trend_summary(spark, folder):
    """Min, max, mean and last daily value per asset and signal."""
    return views.trend_summary(health.daily_readings(_t(spark, folder).readings))


def degrading_assets(spark, folder):
    """Assets drifting in vibration or temperature, worst vibration drift first."""
    t = _t(spark, folder)
    wide = health.deviations_wide(t.readings, t.assets)
    return views.degrading_assets(wide, t.assets, t.work_orders)


def predictive_orders(spark, folder):
    """Order-creation commands for at-risk assets."""
    t = _t(spark, folder)
    return views.predictive_orders(_health(t), t.users)


def worst_assets(spark, folder):
    """The five lowest-scored assets."""
    t = _t(spark, folder)
    return metrics.worst_assets(_health(t), t.assets, k=5)


def risk_counts(spark, folder):
    """Scored assets per risk class."""
    return metrics.risk_counts(_health(_t(spark, folder)))


# --- history and loads --------------------------------------------------------

def _health_versions(t: Tables, store: TableStore) -> DataFrame:
    """Each day's version of the health table, stored by day."""
    return store.write("asset_health", timeline.health_history(t.readings, t.assets, t.work_orders, FIRST_DAY, LAST_DAY), ["day"])


def asset_health_history(spark, folder):
    """Health score of every asset in each day's version of the health table, with its change from day to day."""
    return timeline.score_changes(_health_versions(_t(spark, folder), TableStore(spark, work_folder(spark, "versions"))))


def site_kpi_history(spark, folder):
    """KPIs of every site in each day's version of the KPI table, with their changes from day to day."""
    t, store = _t(spark, folder), TableStore(spark, work_folder(spark, "versions"))
    kpis = timeline.kpi_history(t.assets, t.work_orders, _health_versions(t, store), FIRST_DAY, LAST_DAY)
    return timeline.kpi_changes(store.write("site_kpis", kpis, ["day"]))


def initial_load(spark, folder):
    """First load of every raw extract, with an account of its rows."""
    return load_all(_t(spark, folder), TableStore(spark, work_folder(spark, "installation")))


def load_next_readings(spark, folder):
    """The next readings extract loaded on top of the first; the asset-days that gained rows."""
    t, store = _t(spark, folder), ReadingsStore(spark, work_folder(spark, "readings"))
    store.load(t.readings, t.assets)
    return store.load(t.readings_next, t.assets)


def maintenance_loop(spark, folder):
    """One turn of the maintenance loop: backlog of each site before and after predictive orders are opened."""
    t, root = _t(spark, folder), work_folder(spark, "loop")
    return run_loop(t.readings, t.assets, t.work_orders, t.users, TableStore(spark, f"{root}/stored"), TableStore(spark, f"{root}/serving"), AS_OF)


# --- aggregates --------------------------------------------------------------

def asset_census(spark, folder):
    return metrics.asset_census(_t(spark, folder).assets)


def site_backlog(spark, folder):
    return metrics.site_backlog(_t(spark, folder).work_orders)


def open_orders_per_asset(spark, folder):
    return health.open_orders_per_asset(_t(spark, folder).work_orders)


def permit_decision_time(spark, folder):
    t = _t(spark, folder)
    return metrics.permit_decision_time(t.status_history, t.permits, t.work_orders)


def headline_counts(spark, folder):
    t = _t(spark, folder)
    return metrics.headline_counts(t.work_orders, t.permits, AS_OF)


def orders_per_day(spark, folder):
    return metrics.orders_per_day(_t(spark, folder).work_orders, AS_OF, days=30)


def orders_by_status(spark, folder):
    return metrics.orders_by_status(_t(spark, folder).work_orders, AS_OF, days=30)


def site_urgent_backlog(spark, folder):
    return metrics.site_urgent_backlog(_t(spark, folder).work_orders)


def asset_backlog_mttr(spark, folder):
    return metrics.asset_backlog_mttr(_t(spark, folder).work_orders)


def site_status_downtime(spark, folder):
    three_years_before = AS_OF.replace(year=AS_OF.year - 3)
    return metrics.site_status_downtime(_t(spark, folder).work_orders, three_years_before)


def slowest_repairs(spark, folder):
    return metrics.slowest_repairs(_t(spark, folder).work_orders, k=10)


# --- views -------------------------------------------------------------------

def filter_orders(spark, folder):
    return views.filter_orders(_t(spark, folder).work_orders, status="OPEN", site="Plataforma Serra Azul", priority=None, asset_id="")


def search_orders(spark, folder):
    return views.search_orders(_t(spark, folder).work_orders, "VIBRAÇÃO")


def _overview(t: Tables) -> DataFrame:
    return views.asset_overview(t.assets, _health(t), t.work_orders)


def asset_overview(spark, folder):
    return _overview(_t(spark, folder))


def filter_assets(spark, folder):
    return views.filter_assets(_overview(_t(spark, folder)), site=None, risk=None, term="bomba")


def lookup_by_keys(spark, folder):
    t = _t(spark, folder)
    return views.lookup_by_keys(t.commands, t.work_orders)


def enrich_permits(spark, folder):
    t = _t(spark, folder)
    return views.enrich_permits(t.permits, t.work_orders, t.users)


def list_permits(spark, folder):
    t = _t(spark, folder)
    full = views.enrich_permits_full(t.permits, t.work_orders, t.users)
    return views.list_permits(full, AS_OF).select(
        "permit_id", "number", "order_number", "site", "status", "created_at", "position"
    )


def search_permits(spark, folder):
    t = _t(spark, folder)
    return views.search_permits(views.enrich_permits(t.permits, t.work_orders, t.users), "  Vazamento ")


def permit_readiness(spark, folder):
    t = _t(spark, folder)
    return views.permit_readiness(t.permits, t.lockouts, AS_OF)


def permit_expiry_watch(spark, folder):
    """Active permits ending within the next 12 hours, or already past their end, by site."""
    t = _t(spark, folder)
    return safety.permit_expiry_watch(t.permits, t.work_orders, t.lockouts, AS_OF, hours=12)


def padlock_audit_trail(spark, folder):
    """Every padlock use in application order, with uses overlapping an earlier one flagged."""
    t = _t(spark, folder)
    return safety.padlock_trail(t.lockouts, t.permits, t.users, AS_OF)


def page_orders(spark, folder):
    t = _t(spark, folder)
    return views.page_orders(t.work_orders, t.users, t.assets, t.permits, limit=50, offset=100)


def users_by_role(spark, folder):
    return views.users_by_role(_t(spark, folder).users)


def stale_orders(spark, folder):
    t = _t(spark, folder)
    return views.stale_orders(t.work_orders, t.permits, t.assets, AS_OF, idle_seconds=20, k=10)


def current_permit(spark, folder):
    t = _t(spark, folder)
    return views.current_permit(t.work_orders, t.permits)


def enrich_orders(spark, folder):
    t = _t(spark, folder)
    return views.enrich_orders(t.work_orders, t.users, t.assets, t.permits)


def nest_lockouts(spark, folder):
    t = _t(spark, folder)
    return views.nest_lockouts(t.permits, t.lockouts, t.users)


def order_timeline(spark, folder):
    t = _t(spark, folder)
    return views.order_timeline(t.status_history, t.permits, t.work_orders, t.users)


def asset_detail(spark, folder):
    t = _t(spark, folder)
    return views.asset_detail(_overview(t), health.daily_readings(t.readings), t.work_orders, n=20)


def asset_crew(spark, folder):
    t = _t(spark, folder)
    return views.asset_crew(t.assets, t.users, _health(t))


def assets_by_site(spark, folder):
    return views.assets_by_site(_t(spark, folder).assets)


# --- audit trail, numbering, board -------------------------------------------

def _append_history(spark, t: Tables, events: DataFrame, entity: str, entity_col: str, order: list[str]) -> None:
    """Append backfilled events to a stored copy of the history with fresh event ids."""
    from plantpulse.operators import history
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    store = TableStore(spark, work_folder(spark, "history"))
    rows = history.with_event_ids(events, t.status_history, entity, entity_col, order)
    store.write("status_history", t.status_history.unionByName(rows))


def backfill_order_history(spark, folder):
    """Rebuilt order status paths with evenly spaced times, appended to the history table."""
    from plantpulse.operators import history
    t = _t(spark, folder)
    events = history.backfill_order_history(t.work_orders, AS_OF)
    _append_history(spark, t, events, "ORDER", "order_id", ["order_id", "step"])
    return events


def backfill_permit_history(spark, folder):
    """Rebuilt permit milestone events, appended to the history table."""
    from plantpulse.operators import history
    t = _t(spark, folder)
    events = history.backfill_permit_history(t.permits, t.work_orders)
    _append_history(spark, t, events, "PERMIT", "permit_id", ["permit_id", "step"])
    return events


def reconcile_status_history(spark, folder):
    """Orders whose status disagrees with their audit trail."""
    from plantpulse.operators import history
    t = _t(spark, folder)
    return history.reconcile_status_history(t.work_orders, t.status_history)


def assign_numbers(spark, folder):
    """Ids and numbers for the order-creation commands, continuing the stored sequences."""
    from plantpulse.operators import history
    t = _t(spark, folder)
    creates = t.commands.dropDuplicates(["seq"]).where(F.col("action") == "CREATE_ORDER").select("seq", "ts")
    existing = t.work_orders.select("order_id", "number")
    return history.assign_numbers(creates, existing, "WO", 6).select("seq", "order_id", "number")


def permit_board(spark, folder):
    """Permits in four workflow lanes."""
    from plantpulse.operators import history
    t = _t(spark, folder)
    listed = views.list_permits(views.enrich_permits_full(t.permits, t.work_orders, t.users), AS_OF)
    return history.permit_board(listed, finished_limit=12)


# --- load-test statistics ----------------------------------------------------

def latency_summary(spark, folder):
    from plantpulse.operators import latency
    return latency.latency_summary(_t(spark, folder).request_log)


def top_statements(spark, folder):
    from plantpulse.operators import latency
    return latency.top_statements(_t(spark, folder).request_log, k=10)


def rolling_latency(spark, folder):
    from plantpulse.operators import latency
    return latency.rolling_latency(_t(spark, folder).request_log, n=30)


def approx_latency_quantiles(spark, folder):
    from plantpulse.operators import latency
    return latency.approx_latency_quantiles(_t(spark, folder).request_log)


def windowed_throughput(spark, folder):
    from plantpulse.operators import latency
    return latency.windowed_throughput(_t(spark, folder).request_log, width_seconds=10)


# --- data quality ------------------------------------------------------------

def check_values(spark, folder):
    from plantpulse.operators import quality
    t = _t(spark, folder)
    return quality.check_values(t.work_orders, t.permits, t.users, t.lockouts, t.status_history)


def check_unique(spark, folder):
    from plantpulse.operators import quality
    t = _t(spark, folder)
    return quality.check_unique(t.users, t.work_orders, t.permits, t.lockouts)


def check_references(spark, folder):
    from plantpulse.operators import quality
    t = _t(spark, folder)
    return quality.check_references(t.assets, t.users, t.work_orders, t.permits, t.lockouts, t.status_history)


def check_approvals(spark, folder):
    from plantpulse.operators import quality
    t = _t(spark, folder)
    return quality.check_approvals(t.permits, t.users)


def data_quality_audit(spark, folder):
    """All audits in one violation table, written as a stored table; per-rule counts are logged."""
    from plantpulse.operators import quality
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    found = quality.data_quality_audit(t.assets, t.users, t.work_orders, t.permits, t.lockouts, t.status_history)
    store = TableStore(spark, work_folder(spark, "quality"))
    stored = store.write("violations", found)
    for r in stored.groupBy("check", "table_name", "rule").count().collect():
        log.info("violations %s %s %s: %d", r["check"], r["table_name"], r["rule"], r["count"])
    return stored


# --- snapshots, merges and storage ------------------------------------------

def current_order_state(spark, folder):
    """Current order table folded from the extract: highest version per order."""
    from plantpulse.operators import merge
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    store = TableStore(spark, work_folder(spark, "orders"))
    stored = store.current("work_orders", t.work_orders.schema)
    return store.write("work_orders", merge.merge_latest(stored, t.work_orders.dropDuplicates(), "order_id"))


def current_permits(spark, folder):
    """Current permit table folded from the extract: highest version per permit."""
    from plantpulse.operators import merge
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    store = TableStore(spark, work_folder(spark, "permits"))
    stored = store.current("permits", t.permits.schema)
    return store.write("permits", merge.merge_latest(stored, t.permits.dropDuplicates(), "permit_id"))


def evolve_permit_schema(spark, folder):
    """Current permits read under the newer schema (lockout requirement defaults to false)."""
    from plantpulse.operators import merge
    from plantpulse.sources import schemas
    from plantpulse.sources.tables import current_permits as cur_permits
    t = _t(spark, folder)
    evolved = merge.evolve_schema(cur_permits(t.permits), schemas.PERMITS, {"requires_lockout": False})
    return evolved.select("permit_id", "order_id", "status", "version", "requires_lockout")


def purge_load_test_rows(spark, folder):
    """Delete load-test orders and their order history, rewriting both tables; report the counts."""
    from plantpulse.operators import merge
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    store = TableStore(spark, work_folder(spark, "purge"))
    tagged = t.work_orders.where(F.col("title").startswith("[LOAD]")).select("order_id").distinct()
    tagged_ids = tagged.withColumn("_tag", F.lit(True))
    o = t.work_orders.join(tagged_ids, "order_id", "left")
    o_keep, o_gone = merge.delete_where(o, F.col("_tag"))
    h = t.status_history.join(
        tagged_ids.withColumnRenamed("order_id", "entity_id"), "entity_id", "left"
    )
    h_keep, h_gone = merge.delete_where(h, F.col("_tag") & (F.col("entity") == "ORDER"))
    kept_o = store.write("work_orders", o_keep.select(*t.work_orders.columns))
    kept_h = store.write("status_history", h_keep.select(*t.status_history.columns))
    spark_ = spark
    rows = [
        ("work_orders", o_gone.count(), kept_o.count()),
        ("status_history", h_gone.count(), kept_h.count()),
    ]
    return spark_.createDataFrame(rows, "table_name string, deleted_rows bigint, remaining_rows bigint")


def table_inventory(spark, folder):
    """Exact row counts of the operational tables and the derived tables they yield."""
    from functools import reduce
    from pyspark.sql import DataFrame as _DF
    from plantpulse.plans.store import path_exists
    from plantpulse.sources import schemas
    t = _t(spark, folder)
    parts = []
    for name in ["assets", "readings", "users", "work_orders", "permits", "lockouts", "status_history"]:
        if not path_exists(spark, t.path(name)):
            t.use(name, spark.createDataFrame([], schemas.OPERATIONAL[name]))
        df = t.table(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit("operational").alias("layer"), "row_count"))
    h = _health(t)
    derived = {
        "daily_readings": health.daily_readings(t.readings),
        "asset_health": h,
        "site_kpis": health.site_kpis(t.assets, t.work_orders, h, AS_OF, updated_at=AS_OF),
    }
    for name, df in derived.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit("derived").alias("layer"), "row_count"))
    return reduce(_DF.unionByName, parts)


def ingest_readings(spark, folder):
    """Clean, de-duplicated readings written partitioned by day; unknown assets quarantined."""
    from plantpulse.sources.ingest import READING_COLS, append_new, known_readings, split_readings
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    root = work_folder(spark, "ingest")
    clean, bad = split_readings(t.readings, t.assets)
    append_new(clean, None, f"{root}/readings", READING_COLS + ["day"], partition_by=["day"])
    append_new(bad, None, f"{root}/quarantine", READING_COLS + ["reason"])
    stored = spark.read.parquet(f"{root}/readings")
    # A second load of the same input adds nothing.
    append_new(known_readings(t.readings, t.assets), stored, f"{root}/readings", READING_COLS + ["day"], partition_by=["day"])
    return spark.read.parquet(f"{root}/readings").select(*READING_COLS, "day")


def refresh_derived_tables(spark, folder):
    """One refresh pass: upsert daily readings, health and KPIs; publish changed rows."""
    from plantpulse.plans.refresh import refresh_pass
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    root = work_folder(spark, "refresh")
    report = refresh_pass(t.readings, t.assets, t.work_orders, TableStore(spark, f"{root}/derived"),
                          TableStore(spark, f"{root}/serving"), AS_OF)
    for name, counts in report.changes.items():
        log.info("refresh %s: %s", name, counts)
    return report.tables["site_kpis"]


def publish_snapshot(spark, folder):
    """Full copies of the registry and the three derived tables to the serving store."""
    from plantpulse.plans.refresh import publish_snapshot as publish
    from plantpulse.plans.store import TableStore
    from plantpulse.session import work_folder
    t = _t(spark, folder)
    serving = TableStore(spark, work_folder(spark, "serving"))
    h = _health(t)
    out = publish(serving, {
        "assets": registry(t.assets),
        "daily_readings": health.daily_readings(t.readings),
        "asset_health": h,
        "site_kpis": health.site_kpis(t.assets, t.work_orders, h, AS_OF, updated_at=AS_OF),
    })
    return out["assets"]


def what_if_health(spark, folder):
    """Health of the busiest registered asset if its last reading continued, scaled, for three hours."""
    from plantpulse.operators import scenario
    t = _t(spark, folder)
    known = t.readings.join(t.assets.select("asset_id").distinct(), "asset_id", "left_semi")
    busiest = known.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.desc("_n"), F.asc("asset_id")).limit(1).select("asset_id")
    factors = {"vibration": 3.0, "temperature": 1.02, "pressure": 1.0, "current": 1.05}
    extended = scenario.scenario_overlay(t.readings, busiest, factors, steps=18, step_minutes=10)
    h = health.asset_health(extended, t.assets, t.work_orders, updated_at=AS_OF)
    return h.join(busiest, "asset_id", "left_semi").select(
        "asset_id", "health_score", "risk", "failure_prob_30d", "dominant_signal", "dominant_pct", "recommendation"
    )


def expected_profile(spark, folder):
    """Nominal signal values on an asset x 10-minute grid over 30 days."""
    from plantpulse.operators import scenario
    start = datetime(2026, 5, 2, tzinfo=timezone.utc)
    return scenario.expected_profile(registry(_t(spark, folder).assets), start, steps=4320, step_minutes=10)


def learned_failure_risk(spark, folder):
    """Model-predicted 30-day failure probability per monitored asset."""
    from plantpulse.operators import risk_model
    t = _t(spark, folder)
    known = t.readings.join(t.assets.select("asset_id").distinct(), "asset_id", "left_semi")
    return risk_model.learned_failure_risk(health.daily_readings(known), t.work_orders)


def order_detail(spark, folder):
    """Each enriched current order with its audit timeline and its permits, newest first."""
    t = _t(spark, folder)
    return views.order_detail(t.work_orders, t.users, t.assets, t.permits, t.status_history)


# --- monitoring ----------------------------------------------------------------

def time_in_status(spark, folder):
    """How long orders stay in each workflow status, by site, and how many wait there now."""
    t = _t(spark, folder)
    return monitoring.time_in_status(t.status_history, t.work_orders, AS_OF)


def downtime_calendar(spark, folder):
    """Hours each asset was down on each day."""
    return monitoring.downtime_calendar(_t(spark, folder).work_orders)


def sensor_faults(spark, folder):
    """Sensors that are missing, stuck or failing."""
    t = _t(spark, folder)
    return monitoring.sensor_faults(t.readings, t.assets)


def deviation_episodes(spark, folder):
    """When each signal left its normal range, how far, and whether it has come back."""
    t = _t(spark, folder)
    return monitoring.deviation_episodes(t.readings, t.assets)


def joint_anomalies(spark, folder):
    """Readings whose signals don't go together as they normally do on their asset, though each alone looks normal."""
    t = _t(spark, folder)
    return joint.joint_anomalies(t.readings, t.assets)


# --- reliability ---------------------------------------------------------------

def failure_free_time(spark, folder):
    """Share of runs between failures that last longer than so many days, by asset kind."""
    t = _t(spark, folder)
    return reliability.failure_free_time(t.work_orders, t.assets, AS_OF)


def drift_forecast(spark, folder):
    """Where each signal will be in 30 days at its present drift, and when it turns critical."""
    t = _t(spark, folder)
    return reliability.drift_forecast(t.readings, t.assets)


def repair_effect(spark, folder):
    """Whether each signal came back to normal with each finished repair."""
    t = _t(spark, folder)
    return reliability.repair_effect(t.work_orders, t.readings, t.assets)


def health_backtest(spark, folder):
    """How often, and how soon, each risk class was followed by a failure within a week."""
    t = _t(spark, folder)
    return reliability.failures_after(timeline.risk_days(t.readings, t.assets, t.work_orders, FIRST_DAY, LAST_DAY - timedelta(7)), t.work_orders)


# --- safety and backlog --------------------------------------------------------

def running_while_locked(spark, folder):
    """Electrical padlocks under which the locked asset drew current."""
    t = _t(spark, folder)
    return safety.running_while_locked(t.lockouts, t.permits, t.work_orders, t.readings)


def work_outside_permit(spark, folder):
    """Orders worked on at times without a valid permit."""
    t = _t(spark, folder)
    return safety.work_outside_permit(t.work_orders, t.permits, AS_OF)


def plan_open_orders(spark, folder):
    """Every open order after planning, with technicians assigned evenly."""
    t = _t(spark, folder)
    return backlog.plan_open_orders(t.work_orders, t.users, t.status_history, work_folder(spark, "planning"), AS_OF)


def merge_duplicate_orders(spark, folder):
    """Backlog orders that report the same work, all but one of each set cancelled unless in progress."""
    t = _t(spark, folder)
    return backlog.merge_duplicate_orders(t.work_orders, t.permits, t.status_history, work_folder(spark, "duplicates"), AS_OF)
