"""Declared schemas of the operational, derived and feed tables."""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampType(), T.DateType(), T.BooleanType()
_STRS = T.ArrayType(T.StringType())
DOWNTIME = T.DecimalType(8, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ASSETS = _schema(
    ("asset_id", _S), ("name", _S), ("kind", _S), ("site", _S), ("system", _S),
    ("criticality", _S), ("maker", _S), ("model", _S), ("power_kw", _I),
    ("installed_on", _DATE),
)

READINGS = _schema(
    ("asset_id", _S), ("site", _S), ("kind", _S), ("ts", _TS),
    ("vibration", _D), ("temperature", _D), ("pressure", _D), ("current", _D),
    ("received_at", _TS),
)

USERS = _schema(
    ("user_id", _L), ("name", _S), ("email", _S), ("role", _S), ("site", _S),
    ("active", _B), ("created_at", _TS),
)

WORK_ORDERS = _schema(
    ("order_id", _L), ("number", _S), ("asset_id", _S), ("site", _S), ("kind", _S),
    ("priority", _S), ("status", _S), ("origin", _S), ("title", _S),
    ("description", _S), ("requester_id", _L), ("assignee_id", _L),
    ("opened_at", _TS), ("due_on", _DATE), ("started_at", _TS),
    ("completed_at", _TS), ("downtime_hours", DOWNTIME), ("version", _I),
    ("updated_at", _TS),
)

PERMITS = _schema(
    ("permit_id", _L), ("number", _S), ("order_id", _L), ("kind", _S), ("status", _S),
    ("hazards", _STRS), ("controls", _S), ("validity_hours", _I),
    ("requester_id", _L), ("approver_id", _L), ("decision_comment", _S),
    ("valid_from", _TS), ("valid_to", _TS), ("created_at", _TS),
    ("decided_at", _TS), ("version", _I), ("updated_at", _TS),
    ("requires_lockout", _B),
)

LOCKOUTS = _schema(
    ("lockout_id", _L), ("permit_id", _L), ("isolation_point", _S),
    ("energy_kind", _S), ("padlock", _S), ("applied_by", _L), ("applied_at", _TS),
    ("removed_by", _L), ("removed_at", _TS),
)

STATUS_HISTORY = _schema(
    ("event_id", _L), ("entity", _S), ("entity_id", _L), ("from_status", _S),
    ("to_status", _S), ("user_id", _L), ("comment", _S), ("created_at", _TS),
)

COMMAND_PAYLOAD = _schema(
    ("asset_id", _S), ("kind", _S), ("priority", _S), ("title", _S),
    ("description", _S), ("assignee_id", _L), ("due_on", _DATE), ("origin", _S),
    ("permit_kind", _S), ("hazards", _STRS), ("controls", _S),
    ("validity_hours", _I), ("requires_lockout", _B), ("downtime_hours", DOWNTIME),
    ("isolation_point", _S), ("energy_kind", _S), ("padlock", _S),
)

COMMANDS = _schema(
    ("seq", _L), ("ts", _TS), ("action", _S), ("user_id", _L), ("order_id", _L),
    ("permit_id", _L), ("lockout_id", _L), ("expected_version", _I),
    ("to_status", _S), ("comment", _S), ("set_fields", _STRS),
    ("payload", COMMAND_PAYLOAD),
)

SHIFT_LOG = _schema(
    ("seq", _L), ("ts", _TS), ("action", _S), ("user_id", _L), ("order_id", _L),
    ("order_ref", _L), ("permit_ref", _L), ("lock_ref", _L), ("expected_version", _I),
    ("to_status", _S), ("comment", _S), ("set_fields", _STRS),
    ("payload", COMMAND_PAYLOAD),
)

REQUEST_LOG = _schema(
    ("request_id", _L), ("ts", _TS), ("operation", _S), ("statement", _S),
    ("latency_ms", _D), ("failed", _B),
)

DAILY_READINGS = _schema(
    ("asset_id", _S), ("day", _DATE), ("vibration", _D), ("temperature", _D),
    ("pressure", _D), ("current", _D),
)

ASSET_HEALTH = _schema(
    ("asset_id", _S), ("site", _S), ("health_score", _D), ("risk", _S),
    ("failure_prob_30d", _D), ("dominant_signal", _S), ("dominant_direction", _S),
    ("dominant_pct", _L), ("recommendation", _S), ("open_corrective", _L),
    ("last_reading_at", _TS), ("has_baseline", _B), ("updated_at", _TS),
)

SITE_KPIS = _schema(
    ("site", _S), ("day", _DATE), ("availability_pct", _D), ("mttr_hours", _D),
    ("backlog", _L), ("high_risk_assets", _L), ("mean_health", _D),
    ("updated_at", _TS),
)

OPERATIONAL = {
    "assets": ASSETS,
    "readings": READINGS,
    "readings_next": READINGS,
    "users": USERS,
    "work_orders": WORK_ORDERS,
    "permits": PERMITS,
    "lockouts": LOCKOUTS,
    "status_history": STATUS_HISTORY,
    "commands": COMMANDS,
    "shift_log": SHIFT_LOG,
    "request_log": REQUEST_LOG,
}

DERIVED = {
    "daily_readings": DAILY_READINGS,
    "asset_health": ASSET_HEALTH,
    "site_kpis": SITE_KPIS,
}

KEYS = {
    "assets": ["asset_id"],
    "users": ["user_id"],
    "work_orders": ["order_id"],
    "permits": ["permit_id"],
    "lockouts": ["lockout_id"],
    "status_history": ["event_id"],
    "commands": ["seq"],
    "shift_log": ["seq"],
    "request_log": ["request_id"],
    "daily_readings": ["asset_id", "day"],
    "asset_health": ["asset_id"],
    "site_kpis": ["site", "day"],
}
