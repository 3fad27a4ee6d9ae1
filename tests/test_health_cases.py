"""Edge cases of the health model on readings built here."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from plantpulse.operators import health
from plantpulse.sources import schemas

END = datetime(2026, 5, 31, 12, tzinfo=timezone.utc)


def _assets(spark, ids):
    return spark.createDataFrame([(a, a, "PUMP", "S", None, "A", None, "m", None, None) for a in ids], schemas.ASSETS)


def _orders(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.WORK_ORDERS)


def _series(asset, recent, base=(2.0, 60.0, 90.0, 180.0), days=20, null_signal=None):
    """Hourly readings for ``days`` days ending at END; the last 6 hours use ``recent`` factors."""
    rows = []
    n = days * 24
    for i in range(n + 1):
        ts = END - timedelta(hours=n - i)
        f = recent if ts >= END - timedelta(hours=6) else (1.0, 1.0, 1.0, 1.0)
        vals = [b * k for b, k in zip(base, f)]
        if null_signal is not None:
            vals[null_signal] = None
        rows.append((asset, "S", "PUMP", ts, *vals, ts))
    return rows


def _health(spark, rows, assets, orders=()):
    r = spark.createDataFrame(rows, schemas.READINGS)
    return {x.asset_id: x for x in health.asset_health(r, _assets(spark, assets), _orders(spark, orders), END).collect()}


def test_drift_scores_and_classes(spark):
    rows = _series("V", (2.2, 1.0, 1.0, 1.0)) + _series("T", (1.0, 1.1, 1.0, 1.0)) + _series("N", (1.0, 1.0, 1.0, 1.0))
    h = _health(spark, rows, ["V", "T", "N"])
    # vibration +120%: 100 - 60*1.2 - 15*0.3 = 23.5
    assert h["V"].health_score == 23.5 and h["V"].risk == "CRITICAL"
    assert (h["V"].dominant_signal, h["V"].dominant_direction, h["V"].dominant_pct) == ("vibration", "above", 120)
    assert h["V"].recommendation == "inspect_bearings_alignment"
    # temperature +10% over sensitivity 0.25: n = 0.4; 100 - 24 - 1.5 = 74.5
    assert h["T"].health_score == 74.5 and h["T"].risk == "MEDIUM"
    assert h["N"].health_score == 100.0 and h["N"].dominant_signal == "none" and h["N"].dominant_pct is None
    assert h["N"].failure_prob_30d == 0.001 and h["N"].has_baseline


def test_null_signal_and_short_history_score_full(spark):
    rows = _series("Z", (3.0, 1.0, 1.0, 1.0), null_signal=2) + _series("S", (3.0, 1.0, 1.0, 1.0), days=5)
    h = _health(spark, rows, ["Z", "S", "NOREADINGS"])
    assert h["Z"].health_score == 100.0 and h["Z"].risk == "LOW"
    assert h["Z"].has_baseline is False
    assert h["S"].health_score == 100.0 and h["S"].has_baseline is False and h["S"].dominant_signal is None
    assert "NOREADINGS" not in h


def test_zero_baseline_gives_null_deviation(spark):
    rows = _series("C", (1.0, 1.0, 1.0, 1.0), base=(2.0, 60.0, 90.0, 0.0))
    r = spark.createDataFrame(rows, schemas.READINGS)
    dev = {x.signal: x for x in health.signal_deviations(r, _assets(spark, ["C"])).collect()}
    assert dev["current"].deviation is None and dev["current"].normalized is None
    assert dev["vibration"].deviation == 0.0


def test_open_corrective_orders_lower_the_score(spark):
    t0 = END - timedelta(days=2)
    order = (1, "WO-1", "V", "S", "CORRECTIVE", "P2", "OPEN", "MANUAL", "abc", None, 1, None, t0, None, None, None,
             None, 1, t0)
    rows = _series("V", (1.0, 1.0, 1.0, 1.0))
    h = _health(spark, rows, ["V"], [order])
    assert h["V"].health_score == 95.0 and h["V"].open_corrective == 1


def test_window_edges(spark):
    # A reading exactly 6 hours before the last one is recent; one exactly 10 days before is not baseline.
    rows = [
        ("E", "S", "PUMP", END - timedelta(days=10), 100.0, 1.0, 1.0, 1.0, END),
        ("E", "S", "PUMP", END - timedelta(days=11), 1.0, 1.0, 1.0, 1.0, END),
        ("E", "S", "PUMP", END - timedelta(hours=6), 3.0, 1.0, 1.0, 1.0, END),
        ("E", "S", "PUMP", END, 1.0, 1.0, 1.0, 1.0, END),
        ("E", "S", "PUMP", END, 1.0, 1.0, 1.0, 1.0, END),
    ]
    r = spark.createDataFrame(rows, schemas.READINGS)
    dev = {x.signal: x for x in health.signal_deviations(r, _assets(spark, ["E"])).collect()}
    assert dev["vibration"].baseline == 1.0
    assert dev["vibration"].recent == 2.0
