"""Load-test statistics against brute-force pandas over the request log."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from plantpulse.operators import latency
from plantpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def log(spark, small):
    return Tables(spark, small).request_log


@pytest.fixture(scope="module")
def pdf(log):
    return log.toPandas()


def _r1(x):
    """Half-up rounding to one place on the shortest decimal form."""
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def _pick(values, pct):
    v = sorted(values)
    n = len(v)
    return v[min(n - 1, n * pct // 100)] if n else None


def test_latency_summary(log, pdf):
    got = {r.operation: r for r in latency.latency_summary(log).collect()}
    ok = pdf[(~pdf.failed) & pdf.latency_ms.notna()]
    span = (pdf.ts.max() - pdf.ts.min()).total_seconds()
    groups = {op: g for op, g in ok.groupby("operation")}
    groups["ALL"] = ok
    for op, g in groups.items():
        r = got[op]
        assert r.executions == len(g)
        assert r.p50_ms == _r1(_pick(g.latency_ms.tolist(), 50))
        assert r.p95_ms == _r1(_pick(g.latency_ms.tolist(), 95))
        assert math.isclose(r.rate_per_s, len(g) / span)
    assert got["ALL"].errors == int(pdf.failed.sum())


def test_rolling_latency(log, pdf):
    got = {r.request_id: r for r in latency.rolling_latency(log, 30).collect()}
    ok = pdf[(~pdf.failed) & pdf.latency_ms.notna()].sort_values(["operation", "ts", "request_id"])
    for _, g in ok.groupby("operation"):
        roll = g.latency_ms.rolling(30, min_periods=1)
        for rid, m, x in zip(g.request_id, roll.mean(), roll.max()):
            assert math.isclose(got[rid].rolling_mean, m, rel_tol=1e-9) and got[rid].rolling_max == x
    assert len(got) == len(ok)


def test_top_statements(log, pdf):
    got = latency.top_statements(log, 10).orderBy("rank").collect()
    ok = pdf[(~pdf.failed) & pdf.latency_ms.notna()].copy()
    ok["key"] = ok.statement.map(lambda s: re.sub(r"[ \t\n]+", " ", s))
    agg = ok.groupby("key").latency_ms.agg(["count", "sum"]).reset_index().sort_values(["sum", "key"], ascending=[False, True])
    want = agg.head(10)
    assert [r.text for r in got] == [k[:90] for k in want.key]
    assert [r.calls for r in got] == list(want["count"])


def test_approx_quantiles_rank_error(log, pdf):
    ok = pdf[(~pdf.failed) & pdf.latency_ms.notna()]
    for r in latency.approx_latency_quantiles(log).collect():
        v = sorted(ok[ok.operation == r.operation].latency_ms)
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert x in v
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            tol = max(1, 0.01 * n)
            assert any(abs(k - q * n) <= tol + 1 for k in ranks)


def test_windowed_throughput(log, pdf):
    got = {r.window_start.replace(tzinfo=None): r for r in latency.windowed_throughput(log, 10).collect()}
    p = pdf.copy()
    p["w"] = p.ts.dt.tz_localize(None).dt.floor("10s") if p.ts.dt.tz is None else p.ts.dt.tz_convert(None).dt.floor("10s")
    for w, g in p.groupby("w"):
        ok = g[(~g.failed) & g.latency_ms.notna()]
        r = got[pd.Timestamp(w).to_pydatetime()]
        assert r.requests == len(ok) and r.errors == int(g.failed.sum())
        assert r.p50_ms == (_r1(_pick(ok.latency_ms.tolist(), 50)) if len(ok) else None)
    assert len(got) == p.w.nunique()
