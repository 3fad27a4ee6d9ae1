-- Site KPIs at 2026-06-01 00:00 UTC from the registry, current orders and the
-- health result; exact half-up rounding through integer arithmetic.
WITH reg AS (SELECT site, count(DISTINCT asset_id) AS n FROM (SELECT DISTINCT * FROM assets) GROUP BY 1),
cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
o AS (
  SELECT site,
    sum(CAST(downtime_hours * 100 AS BIGINT)) FILTER (WHERE status = 'COMPLETED' AND completed_at >= TIMESTAMPTZ '2026-05-02 00:00:00+00') AS down_c,
    sum(CAST(downtime_hours * 100 AS BIGINT)) FILTER (WHERE status = 'COMPLETED' AND kind = 'CORRECTIVE' AND downtime_hours IS NOT NULL AND completed_at >= TIMESTAMPTZ '2026-05-02 00:00:00+00') AS mt_c,
    count(*) FILTER (WHERE status = 'COMPLETED' AND kind = 'CORRECTIVE' AND downtime_hours IS NOT NULL AND completed_at >= TIMESTAMPTZ '2026-05-02 00:00:00+00') AS mt_n,
    count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS backlog
  FROM cur GROUP BY 1
),
h AS (
  SELECT site, count(*) FILTER (WHERE risk IN ('HIGH', 'CRITICAL')) AS high,
         sum(CAST(round(health_score * 10) AS BIGINT)) AS ht, count(health_score) AS hn
  FROM asset_health GROUP BY 1
),
j AS (
  SELECT reg.site, reg.n, coalesce(o.down_c, 0) AS down_c, o.mt_c, coalesce(o.mt_n, 0) AS mt_n, coalesce(o.backlog, 0) AS backlog,
         coalesce(h.high, 0) AS high, h.ht, coalesce(h.hn, 0) AS hn
  FROM reg LEFT JOIN o USING (site) LEFT JOIN h USING (site)
)
SELECT site, DATE '2026-06-01' AS day,
  sign(360000 * n - 5 * down_c) * ((2 * abs(360000 * n - 5 * down_c) + 36 * n) // (72 * n)) / 100.0 AS availability_pct,
  CASE WHEN mt_n > 0 THEN sign(mt_c) * ((2 * abs(mt_c) + 10 * mt_n) // (20 * mt_n)) / 10.0 END AS mttr_hours,
  CAST(backlog AS BIGINT) AS backlog, CAST(high AS BIGINT) AS high_risk_assets,
  CASE WHEN hn > 0 THEN sign(ht) * ((2 * abs(ht) + hn) // (2 * hn)) / 10.0 END AS mean_health
FROM j
