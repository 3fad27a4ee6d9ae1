WITH r AS (SELECT DISTINCT * FROM readings WHERE asset_id IN (SELECT asset_id FROM assets)),
s AS (
  SELECT asset_id, ts, 'vibration' AS signal, 1.0 AS width, vibration AS x FROM r UNION ALL SELECT asset_id, ts, 'temperature', 0.25, temperature FROM r
  UNION ALL SELECT asset_id, ts, 'pressure', 0.35, pressure FROM r UNION ALL SELECT asset_id, ts, 'current', 0.4, "current" FROM r
),
e AS (SELECT asset_id, max(ts) AS last FROM r GROUP BY 1),
u AS (SELECT s.*, last FROM s JOIN e USING (asset_id) WHERE isfinite(x) AND x <> -9999),
b AS (SELECT asset_id, signal, avg(x) AS base FROM u WHERE ts < last - INTERVAL 10 DAY GROUP BY ALL),
d AS (SELECT asset_id, signal, width, date_diff('day', last::DATE, ts::DATE) AS day, avg(x) AS mean FROM u WHERE ts::DATE > last::DATE - 10 GROUP BY ALL),
l AS (SELECT asset_id, signal, width, regr_slope(mean, day) AS slope, regr_intercept(mean, day) AS level FROM d GROUP BY ALL HAVING count(*) >= 3),
t AS (SELECT *, CASE WHEN abs(level - base) >= width * abs(base) THEN 0 WHEN slope > 0 THEN (base + width * abs(base) - level) / slope
  WHEN slope < 0 THEN (base - width * abs(base) - level) / slope END AS ahead FROM l JOIN b USING (asset_id, signal) WHERE base <> 0)
SELECT asset_id, signal, level, level + 30 * slope AS level_in_30_days, CASE WHEN ahead <= 30 THEN ahead END AS days_to_critical FROM t
