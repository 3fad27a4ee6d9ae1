-- Baseline (older than 10 days before the asset's last reading) and recent
-- (last 6 hours) means per registered asset and signal.
WITH r AS (SELECT DISTINCT * FROM readings WHERE asset_id IN (SELECT asset_id FROM assets)),
e AS (SELECT asset_id, max(ts) AS last_reading_at FROM r GROUP BY 1),
w AS (
  SELECT e.asset_id, e.last_reading_at,
    avg(CASE WHEN r.ts < e.last_reading_at - INTERVAL 10 DAY THEN vibration END) AS b_vibration,
    avg(CASE WHEN r.ts >= e.last_reading_at - INTERVAL 6 HOUR THEN vibration END) AS r_vibration,
    avg(CASE WHEN r.ts < e.last_reading_at - INTERVAL 10 DAY THEN temperature END) AS b_temperature,
    avg(CASE WHEN r.ts >= e.last_reading_at - INTERVAL 6 HOUR THEN temperature END) AS r_temperature,
    avg(CASE WHEN r.ts < e.last_reading_at - INTERVAL 10 DAY THEN pressure END) AS b_pressure,
    avg(CASE WHEN r.ts >= e.last_reading_at - INTERVAL 6 HOUR THEN pressure END) AS r_pressure,
    avg(CASE WHEN r.ts < e.last_reading_at - INTERVAL 10 DAY THEN "current" END) AS b_current,
    avg(CASE WHEN r.ts >= e.last_reading_at - INTERVAL 6 HOUR THEN "current" END) AS r_current
  FROM e JOIN r USING (asset_id) GROUP BY 1, 2
),
s AS (
  SELECT asset_id, last_reading_at, 'vibration' AS signal, b_vibration AS baseline, r_vibration AS recent, 1.00 AS sensitivity FROM w
  UNION ALL SELECT asset_id, last_reading_at, 'temperature', b_temperature, r_temperature, 0.25 FROM w
  UNION ALL SELECT asset_id, last_reading_at, 'pressure', b_pressure, r_pressure, 0.35 FROM w
  UNION ALL SELECT asset_id, last_reading_at, 'current', b_current, r_current, 0.40 FROM w
)
SELECT asset_id, signal, last_reading_at, baseline, recent,
  CASE WHEN baseline <> 0 THEN recent / baseline - 1 END AS deviation,
  CAST(sensitivity AS DOUBLE) AS sensitivity,
  abs(CASE WHEN baseline <> 0 THEN recent / baseline - 1 END) / sensitivity AS normalized
FROM s
