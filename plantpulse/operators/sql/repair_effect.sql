WITH o AS (SELECT DISTINCT ON (order_id) * FROM work_orders ORDER BY order_id, version DESC),
c AS (SELECT * FROM o WHERE kind = 'CORRECTIVE' AND status = 'COMPLETED' AND completed_at IS NOT NULL AND asset_id IN (SELECT asset_id FROM assets)),
r AS (SELECT DISTINCT * FROM readings WHERE asset_id IN (SELECT asset_id FROM assets)),
s AS (
  SELECT asset_id, ts, 'vibration' AS signal, vibration AS x FROM r UNION ALL SELECT asset_id, ts, 'temperature', temperature FROM r
  UNION ALL SELECT asset_id, ts, 'pressure', pressure FROM r UNION ALL SELECT asset_id, ts, 'current', "current" FROM r
),
u AS (SELECT * FROM s WHERE isfinite(x) AND x <> -9999),
e AS (SELECT asset_id, max(ts) AS last FROM r GROUP BY 1),
b AS (SELECT asset_id, signal, avg(x) AS baseline FROM u JOIN e USING (asset_id) WHERE ts < last - INTERVAL 10 DAY GROUP BY ALL),
w (signal, width) AS (VALUES ('vibration', 1.0), ('temperature', 0.25), ('pressure', 0.35), ('current', 0.4)),
m AS (
  SELECT order_id, u.signal, avg(x) FILTER (ts >= opened_at - INTERVAL 6 HOUR AND ts < opened_at) AS before,
    avg(x) FILTER (ts >= completed_at AND ts < completed_at + INTERVAL 6 HOUR) AS after
  FROM c JOIN u USING (asset_id) GROUP BY ALL
),
f AS (
  SELECT c.order_id, c.asset_id, w.signal, baseline, before, after,
    CASE WHEN baseline <> 0 THEN abs(before / baseline - 1) / width >= 0.15 END AS off_before,
    CASE WHEN baseline <> 0 THEN abs(after / baseline - 1) / width >= 0.15 END AS off_after
  FROM c CROSS JOIN w LEFT JOIN m USING (order_id, signal) LEFT JOIN b ON b.asset_id = c.asset_id AND b.signal = w.signal
)
SELECT order_id, asset_id, signal, baseline, before, after,
  CASE WHEN off_before IS NULL OR off_after IS NULL THEN 'unknown' WHEN off_before AND off_after THEN 'still_off'
    WHEN off_before THEN 'restored' WHEN off_after THEN 'went_off' ELSE 'normal' END AS effect
FROM f
