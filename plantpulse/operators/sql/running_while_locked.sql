WITH o AS (SELECT DISTINCT ON (order_id) * FROM work_orders ORDER BY order_id, version DESC),
p AS (SELECT DISTINCT ON (permit_id) * FROM permits ORDER BY permit_id, version DESC),
l AS (SELECT DISTINCT * FROM lockouts WHERE energy_kind = 'ELECTRICAL'),
r AS (SELECT *, coalesce(isfinite("current") AND "current" > 0, false) AS runs FROM (SELECT DISTINCT * FROM readings))
SELECT lockout_id, o.order_id, o.asset_id, count(*) AS readings, count(*) FILTER (runs) AS running,
  min(ts) FILTER (runs) AS first_running_at, max(ts) FILTER (runs) AS last_running_at, max("current") FILTER (runs) AS max_current
FROM l JOIN p USING (permit_id) JOIN o ON o.order_id = p.order_id
JOIN r ON r.asset_id = o.asset_id AND ts >= applied_at AND (removed_at IS NULL OR ts < removed_at)
GROUP BY ALL HAVING count(*) FILTER (runs) > 0
