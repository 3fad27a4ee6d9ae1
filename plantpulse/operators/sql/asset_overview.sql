-- Registry with health and open-order count, worst score first, unscored last.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
o AS (SELECT asset_id, count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS open_orders FROM cur GROUP BY 1),
reg AS (SELECT DISTINCT asset_id, name, kind, site, criticality FROM assets)
SELECT reg.*, h.health_score, h.risk, h.dominant_signal, h.last_reading_at, coalesce(o.open_orders, 0) AS open_orders,
  CAST(row_number() OVER (ORDER BY h.health_score ASC NULLS LAST, reg.asset_id) AS INTEGER) AS position
FROM reg LEFT JOIN asset_health h USING (asset_id) LEFT JOIN o USING (asset_id)
