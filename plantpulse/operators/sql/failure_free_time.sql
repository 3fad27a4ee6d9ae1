WITH o AS (SELECT DISTINCT ON (order_id) * FROM work_orders ORDER BY order_id, version DESC),
k AS (SELECT asset_id, min(upper(kind)) AS kind FROM assets GROUP BY 1),
f AS (SELECT DISTINCT k.kind, asset_id, opened_at FROM o JOIN k USING (asset_id) WHERE o.kind = 'CORRECTIVE' AND opened_at < TIMESTAMP '2026-06-01'),
n AS (SELECT *, lead(opened_at) OVER (PARTITION BY asset_id ORDER BY opened_at) AS next FROM f),
r AS (SELECT kind, next IS NOT NULL AS failed, (epoch_us(coalesce(next, TIMESTAMP '2026-06-01')) - epoch_us(opened_at)) // 86400000000 AS days FROM n),
c AS (
  SELECT a.kind, a.days, (SELECT count(*) FROM r b WHERE b.kind = a.kind AND b.days >= a.days) AS at_risk, count(*) AS failed
  FROM r a WHERE failed GROUP BY a.kind, a.days
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY kind ORDER BY days) AS survival FROM c
