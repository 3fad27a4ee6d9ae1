-- Open and open corrective current orders per asset.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT asset_id,
  count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS open_orders,
  count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED') AND kind = 'CORRECTIVE') AS open_corrective
FROM cur GROUP BY 1
