-- Per site: open current orders and open P1 or P2 ones.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT site,
  count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS open_orders,
  count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED') AND priority IN ('P1', 'P2')) AS urgent_open
FROM cur GROUP BY 1
