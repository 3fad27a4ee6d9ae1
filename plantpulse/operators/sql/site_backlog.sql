-- Per site over current orders: open, open P1, in progress, analytics origin.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT site,
  count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS open_orders,
  count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED') AND priority = 'P1') AS open_p1,
  count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress,
  count(*) FILTER (WHERE origin = 'ANALYTICS') AS analytics_orders
FROM cur GROUP BY 1
