-- Backlog and all-time mean corrective downtime per asset, ranked by backlog.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
a AS (
  SELECT asset_id, count(*) FILTER (WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS backlog,
         CAST(avg(downtime_hours) FILTER (WHERE kind = 'CORRECTIVE') AS DOUBLE) AS mttr_hours
  FROM cur GROUP BY 1
)
SELECT asset_id, backlog, mttr_hours, CAST(row_number() OVER (ORDER BY backlog DESC, asset_id) AS INTEGER) AS rank FROM a
