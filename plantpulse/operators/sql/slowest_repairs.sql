-- Ten assets with the longest mean start-to-finish hours over completed current orders.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
a AS (
  SELECT asset_id,
    CAST(sum(epoch_us(completed_at) - epoch_us(started_at)) FILTER (WHERE started_at IS NOT NULL AND completed_at IS NOT NULL) AS DOUBLE)
      / (count(*) FILTER (WHERE started_at IS NOT NULL AND completed_at IS NOT NULL) * 3600000000.0) AS mean_hours
  FROM cur WHERE status = 'COMPLETED' GROUP BY 1
)
SELECT asset_id, mean_hours, CAST(row_number() OVER (ORDER BY mean_hours DESC NULLS FIRST, asset_id) AS INTEGER) AS rank
FROM a ORDER BY mean_hours DESC NULLS FIRST, asset_id LIMIT 10
