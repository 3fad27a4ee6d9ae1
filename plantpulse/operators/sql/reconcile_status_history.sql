-- Current orders whose status differs from the last status of their audit trail.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
ev AS (SELECT DISTINCT * FROM status_history WHERE entity = 'ORDER' AND to_status NOT IN ('LOCK_APPLIED', 'LOCK_REMOVED')),
last AS (
  SELECT entity_id AS order_id, arg_max(to_status, (created_at, event_id)) AS history_status, count(*) AS events
  FROM ev GROUP BY 1
)
SELECT order_id, status, history_status, coalesce(events, 0) AS events
FROM cur LEFT JOIN last USING (order_id)
WHERE status IS DISTINCT FROM history_status
