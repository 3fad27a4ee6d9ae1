-- Who gets which order is open, as long as the load is even.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM work_orders ORDER BY order_id, version DESC),
t AS (SELECT DISTINCT site FROM users WHERE active AND role = 'TECHNICIAN' AND site IS NOT NULL)
SELECT order_id, o.site, CASE WHEN assignee_id IS NOT NULL OR t.site IS NOT NULL THEN 'PLANNED' ELSE 'OPEN' END AS status,
  version + (assignee_id IS NOT NULL OR t.site IS NOT NULL)::INT AS version, assignee_id IS NULL AND t.site IS NOT NULL AS newly_assigned
FROM o LEFT JOIN t ON t.site = o.site WHERE status = 'OPEN'
