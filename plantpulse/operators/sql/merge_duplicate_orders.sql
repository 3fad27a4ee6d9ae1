WITH o AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')) AS name, list_position(['IN_PROGRESS', 'AWAITING_PERMIT', 'PLANNED', 'OPEN'], status) AS place
  FROM (SELECT DISTINCT ON (order_id) * FROM work_orders ORDER BY order_id, version DESC)
),
b AS (SELECT * FROM o WHERE place IS NOT NULL AND asset_id IS NOT NULL AND kind IS NOT NULL AND name IS NOT NULL),
s AS (
  SELECT *, count(*) OVER same AS n, min(priority) OVER same AS urgent,
    first_value(order_id) OVER (PARTITION BY asset_id, kind, name ORDER BY place, order_id) AS kept_order_id
  FROM b WINDOW same AS (PARTITION BY asset_id, kind, name)
),
a AS (SELECT *, CASE WHEN order_id = kept_order_id THEN 'keep' WHEN status = 'IN_PROGRESS' THEN 'stay' ELSE 'cancel' END AS action FROM s WHERE n > 1),
p AS (
  SELECT order_id, count(*) AS pending FROM (SELECT DISTINCT ON (permit_id) * FROM permits ORDER BY permit_id, version DESC)
  WHERE status IN ('REQUESTED', 'APPROVED') GROUP BY 1
)
SELECT order_id, kept_order_id, action, CASE action WHEN 'keep' THEN urgent ELSE priority END AS priority,
  CASE action WHEN 'cancel' THEN coalesce(pending, 0) ELSE 0 END AS cancelled_permits
FROM a LEFT JOIN p USING (order_id)
