-- Values that must be unique but occur more than once.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1)
SELECT 'users' AS table_name, 'email_unique' AS rule, email AS key_value, count(*) AS occurrences
FROM (SELECT DISTINCT * FROM users) WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'work_orders', 'number_unique', number, count(DISTINCT order_id) FROM cur WHERE number IS NOT NULL GROUP BY number HAVING count(DISTINCT order_id) > 1
UNION ALL
SELECT 'permits', 'one_active_permit', CAST(order_id AS VARCHAR), count(DISTINCT permit_id) FROM cp
WHERE status IN ('APPROVED', 'IN_PROGRESS') AND order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT permit_id) > 1
UNION ALL
SELECT 'lockouts', 'padlock_in_use', padlock, count(*) FROM (SELECT DISTINCT * FROM lockouts WHERE removed_at IS NULL)
WHERE padlock IS NOT NULL GROUP BY padlock HAVING count(*) > 1
