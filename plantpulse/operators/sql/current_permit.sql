-- Highest-id in-flight current permit of each current order.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1)
SELECT order_id, permit_id, number AS permit_number, status AS permit_status
FROM cp WHERE status IN ('REQUESTED', 'APPROVED', 'IN_PROGRESS') AND order_id IN (SELECT order_id FROM cur)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY permit_id DESC) = 1
