-- Current orders for the order ids named by commands.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
k AS (SELECT DISTINCT order_id FROM commands WHERE order_id IS NOT NULL)
SELECT k.order_id, cur.order_id IS NOT NULL AS found, cur.number, cur.status, cur.asset_id
FROM k LEFT JOIN cur USING (order_id)
