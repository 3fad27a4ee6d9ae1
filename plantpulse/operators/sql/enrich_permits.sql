-- Current permits of current orders with a known requester, with order fields and names.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1)
SELECT cp.permit_id, cp.number, cp.order_id, cur.number AS order_number, cur.title AS order_title, cur.asset_id, cur.site,
       cp.kind, cp.status, r.name AS requester_name, a.name AS approver_name, cp.valid_to
FROM cp JOIN cur USING (order_id) JOIN users r ON r.user_id = cp.requester_id LEFT JOIN users a ON a.user_id = cp.approver_id
