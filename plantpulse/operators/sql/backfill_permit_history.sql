-- Permit milestone events of current permits of current orders, dropping those with no time.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
j AS (SELECT cp.*, cur.started_at AS os, cur.completed_at AS oc FROM cp JOIN cur USING (order_id)),
e AS (
  SELECT permit_id, 1 AS step, NULL AS from_status, 'REQUESTED' AS to_status, requester_id AS user_id, created_at FROM j
  UNION ALL SELECT permit_id, 2, 'REQUESTED', CASE WHEN status = 'REJECTED' THEN 'REJECTED' ELSE 'APPROVED' END, approver_id, decided_at FROM j
  UNION ALL SELECT permit_id, 3, 'APPROVED', 'IN_PROGRESS', requester_id, CASE WHEN status IN ('IN_PROGRESS', 'CLOSED') THEN os END FROM j
  UNION ALL SELECT permit_id, 4, 'IN_PROGRESS', 'CLOSED', requester_id, CASE WHEN status = 'CLOSED' THEN oc END FROM j
)
SELECT permit_id, CAST(step AS INTEGER) AS step, from_status, to_status, user_id, created_at FROM e WHERE created_at IS NOT NULL
