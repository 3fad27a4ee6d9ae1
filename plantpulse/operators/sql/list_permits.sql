-- Newest 200 enriched permits created in the 30 days before 2026-06-01 or still in flight.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
e AS (
  SELECT cp.permit_id, cp.number, cur.number AS order_number, cur.site, cp.status, cp.created_at
  FROM cp JOIN cur USING (order_id) JOIN users r ON r.user_id = cp.requester_id
  WHERE cp.created_at > TIMESTAMPTZ '2026-05-02 00:00:00+00' OR cp.status IN ('REQUESTED', 'APPROVED', 'IN_PROGRESS')
)
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, permit_id DESC) AS INTEGER) AS position
FROM e ORDER BY created_at DESC, permit_id DESC LIMIT 200
