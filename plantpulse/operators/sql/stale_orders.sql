-- Ten open current orders idle longest before 2026-06-01 00:00 UTC minus 20 seconds, with their next step.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
inflight AS (
  SELECT order_id, permit_id, status AS permit_status FROM cp
  WHERE status IN ('REQUESTED', 'APPROVED', 'IN_PROGRESS') AND order_id IN (SELECT order_id FROM cur)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY permit_id DESC) = 1
),
cand AS (
  SELECT * FROM cur WHERE status NOT IN ('COMPLETED', 'CANCELLED') AND updated_at < TIMESTAMPTZ '2026-05-31 23:59:40+00'
  ORDER BY updated_at, order_id LIMIT 10
),
k AS (SELECT DISTINCT asset_id, kind AS asset_kind FROM assets)
SELECT c.order_id, c.status, c.updated_at, i.permit_id,
  CASE WHEN c.status = 'OPEN' THEN 'plan' WHEN c.status = 'PLANNED' THEN 'request_permit'
       WHEN c.status = 'AWAITING_PERMIT' AND i.permit_status = 'REQUESTED' THEN 'approve'
       WHEN c.status = 'AWAITING_PERMIT' AND i.permit_status = 'APPROVED' THEN 'start'
       WHEN c.status = 'IN_PROGRESS' AND i.permit_status = 'IN_PROGRESS' THEN 'close' ELSE 'none' END AS next_step,
  CASE WHEN c.status = 'PLANNED' THEN CASE k.asset_kind WHEN 'COMPRESSOR' THEN 'HOT_WORK' WHEN 'GENERATOR' THEN 'ELECTRICAL'
       WHEN 'SEPARATOR' THEN 'CONFINED_SPACE' WHEN 'EXCHANGER' THEN 'HEIGHT' ELSE 'GENERAL' END END AS permit_kind,
  CAST(row_number() OVER (ORDER BY c.updated_at, c.order_id) AS INTEGER) AS rank
FROM cand c LEFT JOIN inflight i USING (order_id) LEFT JOIN k USING (asset_id)
