-- Six headline counts at 2026-06-01 00:00 UTC.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1)
SELECT
  (SELECT count(*) FROM cur WHERE status NOT IN ('COMPLETED', 'CANCELLED')) AS open_orders,
  (SELECT count(*) FROM cur WHERE status = 'IN_PROGRESS') AS in_progress,
  (SELECT count(*) FROM cur WHERE status NOT IN ('COMPLETED', 'CANCELLED') AND priority = 'P1') AS open_p1,
  (SELECT count(*) FROM cp WHERE status = 'REQUESTED') AS requested_permits,
  (SELECT count(*) FROM cp WHERE status IN ('APPROVED', 'IN_PROGRESS')) AS active_permits,
  (SELECT count(*) FROM cur WHERE status = 'COMPLETED' AND completed_at > TIMESTAMPTZ '2026-05-25 00:00:00+00') AS completed_7d
