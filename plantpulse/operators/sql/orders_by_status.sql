-- Open or recently opened current orders by status, with workflow position.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT status, count(*) AS total,
  CAST(coalesce(list_position(['OPEN', 'PLANNED', 'AWAITING_PERMIT', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED'], status), 7) AS INTEGER) AS position
FROM cur
WHERE status NOT IN ('COMPLETED', 'CANCELLED') OR opened_at > TIMESTAMPTZ '2026-05-02 00:00:00+00'
GROUP BY 1
