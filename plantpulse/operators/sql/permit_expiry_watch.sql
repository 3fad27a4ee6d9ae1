-- Hours are rounded half away from zero, exactly, from microseconds.
-- Approved or in-progress current permits ending before 2026-06-01 12:00 UTC (already ended ones included), by site.
WITH cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
co AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
lk AS (SELECT permit_id, count(*) FILTER (WHERE removed_at IS NULL) AS open_locks FROM lockouts GROUP BY 1)
SELECT co.site, cp.permit_id, cp.number, cp.order_id, co.number AS order_number, co.asset_id, cp.kind, cp.status,
       cp.valid_to,
       sign(h.us) * ((2 * abs(h.us)::HUGEINT * 100 + 3600000000) // 7200000000) / 100.0 AS hours_left,
       cp.valid_to < TIMESTAMPTZ '2026-06-01 00:00:00+00' AS expired,
       coalesce(cp.requires_lockout, false) AS requires_lockout,
       coalesce(lk.open_locks, 0) AS open_locks
FROM cp
LEFT JOIN co USING (order_id)
LEFT JOIN lk ON lk.permit_id = cp.permit_id
CROSS JOIN LATERAL (SELECT epoch_us(cp.valid_to) - epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') AS us) h
WHERE cp.status IN ('APPROVED', 'IN_PROGRESS') AND cp.valid_to < TIMESTAMPTZ '2026-06-01 12:00:00+00'
