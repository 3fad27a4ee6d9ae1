-- Expiry, open padlocks, missing lockout and startability per current permit at 2026-06-01 00:00 UTC.
WITH cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
lk AS (SELECT permit_id, count(*) FILTER (WHERE removed_at IS NULL) AS open_locks FROM lockouts GROUP BY 1),
b AS (
  SELECT cp.permit_id, status, coalesce(status IN ('APPROVED', 'IN_PROGRESS'), false) AS active,
         coalesce(lk.open_locks, 0) AS open_locks, coalesce(requires_lockout, false) AS requires_lockout, valid_to
  FROM cp LEFT JOIN lk USING (permit_id)
),
c AS (
  SELECT *, active AND coalesce(valid_to < TIMESTAMPTZ '2026-06-01 00:00:00+00', false) AS expired,
         requires_lockout AND open_locks = 0 AS missing_lock
  FROM b
)
SELECT permit_id, status, active, expired, open_locks, requires_lockout, missing_lock,
       coalesce(status = 'APPROVED', false) AND NOT expired AND NOT missing_lock AS can_start
FROM c
