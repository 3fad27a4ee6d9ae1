-- Each distinct padlock use numbered within its padlock by application time (unknown first), then id;
-- a use overlaps when an earlier placed use of the padlock was still on when it was applied.
WITH u AS (SELECT DISTINCT * FROM lockouts),
cp AS (SELECT permit_id, order_id FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
w AS (
  SELECT u.*,
         row_number() OVER (PARTITION BY padlock ORDER BY applied_at ASC NULLS FIRST, lockout_id) AS position,
         max(CASE WHEN applied_at IS NOT NULL THEN coalesce(removed_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') END)
           OVER (PARTITION BY padlock ORDER BY applied_at ASC NULLS FIRST, lockout_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end_before
  FROM u
)
SELECT padlock, position, lockout_id, w.permit_id, cp.order_id, isolation_point, energy_kind, applied_at, removed_at,
       removed_at IS NULL AS still_on,
       sign(h.us) * ((2 * abs(h.us)::HUGEINT * 100 + 3600000000) // 7200000000) / 100.0 AS held_hours,
       CASE WHEN applied_at IS NOT NULL THEN coalesce(applied_at < latest_end_before, false) END AS overlaps_earlier
FROM w LEFT JOIN cp ON cp.permit_id = w.permit_id
CROSS JOIN LATERAL (SELECT epoch_us(coalesce(removed_at, TIMESTAMPTZ '2026-06-01 00:00:00+00')) - epoch_us(applied_at) AS us) h
