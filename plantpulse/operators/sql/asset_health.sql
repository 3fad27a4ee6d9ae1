-- Health of each registered asset that has readings.  Each signal's drift is
-- judged on its own row; an asset's row follows from those of its signals.
WITH signals(signal, place, unit, action) AS (
  VALUES ('vibration', 1, 1.00, 'inspect_bearings_alignment'), ('temperature', 2, 0.25, 'check_lubrication_cooling'),
         ('pressure', 3, 0.35, 'inspect_seals_valves'), ('current', 4, 0.40, 'check_motor_load_insulation')
),
known AS (SELECT DISTINCT * FROM readings SEMI JOIN assets USING (asset_id)),
newest AS (SELECT asset_id, max(ts) AS last_reading_at FROM known GROUP BY ALL),
drifts AS (
  SELECT asset_id, signal,
    avg(value) FILTER (last_reading_at - ts > INTERVAL 10 DAY) AS usual,
    avg(value) FILTER (last_reading_at - ts <= INTERVAL 6 HOUR) / nullif(usual, 0) - 1 AS drift
  FROM (UNPIVOT known ON vibration, temperature, pressure, "current" INTO NAME signal VALUE value) JOIN newest USING (asset_id)
  GROUP BY ALL
),
judged AS (
  SELECT asset_id, count(usual) = 4 AS has_baseline, count(drift) = 4 AS complete,
    max(abs(drift) / unit) AS worst, sum(abs(drift) / unit) / 4 AS mean,
    first({'signal': signal, 'drift': drift, 'action': action} ORDER BY abs(drift) / unit DESC NULLS LAST, place) AS top
  FROM drifts JOIN signals USING (signal) GROUP BY ALL
),
latest AS (
  SELECT order_id, max_by(asset_id, version) AS asset_id, max_by(kind, version) AS kind, max_by(status, version) AS status
  FROM work_orders GROUP BY ALL
),
open_orders AS (
  SELECT asset_id, count(*) AS n FROM latest WHERE kind = 'CORRECTIVE' AND status NOT IN ('COMPLETED', 'CANCELLED') GROUP BY ALL
),
scored AS (
  SELECT *, coalesce(n, 0) AS open_corrective, worst >= 0.15 AS drifting,
    CASE WHEN complete THEN round(greatest(0, least(100, 100 - 60 * worst - 15 * mean - 5 * coalesce(n, 0))), 1) ELSE 100.0 END AS health_score
  FROM newest LEFT JOIN judged USING (asset_id) LEFT JOIN open_orders USING (asset_id)
)
SELECT asset_id, site, health_score,
  CASE WHEN health_score < 40 THEN 'CRITICAL' WHEN health_score < 60 THEN 'HIGH' WHEN health_score < 80 THEN 'MEDIUM' ELSE 'LOW' END AS risk,
  round(1 / (1 + exp((health_score - 45) / 8)), 3) AS failure_prob_30d,
  if(drifting, top.signal, if(worst IS NULL, NULL, 'none')) AS dominant_signal,
  if(drifting, if(top.drift > 0, 'above', 'below'), NULL) AS dominant_direction,
  if(drifting, CAST(round_even(abs(top.drift) * 100, 0) AS BIGINT), NULL) AS dominant_pct,
  if(health_score >= 80, 'keep_preventive_plan', top.action) AS recommendation,
  CAST(open_corrective AS BIGINT) AS open_corrective, last_reading_at, coalesce(has_baseline, false) AS has_baseline
FROM scored LEFT JOIN (SELECT DISTINCT asset_id, site FROM assets) USING (asset_id)
