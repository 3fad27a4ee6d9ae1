-- Daily mean per asset and UTC day over distinct readings, rounded half up
-- (vibration 3 places, temperature and pressure 2, current 1), computed on
-- exact thousandths.
WITH r AS (SELECT DISTINCT * FROM readings),
d AS (
  SELECT asset_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         sum(CAST(round(vibration * 1000) AS HUGEINT)) AS sv, count(vibration) AS nv,
         sum(CAST(round(temperature * 1000) AS HUGEINT)) AS st, count(temperature) AS nt,
         sum(CAST(round(pressure * 1000) AS HUGEINT)) AS sp, count(pressure) AS np,
         sum(CAST(round("current" * 1000) AS HUGEINT)) AS sc, count("current") AS nc
  FROM r GROUP BY 1, 2
)
SELECT asset_id, day,
  CASE WHEN nv > 0 THEN sign(sv) * ((2 * abs(sv) + nv) // (2 * nv)) / 1000.0 END AS vibration,
  CASE WHEN nt > 0 THEN sign(st) * ((2 * abs(st) + 10 * nt) // (20 * nt)) / 100.0 END AS temperature,
  CASE WHEN np > 0 THEN sign(sp) * ((2 * abs(sp) + 10 * np) // (20 * np)) / 100.0 END AS pressure,
  CASE WHEN nc > 0 THEN sign(sc) * ((2 * abs(sc) + 100 * nc) // (200 * nc)) / 10.0 END AS "current"
FROM d
