-- Ten statements with the most total time; white space runs collapsed, text cut to 90 characters.
WITH s AS (
  SELECT regexp_replace(statement, '[ \t\n]+', ' ', 'g') AS k, latency_ms FROM request_log WHERE NOT failed AND latency_ms IS NOT NULL
),
a AS (SELECT k, count(*) AS calls, avg(CAST(latency_ms AS DECIMAL(28, 10))) AS m, sum(CAST(latency_ms AS DECIMAL(28, 10))) AS t FROM s GROUP BY k)
SELECT left(k, 90) AS text, calls, CAST(round(m, 2) AS DOUBLE) AS mean_ms, CAST(round(t / 1000, 1) AS DOUBLE) AS total_s,
  CAST(row_number() OVER (ORDER BY t DESC, k) AS INTEGER) AS rank
FROM a ORDER BY t DESC, k LIMIT 10
