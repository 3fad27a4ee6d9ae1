-- Count and mean downtime by site and status, opened in the three years before 2026-06-01.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT site, status, count(*) AS orders, CAST(avg(downtime_hours) AS DOUBLE) AS mean_downtime
FROM cur WHERE opened_at > TIMESTAMPTZ '2023-06-01 00:00:00+00' GROUP BY 1, 2
