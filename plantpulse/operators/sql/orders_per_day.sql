-- Opened and completed current orders per Sao Paulo calendar day, last 30 days.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-05-02', DATE '2026-06-01', INTERVAL 1 DAY) t(d)),
op AS (SELECT CAST(timezone('America/Sao_Paulo', opened_at) AS DATE) AS day, count(*) AS n FROM cur GROUP BY 1),
co AS (SELECT CAST(timezone('America/Sao_Paulo', completed_at) AS DATE) AS day, count(*) AS n FROM cur WHERE completed_at IS NOT NULL GROUP BY 1)
SELECT days.day, coalesce(op.n, 0) AS opened, coalesce(co.n, 0) AS completed
FROM days LEFT JOIN op USING (day) LEFT JOIN co USING (day)
