-- Decided permits and mean whole-second request-to-decision hours by site and permit kind.
WITH cur AS (SELECT * FROM work_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1),
ev AS (SELECT DISTINCT * FROM status_history WHERE entity = 'PERMIT'),
t AS (
  SELECT entity_id AS permit_id, min(created_at) FILTER (WHERE to_status = 'REQUESTED') AS req,
         min(created_at) FILTER (WHERE to_status IN ('APPROVED', 'REJECTED')) AS dec
  FROM ev GROUP BY 1
),
j AS (
  SELECT cur.site, cp.kind AS permit_kind, CAST(trunc((epoch_us(dec) - epoch_us(req)) / 1000000) AS BIGINT) AS secs
  FROM t JOIN cp USING (permit_id) JOIN cur ON cur.order_id = cp.order_id WHERE dec IS NOT NULL
)
SELECT site, permit_kind, count(*) AS decided_permits,
  CASE WHEN count(secs) > 0 THEN sign(sum(secs)) * ((2 * abs(sum(secs)) + 36 * count(secs)) // (72 * count(secs))) / 100.0 END
    AS mean_hours_to_decision
FROM j GROUP BY 1, 2
