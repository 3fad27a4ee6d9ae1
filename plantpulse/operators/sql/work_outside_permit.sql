-- Between two neighbouring starts or ends of permits or work, all moments are alike.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM work_orders ORDER BY order_id, version DESC),
w AS (
  SELECT * FROM (SELECT order_id, site, asset_id, started_at AS start,
    CASE status WHEN 'COMPLETED' THEN completed_at WHEN 'IN_PROGRESS' THEN TIMESTAMP '2026-06-01' END AS finish FROM o) WHERE start < finish
),
p AS (
  SELECT * FROM (SELECT DISTINCT ON (permit_id) * FROM permits ORDER BY permit_id, version DESC)
  WHERE status IN ('IN_PROGRESS', 'CLOSED') AND valid_from IS NOT NULL AND valid_to IS NOT NULL
),
c AS (
  SELECT order_id, start AS moment FROM w UNION SELECT order_id, finish FROM w
  UNION SELECT order_id, valid_from FROM p JOIN w USING (order_id) WHERE valid_from > start AND valid_from < finish
  UNION SELECT order_id, valid_to FROM p JOIN w USING (order_id) WHERE valid_to > start AND valid_to < finish
),
s AS (SELECT order_id, moment, lead(moment) OVER (PARTITION BY order_id ORDER BY moment) AS until FROM c),
g AS (SELECT * FROM s WHERE until IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = s.order_id AND valid_from <= moment AND valid_to >= until))
SELECT order_id, site, asset_id, (epoch_us(any_value(finish)) - epoch_us(any_value(start))) / 3.6e9 AS work_hours,
  sum(epoch_us(until) - epoch_us(moment)) / 3.6e9 AS uncovered_hours, min(moment) AS uncovered_from
FROM g JOIN w USING (order_id) GROUP BY order_id, site, asset_id
