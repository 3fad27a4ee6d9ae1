-- Registered assets per site and kind.
SELECT site, kind, count(DISTINCT asset_id) AS assets FROM (SELECT DISTINCT * FROM assets) GROUP BY 1, 2
