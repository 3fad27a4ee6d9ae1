-- Scored assets per risk class.
SELECT count(*) FILTER (WHERE risk = 'CRITICAL') AS critical, count(*) FILTER (WHERE risk = 'HIGH') AS high,
       count(*) FILTER (WHERE risk = 'MEDIUM') AS medium, count(*) FILTER (WHERE risk = 'LOW') AS low, count(*) AS total
FROM asset_health
