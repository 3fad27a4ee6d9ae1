-- Five lowest-scored assets.
SELECT h.asset_id, a.name, h.site, h.health_score, h.risk, h.dominant_signal,
  CAST(row_number() OVER (ORDER BY h.health_score, h.asset_id) AS INTEGER) AS rank
FROM asset_health h LEFT JOIN (SELECT DISTINCT asset_id, name FROM assets) a USING (asset_id)
WHERE h.health_score IS NOT NULL ORDER BY h.health_score, h.asset_id LIMIT 5
