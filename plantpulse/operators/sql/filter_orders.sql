-- Current open orders of one site.
SELECT order_id, number, asset_id, site, status, priority, title, opened_at
FROM work_orders WHERE status = 'OPEN' AND site = 'Plataforma Serra Azul'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1 AND status = 'OPEN' AND site = 'Plataforma Serra Azul'
