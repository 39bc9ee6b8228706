-- For every hour with a change, look up each product's newest change sent before the hour's end.
WITH hours AS (SELECT DISTINCT date_trunc('hour', updated_at) AS hour FROM stock_updates),
state AS (
  SELECT h.hour, p.id,
    coalesce(arg_max(u.is_active, u.seq), any_value(p.is_active)) AS is_active,
    coalesce(arg_max(u.quantity_in_stock, u.seq), any_value(p.quantity_in_stock)) AS stock,
    coalesce(arg_max(u.reorder_level, u.seq), any_value(p.reorder_level)) AS reorder_level
  FROM hours h CROSS JOIN catalog_products p
  LEFT JOIN stock_updates u ON u.id = p.id AND u.updated_at < h.hour + INTERVAL 1 HOUR
  GROUP BY h.hour, p.id)
SELECT hour, count(*) FILTER (WHERE is_active AND stock <= reorder_level) AS low_stock_items
FROM state GROUP BY hour
