WITH changes AS (
    SELECT DISTINCT ON (id, seq) id, seq, updated_at, quantity_in_stock AS stock,
           coalesce(is_active AND quantity_in_stock <= reorder_level, false) AS low
    FROM stock_updates WHERE id IN (SELECT id FROM catalog_products)
), numbered AS (
    SELECT *, count(*) FILTER (NOT low) OVER (PARTITION BY id ORDER BY seq) AS run,
           lead(updated_at) OVER (PARTITION BY id ORDER BY seq) AS next_at,
           row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS from_end
    FROM changes
)
SELECT id AS product_id, min(seq) AS opened_seq, arg_min(updated_at, seq) AS opened_at,
       CASE WHEN min(from_end) > 1 THEN arg_max(next_at, seq) END AS resolved_at, min(stock) AS lowest_stock,
       CASE WHEN min(stock) = 0 THEN 'critical' ELSE 'warning' END AS severity
FROM numbered WHERE low GROUP BY id, run
