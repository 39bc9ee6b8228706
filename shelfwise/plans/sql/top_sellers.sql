-- Top five products by revenue; ids missing from the catalog dropped after the cut.
WITH r AS (SELECT product_id, SUM(total_amount) AS rev FROM sale_records GROUP BY product_id),
t AS (SELECT product_id, rev, row_number() OVER (ORDER BY rev DESC, product_id) AS rank FROM r QUALIFY rank <= 5)
SELECT CAST(t.rank AS INTEGER) AS rank, t.product_id, p.name, CAST(t.rev AS DECIMAL(24,2)) AS revenue_inr
FROM t JOIN catalog_products p ON p.id = t.product_id ORDER BY t.rank
