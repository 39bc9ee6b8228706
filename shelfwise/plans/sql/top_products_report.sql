-- Top ten catalog products by revenue for the printed report.
WITH r AS (
    SELECT s.product_id, SUM(s.total_amount) AS rev, SUM(s.quantity_sold) AS units
    FROM sale_records s JOIN catalog_products p ON p.id = s.product_id GROUP BY s.product_id
), t AS (SELECT *, row_number() OVER (ORDER BY rev DESC, product_id) AS rank FROM r QUALIFY rank <= 10)
SELECT CAST(t.rank AS INTEGER) AS rank, t.product_id, substr(p.name, 1, 32) AS name,
       CAST(t.rev AS DECIMAL(24,2)) AS revenue_inr, CAST(t.units AS BIGINT) AS units
FROM t JOIN catalog_products p ON p.id = t.product_id ORDER BY t.rank
