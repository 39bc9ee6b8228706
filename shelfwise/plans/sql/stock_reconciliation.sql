-- Stock changes between days with updates, compared with what was sold in between.
WITH closing AS (
    SELECT id AS product_id, CAST(updated_at AS DATE) AS day, ARG_MAX(quantity_in_stock, seq) AS closing_stock
    FROM stock_updates GROUP BY ALL
), steps AS (
    SELECT *, LAG(day) OVER w AS previous_day, LAG(closing_stock) OVER w AS opening_stock
    FROM closing WINDOW w AS (PARTITION BY product_id ORDER BY day)
), sold AS (
    SELECT DISTINCT ON (invoice_no) product_id, quantity_sold, sale_date FROM sale_records ORDER BY invoice_no, created_at DESC
), daily AS (
    SELECT product_id, sale_date, SUM(quantity_sold) AS units FROM sold GROUP BY ALL
), counted AS (
    SELECT s.product_id, s.day, s.previous_day, s.opening_stock, s.closing_stock, CAST(COALESCE(SUM(d.units), 0) AS BIGINT) AS units_sold
    FROM steps s LEFT JOIN daily d ON d.product_id = s.product_id AND d.sale_date > s.previous_day AND d.sale_date <= s.day
    WHERE s.previous_day IS NOT NULL GROUP BY ALL
)
SELECT c.product_id, c.day, c.previous_day, c.opening_stock, c.closing_stock, c.units_sold,
       CAST(c.closing_stock - c.opening_stock + c.units_sold AS BIGINT) AS unexplained_units,
       CAST((c.closing_stock - c.opening_stock + c.units_sold) * p.cost_price AS DECIMAL(38,2)) AS unexplained_value_inr
FROM counted c LEFT JOIN catalog_products p ON p.id = c.product_id
