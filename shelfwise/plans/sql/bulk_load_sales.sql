-- Sale lines as loaded into the stored sales table: defaults, known products, first line per invoice.
WITH t AS (
    SELECT trim(invoice_no) AS invoice_no, product_id,
           CAST(CASE WHEN quantity_sold IS NULL OR quantity_sold = 0 THEN 1 ELSE quantity_sold END AS INTEGER) AS quantity_sold,
           unit_price, total_amount,
           CAST(CASE WHEN discount_pct IS NULL OR discount_pct = 0 THEN 0 ELSE discount_pct END AS DECIMAL(5,2)) AS discount_pct,
           lower(COALESCE(NULLIF(trim(customer_type), ''), 'retail')) AS ctype,
           COALESCE(NULLIF(trim(region), ''), 'India') AS region, COALESCE(NULLIF(trim(city), ''), 'Mumbai') AS city,
           sale_date, created_at
    FROM sale_records WHERE product_id IN (SELECT id FROM catalog_products)
), k AS (
    SELECT *, CASE WHEN ctype IN ('retail', 'wholesale', 'online') THEN ctype ELSE '' END AS customer_type,
           row_number() OVER (PARTITION BY invoice_no ORDER BY created_at) AS rn
    FROM t
)
SELECT invoice_no, product_id, quantity_sold, unit_price, total_amount, discount_pct, customer_type, region, city, sale_date
FROM k WHERE rn = 1 ORDER BY invoice_no
