-- One-row profile of the till export cleaning run.
WITH first_copy AS (
    SELECT * FROM till_exports
    QUALIFY row_number() OVER (PARTITION BY invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5pct, total, date, time, payment, cogs, gross_margin_percentage, gross_income, rating ORDER BY source_file, line_no) = 1
), kept AS (
    SELECT *, COALESCE(
               CASE WHEN regexp_matches(trim(date), '^\d{1,2}/\d{1,2}/\d{4}$')
                    THEN CAST(try_strptime(trim(date), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2}$')
                    THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS sale_date
    FROM first_copy
    WHERE invoice_id <> '' AND product_line <> '' AND unit_price <> '' AND quantity <> '' AND date <> ''
), typed AS (
    SELECT *, COALESCE(TRY_CAST(CASE WHEN regexp_matches(unit_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN trim(unit_price) END AS DECIMAL(38,10)), 0) * 83.5 AS price_inr,
           COALESCE(TRY_CAST(CASE WHEN regexp_matches(total, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN trim(total) END AS DECIMAL(38,10)), 0) * 83.5 AS total_raw,
           COALESCE(CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN trim(quantity) END AS DOUBLE)) AS INTEGER), 1) AS qty
    FROM kept WHERE sale_date IS NOT NULL
), lines AS (
    SELECT *, CASE WHEN (SELECT COALESCE(SUM(total_raw), 0) FROM typed) = 0 THEN price_inr * qty ELSE total_raw END AS total_inr
    FROM typed
), products AS (
    SELECT product_line, row_number() OVER (ORDER BY first_file, first_line) AS id
    FROM (SELECT product_line, arg_min(source_file, (source_file, line_no)) AS first_file,
                 arg_min(line_no, (source_file, line_no)) AS first_line
          FROM lines GROUP BY product_line)
), sales AS (
    SELECT l.invoice_id AS invoice_no, CAST(p.id AS BIGINT) AS product_id, l.qty AS quantity_sold,
           CAST(ROUND(l.price_inr, 2) AS DECIMAL(12,2)) AS unit_price, CAST(ROUND(l.total_inr, 2) AS DECIMAL(14,2)) AS total_amount,
           CAST(0 AS DECIMAL(5,2)) AS discount_pct, l.customer_type, l.city, l.sale_date
    FROM lines l JOIN products p ON p.product_line = l.product_line
)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM till_exports) AS raw_rows, CAST(COUNT(*) AS BIGINT) AS clean_rows,
       (SELECT COUNT(*) FROM till_exports) - COUNT(*) AS rows_removed,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS products, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(24,2)) AS revenue_inr,
       CAST(COUNT(DISTINCT sale_date) AS BIGINT) AS selling_days,
       CAST(SUM(total_amount) AS DOUBLE) / CAST(NULLIF(COUNT(DISTINCT sale_date), 0) AS DOUBLE) AS mean_daily_revenue_inr
FROM sales
