-- Sale rows appended by importing the uploaded sales files.
WITH u AS (
    SELECT *, COALESCE(NULLIF(total_amount, ''), NULLIF(total, ''), NULLIF(amount, '')) AS amount_t,
           COALESCE(NULLIF(unit_price, ''), NULLIF(price, '')) AS price_t,
           COALESCE(NULLIF(quantity, ''), NULLIF(qty, '')) AS qty_t,
           COALESCE(NULLIF(sale_date, ''), NULLIF(date, '')) AS date_t,
           COALESCE(NULLIF(invoice_no, ''), upload_batch || '-' || CAST(row_no AS VARCHAR)) AS inv,
           NULLIF(sku, '') AS sku_t, COALESCE(NULLIF(product_name, ''), NULLIF(product, '')) AS name_t,
           COALESCE(currency = 'USD', false) AS is_usd
    FROM sales_uploads
), n AS (
    SELECT *, CASE WHEN amount_t IS NULL THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(amount_t, '^\s*([+-]?(\d+\.?\d*|\.\d+))', 1), '') AS DECIMAL(38,10)) END AS amount_n, CASE WHEN price_t IS NULL THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(price_t, '^\s*([+-]?(\d+\.?\d*|\.\d+))', 1), '') AS DECIMAL(38,10)) END AS price_n,
           CASE WHEN qty_t IS NULL THEN 1 ELSE TRY_CAST(NULLIF(regexp_extract(qty_t, '^\s*([+-]?\d+)', 1), '') AS BIGINT) END AS qty_n,
           CASE WHEN date_t IS NULL THEN DATE '2024-12-31'
                ELSE CAST(try_strptime(trim(date_t), '%Y-%m-%d') AS DATE) END AS d
    FROM u
), by_sku AS (
    SELECT lower(strip_accents(rtrim(sku))) AS k, MIN(id) AS pid FROM catalog_products GROUP BY 1
), by_name AS (
    SELECT lower(strip_accents(rtrim(name))) AS k, MIN(id) AS pid FROM catalog_products GROUP BY 1
), m AS (
    SELECT n.*, COALESCE(s.pid, nm.pid) AS pid
    FROM n LEFT JOIN by_sku s ON s.k = lower(strip_accents(rtrim(n.sku_t))) LEFT JOIN by_name nm ON nm.k = lower(strip_accents(rtrim(n.name_t)))
), valid AS (
    SELECT *, ROUND(CASE WHEN is_usd OR amount_n < 500 THEN amount_n * 83.5 ELSE amount_n END, 2) AS total_inr,
           ROUND(CASE WHEN is_usd THEN price_n * 83.5 ELSE price_n END, 2) AS price_inr
    FROM m
    WHERE pid IS NOT NULL AND amount_n IS NOT NULL AND price_n IS NOT NULL AND qty_n IS NOT NULL AND d IS NOT NULL
), winners AS (
    SELECT * FROM valid WHERE inv NOT IN (SELECT invoice_no FROM sale_records)
    QUALIFY row_number() OVER (PARTITION BY inv ORDER BY uploaded_at, upload_batch, row_no) = 1
)
SELECT inv AS invoice_no, pid AS product_id, CAST(qty_n AS INTEGER) AS quantity_sold,
       CAST(price_inr AS DECIMAL(12,2)) AS unit_price, CAST(total_inr AS DECIMAL(14,2)) AS total_amount,
       d AS sale_date, upload_batch, row_no
FROM winners ORDER BY uploaded_at, upload_batch, row_no
