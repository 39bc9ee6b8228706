-- New products added from the uploaded catalog files.
WITH u AS (
    SELECT *, COALESCE(NULLIF(unit_price, ''), NULLIF(price, '')) AS price_t,
           COALESCE(NULLIF(cost_price, ''), NULLIF(cost, '')) AS cost_t,
           COALESCE(NULLIF(quantity, ''), NULLIF(stock, '')) AS stock_t, NULLIF(reorder_level, '') AS level_t,
           COALESCE(NULLIF(sku, ''), upload_batch || '-' || CAST(row_no AS VARCHAR)) AS sku_v,
           COALESCE(NULLIF(name, ''), NULLIF(product, ''), NULLIF(product_name, ''), 'Unknown') AS name_v,
           COALESCE(currency = 'USD', false) AS is_usd
    FROM product_uploads
), n AS (
    SELECT *, CASE WHEN price_t IS NULL THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(price_t, '^\s*([+-]?(\d+\.?\d*|\.\d+))', 1), '') AS DECIMAL(38,10)) END AS price_n, CASE WHEN stock_t IS NULL THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(stock_t, '^\s*([+-]?\d+)', 1), '') AS BIGINT) END AS stock_n,
           CASE WHEN level_t IS NULL THEN 10 ELSE TRY_CAST(NULLIF(regexp_extract(level_t, '^\s*([+-]?\d+)', 1), '') AS BIGINT) END AS level_n
    FROM u
), c AS (
    SELECT *, CASE WHEN is_usd THEN price_n * 83.5 ELSE price_n END AS price_inr FROM n
), d AS (
    SELECT *, CASE WHEN cost_t IS NULL THEN price_inr * 0.6
                   ELSE TRY_CAST(NULLIF(regexp_extract(cost_t, '^\s*([+-]?(\d+\.?\d*|\.\d+))', 1), '') AS DECIMAL(38,10)) END AS cost_n
    FROM c
), added AS (
    SELECT * FROM d
    WHERE price_n IS NOT NULL AND cost_n IS NOT NULL AND stock_n IS NOT NULL AND level_n IS NOT NULL
      AND lower(rtrim(sku_v)) NOT IN (SELECT lower(rtrim(sku)) FROM catalog_products WHERE sku IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(sku_v)) ORDER BY uploaded_at, upload_batch, row_no) = 1
)
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM catalog_products)
            + row_number() OVER (ORDER BY uploaded_at, upload_batch, row_no) AS BIGINT) AS id,
       sku_v AS sku, name_v AS name, CAST(ROUND(price_inr, 2) AS DECIMAL(12,2)) AS unit_price,
       CAST(ROUND(cost_n, 2) AS DECIMAL(12,2)) AS cost_price, CAST(stock_n AS INTEGER) AS quantity_in_stock,
       CAST(level_n AS INTEGER) AS reorder_level, 50 AS reorder_quantity, true AS is_active, upload_batch, row_no
FROM added ORDER BY id
