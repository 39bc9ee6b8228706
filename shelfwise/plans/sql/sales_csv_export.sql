-- Sales of catalog products with SKU and product name, newest first.
-- The file keeps NULL and empty text alike as an empty quoted value.
SELECT NULLIF(s.invoice_no, '') AS invoice_no, NULLIF(p.sku, '') AS sku, NULLIF(p.name, '') AS product, s.quantity_sold,
       s.unit_price, s.total_amount, s.discount_pct, NULLIF(s.customer_type, '') AS customer_type,
       NULLIF(s.region, '') AS region, NULLIF(s.city, '') AS city, s.sale_date
FROM sale_records s JOIN catalog_products p ON p.id = s.product_id
ORDER BY s.sale_date DESC, s.invoice_no, s.created_at
