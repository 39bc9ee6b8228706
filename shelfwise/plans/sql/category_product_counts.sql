-- Every category with its active product count.
SELECT c.id, c.name, c.description, CAST(COUNT(p.id) AS BIGINT) AS product_count
FROM product_categories c LEFT JOIN catalog_products p ON p.category_id = c.id AND p.is_active
GROUP BY c.id, c.name, c.description
ORDER BY lower(strip_accents(c.name)), c.id
