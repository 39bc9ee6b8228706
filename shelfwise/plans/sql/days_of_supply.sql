-- Days of stock left at mean demand per sale line, banded.
WITH dos_demand AS (
    SELECT product_id, CAST(SUM(quantity_sold) AS DOUBLE) / COUNT(*) AS demand
    FROM sale_records GROUP BY product_id
), dos_base AS (
    SELECT p.id, p.name, p.quantity_in_stock, p.reorder_level,
           COALESCE(d.demand, CAST(0.1 AS DOUBLE)) AS avg_daily_demand
    FROM catalog_products p LEFT JOIN dos_demand d ON d.product_id = p.id
), dos_days AS (
    SELECT *, round_even(quantity_in_stock / avg_daily_demand * 10, 0) / 10 AS days_of_supply FROM dos_base
), dos AS (
    SELECT id, name, quantity_in_stock, reorder_level, avg_daily_demand, days_of_supply,
           CASE WHEN days_of_supply < 7 THEN 'critical' WHEN days_of_supply < 30 THEN 'low'
                WHEN days_of_supply <= 90 THEN 'normal' ELSE 'overstock' END AS dos_status
    FROM dos_days
)
SELECT * FROM dos ORDER BY id
