-- The latest 28 Sunday-based weekly revenues laid out by position in a 7 x 4 grid.
WITH yw_lines AS (
    SELECT *, sale_date - CAST(dayofweek(sale_date) AS INTEGER) AS sun FROM sale_records
), yw AS (
    SELECT CAST(year(sun) * 100 + (dayofyear(sun) - 1) // 7 + 1 AS INTEGER) AS yearweek,
           CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue_inr, CAST(SUM(quantity_sold) AS BIGINT) AS units
    FROM yw_lines GROUP BY 1
), grid AS (
    SELECT CAST(r * 4 + c AS INTEGER) AS cell, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
           ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][r + 1] AS day, 'W' || CAST(c + 1 AS VARCHAR) AS week
    FROM range(7) t1(r), range(4) t2(c)
),
latest AS (SELECT * FROM yw ORDER BY yearweek DESC LIMIT 28),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY yearweek) - 1 AS INTEGER) AS cell, revenue_inr FROM latest),
cells AS (
    SELECT g.cell, g.day, g.week, CAST(COALESCE(n.revenue_inr, 0) AS DECIMAL(24,2)) AS value
    FROM grid g LEFT JOIN numbered n ON n.cell = g.cell
)
SELECT day, week, value,
       CAST(value AS DOUBLE) / GREATEST(CAST(t.top AS DOUBLE), 1.0) AS intensity,
       CASE WHEN CAST(value AS DOUBLE) / GREATEST(CAST(t.top AS DOUBLE), 1.0) > 0.75 THEN 4
            WHEN CAST(value AS DOUBLE) / GREATEST(CAST(t.top AS DOUBLE), 1.0) > 0.5 THEN 3
            WHEN CAST(value AS DOUBLE) / GREATEST(CAST(t.top AS DOUBLE), 1.0) > 0.25 THEN 2
            WHEN CAST(value AS DOUBLE) / GREATEST(CAST(t.top AS DOUBLE), 1.0) > 0 THEN 1
            ELSE 0 END AS band
FROM cells, (SELECT MAX(value) AS top FROM cells) t
ORDER BY cell
