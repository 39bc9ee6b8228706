-- Revenue by true weekday and week of month over the latest 28 Sunday-based weeks.
WITH grid AS (
    SELECT CAST(r * 4 + c AS INTEGER) AS cell, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
           ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][r + 1] AS day, 'W' || CAST(c + 1 AS VARCHAR) AS week
    FROM range(7) t1(r), range(4) t2(c)
),
lines AS (
    SELECT *, sale_date - CAST(dayofweek(sale_date) AS INTEGER) AS sun FROM sale_records
), keyed AS (
    SELECT *, year(sun) * 100 + (dayofyear(sun) - 1) // 7 + 1 AS yearweek FROM lines
), latest AS (
    SELECT DISTINCT yearweek FROM keyed ORDER BY yearweek DESC LIMIT 28
), start AS (
    SELECT MIN(sun) AS from_d FROM keyed WHERE yearweek = (SELECT MIN(yearweek) FROM latest)
), sums AS (
    SELECT CAST(isodow(sale_date) - 1 AS INTEGER) AS r, CAST(LEAST((day(sale_date) - 1) // 7, 3) AS INTEGER) AS c,
           SUM(total_amount) AS value
    FROM keyed, start WHERE sale_date >= start.from_d GROUP BY 1, 2
), cells AS (
    SELECT g.cell, g.day, g.week, CAST(COALESCE(s.value, 0) AS DECIMAL(24,2)) AS value
    FROM grid g LEFT JOIN sums s ON s.r = g.r AND s.c = g.c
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
