-- Counts over open alerts.
SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(COUNT(*) FILTER (WHERE NOT is_read) AS BIGINT) AS unread,
       CAST(COUNT(*) FILTER (WHERE severity = 'critical') AS BIGINT) AS critical,
       CAST(COUNT(*) FILTER (WHERE severity = 'warning') AS BIGINT) AS warning,
       CAST(COUNT(*) FILTER (WHERE alert_type = 'low_stock') AS BIGINT) AS low_stock
FROM stock_alerts WHERE NOT is_resolved
