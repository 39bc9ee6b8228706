-- Alert read flags after applying the mark-read requests.
SELECT a.id, a.is_read OR a.id IN (SELECT alert_id FROM catalog_requests WHERE action = 'mark_alert_read' AND alert_id IS NOT NULL) AS is_read
FROM stock_alerts a ORDER BY a.id
