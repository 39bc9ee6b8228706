WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY created_at) AS from_first,
    row_number() OVER (PARTITION BY invoice_no ORDER BY created_at DESC) AS from_last FROM sale_records),
corrected AS (
  SELECT l.invoice_no FROM ranked l JOIN ranked f ON f.invoice_no = l.invoice_no AND f.from_first = 1
  WHERE l.from_last = 1 AND (l.quantity_sold, l.total_amount, l.sale_date)
    IS DISTINCT FROM (f.quantity_sold, f.total_amount, f.sale_date))
SELECT strftime(sale_date, '%Y-%m') AS month, sum(total_amount) AS counted_revenue_inr,
  coalesce(sum(total_amount) FILTER (WHERE from_first = 1), 0) AS stored_revenue_inr,
  coalesce(sum(total_amount) FILTER (WHERE from_last = 1), 0) AS corrected_revenue_inr,
  count(*) FILTER (WHERE from_last = 1 AND invoice_no IN (SELECT invoice_no FROM corrected)) AS corrected_invoices
FROM ranked GROUP BY 1
