SELECT isodow(invoice_ts)::INTEGER AS weekday, sum(amount)::DOUBLE AS revenue,
  (count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_invoices
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1 ORDER BY 1
