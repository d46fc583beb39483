SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
  (count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_invoices,
  sum(amount)::DOUBLE AS revenue
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
