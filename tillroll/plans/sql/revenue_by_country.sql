SELECT country, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
  (count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_invoices
FROM sales GROUP BY country
ORDER BY revenue DESC NULLS LAST, country NULLS FIRST
