SELECT country, count(DISTINCT customer_id)::BIGINT AS n_customers,
  (count(DISTINCT invoice_no) FILTER (WHERE customer_id IS NULL)
   + max(CASE WHEN customer_id IS NULL AND invoice_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_guest_invoices
FROM clean_lines GROUP BY country
