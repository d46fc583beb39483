SELECT year_month,
  (count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_invoices
FROM clean_lines GROUP BY year_month
