WITH per_invoice AS (
  SELECT count(stock_code) AS n_lines FROM clean_lines GROUP BY invoice_no
)
SELECT n_lines::BIGINT AS n_lines, count(*)::BIGINT AS n_invoices FROM per_invoice GROUP BY n_lines ORDER BY n_lines
