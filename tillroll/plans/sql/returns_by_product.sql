SELECT stock_code, (-sum(quantity))::BIGINT AS returned_units, sum(amount)::DOUBLE AS returned_amount,
  (count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_return_invoices
FROM clean_lines WHERE is_return GROUP BY stock_code
