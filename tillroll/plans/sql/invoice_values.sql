SELECT invoice_no, sum(amount)::DOUBLE AS total, count(*)::BIGINT AS n_sale_lines,
  sum(quantity)::BIGINT AS units
FROM sales GROUP BY invoice_no
