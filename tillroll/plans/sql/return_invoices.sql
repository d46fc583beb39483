SELECT invoice_no, count(*)::BIGINT AS n_return_lines, (-sum(quantity))::BIGINT AS returned_units,
  sum(amount)::DOUBLE AS returned_amount
FROM clean_lines WHERE is_return GROUP BY invoice_no
