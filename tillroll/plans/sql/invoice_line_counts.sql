SELECT invoice_no, count(stock_code)::BIGINT AS n_lines, bool_or(is_return) AS has_return
FROM clean_lines GROUP BY invoice_no
