SELECT stock_code, count(*)::BIGINT AS n_lines, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS amount
FROM sales WHERE unit_price <= 0 GROUP BY stock_code
