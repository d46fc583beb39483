SELECT hour(invoice_ts)::INTEGER AS hour, sum(amount)::DOUBLE AS revenue, count(*)::BIGINT AS n_lines
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1 ORDER BY 1
