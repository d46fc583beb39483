SELECT stock_code, description, sum(quantity)::BIGINT AS units
FROM sales GROUP BY stock_code, description
ORDER BY units DESC NULLS LAST, stock_code NULLS FIRST, description NULLS FIRST
