WITH rev AS (
  SELECT stock_code, sum(amount)::DOUBLE AS revenue FROM sales GROUP BY stock_code
), dim AS (
  SELECT stock_code, min(description) AS description FROM clean_lines GROUP BY stock_code
)
SELECT rev.stock_code, rev.revenue, dim.description
FROM rev LEFT JOIN dim ON rev.stock_code = dim.stock_code
ORDER BY rev.revenue DESC NULLS LAST, rev.stock_code NULLS FIRST
