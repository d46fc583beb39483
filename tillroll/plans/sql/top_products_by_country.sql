WITH agg AS (
  SELECT country, stock_code, sum(amount)::DOUBLE AS revenue FROM sales GROUP BY country, stock_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, stock_code NULLS FIRST)::INTEGER AS rank FROM agg
)
SELECT country, stock_code, revenue, rank FROM ranked WHERE rank <= 3
