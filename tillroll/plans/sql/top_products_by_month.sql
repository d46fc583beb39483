WITH agg AS (
  SELECT year_month, stock_code, sum(quantity)::BIGINT AS units FROM sales GROUP BY year_month, stock_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY units DESC NULLS LAST, stock_code NULLS FIRST)::INTEGER AS rank FROM agg
)
SELECT year_month, stock_code, units, rank FROM ranked WHERE rank <= 3
