SELECT year_month, sum(amount)::DOUBLE AS revenue
FROM sales GROUP BY year_month
ORDER BY revenue DESC NULLS LAST, year_month NULLS FIRST
LIMIT 1
