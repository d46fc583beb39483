SELECT country, sum(amount)::DOUBLE AS revenue
FROM sales WHERE country IS NOT NULL AND country <> 'United Kingdom' GROUP BY country
ORDER BY revenue DESC NULLS LAST, country NULLS FIRST
LIMIT 5
