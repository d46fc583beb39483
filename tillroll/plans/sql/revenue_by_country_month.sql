SELECT country, year_month, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM sales GROUP BY country, year_month
