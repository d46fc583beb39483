SELECT year_month, count(DISTINCT customer_id)::BIGINT AS n_customers
FROM sales GROUP BY year_month
