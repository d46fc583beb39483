WITH agg AS (
  SELECT country, customer_id, sum(amount)::DOUBLE AS revenue
  FROM sales WHERE customer_id IS NOT NULL GROUP BY country, customer_id
)
SELECT country, customer_id, revenue,
  row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, customer_id NULLS FIRST)::INTEGER AS rank
FROM agg
