SELECT customer_id, sum(amount)::DOUBLE AS revenue
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY revenue DESC NULLS LAST, customer_id NULLS FIRST
