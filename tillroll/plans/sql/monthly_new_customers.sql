WITH firsts AS (
  SELECT customer_id, min(year_month) AS year_month FROM sales
  WHERE customer_id IS NOT NULL AND year_month IS NOT NULL GROUP BY customer_id
)
SELECT year_month, count(*)::BIGINT AS n_new_customers FROM firsts GROUP BY year_month ORDER BY year_month
