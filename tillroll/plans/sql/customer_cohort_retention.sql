WITH activity AS (
  SELECT DISTINCT customer_id, year_month FROM sales WHERE customer_id IS NOT NULL AND year_month IS NOT NULL
), firsts AS (
  SELECT customer_id, min(year_month) AS cohort FROM activity GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
), counts AS (
  SELECT f.cohort,
    (left(a.year_month, 4)::INT * 12 + right(a.year_month, 2)::INT) - (left(f.cohort, 4)::INT * 12 + right(f.cohort, 2)::INT) AS months_since,
    count(*) AS n
  FROM activity a JOIN firsts f ON a.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT c.cohort, c.months_since::INTEGER AS months_since, c.n::BIGINT AS n_customers,
  ((20000 * c.n::HUGEINT + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS retention_pct
FROM counts c JOIN sizes s ON c.cohort = s.cohort
