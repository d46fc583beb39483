WITH agg AS (
  SELECT country, sum(amount) AS rev FROM sales GROUP BY country
), t AS (SELECT sum(rev) AS total FROM agg)
SELECT country, rev::DOUBLE AS revenue,
  CASE WHEN total IS NULL OR total = 0 THEN NULL
       WHEN rev * total >= 0 THEN ((20000 * abs((rev * 100)::HUGEINT) + abs((total * 100)::HUGEINT)) // (2 * abs((total * 100)::HUGEINT))) / 100.0
       ELSE -((20000 * abs((rev * 100)::HUGEINT) + abs((total * 100)::HUGEINT)) // (2 * abs((total * 100)::HUGEINT))) / 100.0
  END::DOUBLE AS share_pct
FROM agg, t
