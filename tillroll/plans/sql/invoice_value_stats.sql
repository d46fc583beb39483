WITH totals AS (
  SELECT sum(amount) AS total FROM sales GROUP BY invoice_no
), agg AS (
  SELECT min(total) AS mn, max(total) AS mx, sum((total * 100)::HUGEINT) AS s, count(total) AS n FROM totals
)
SELECT mn::DOUBLE AS min_total, mx::DOUBLE AS max_total,
  CASE WHEN n = 0 THEN NULL
       WHEN s >= 0 THEN ((2 * s + n) // (2 * n)) / 100.0
       ELSE -((2 * (-s) + n) // (2 * n)) / 100.0 END::DOUBLE AS avg_total
FROM agg
