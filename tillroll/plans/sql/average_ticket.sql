WITH totals AS (
  SELECT (sum(amount) * 100)::HUGEINT AS cents FROM sales GROUP BY invoice_no
), agg AS (SELECT sum(cents) AS s, count(cents) AS n FROM totals)
SELECT CASE WHEN n = 0 THEN NULL
            WHEN s >= 0 THEN ((2 * s + n) // (2 * n)) / 100.0
            ELSE -((2 * (-s) + n) // (2 * n)) / 100.0 END::DOUBLE AS avg_ticket
FROM agg
