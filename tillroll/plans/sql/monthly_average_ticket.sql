WITH totals AS (
  SELECT year_month, (sum(amount) * 100)::HUGEINT AS cents FROM sales GROUP BY year_month, invoice_no
), agg AS (SELECT year_month, sum(cents) AS s, count(cents) AS n, count(*) AS n_all FROM totals GROUP BY year_month)
SELECT year_month,
  CASE WHEN n = 0 THEN NULL
       WHEN s >= 0 THEN ((2 * s + n) // (2 * n)) / 100.0
       ELSE -((2 * (-s) + n) // (2 * n)) / 100.0 END::DOUBLE AS avg_ticket,
  n::BIGINT AS n_invoices
FROM agg
