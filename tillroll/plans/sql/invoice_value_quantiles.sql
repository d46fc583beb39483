WITH totals AS (
  SELECT sum(amount) AS total FROM sales GROUP BY invoice_no HAVING sum(amount) IS NOT NULL
), ranked AS (
  SELECT total, row_number() OVER (ORDER BY total) AS rk, count(*) OVER () AS n FROM totals
), ps AS (SELECT unnest([0.5, 0.9, 0.99]) AS p)
SELECT ps.p::DOUBLE AS p, ranked.total::DOUBLE AS value
FROM ps JOIN ranked ON ranked.rk = ceil(ps.p::DECIMAL(10,4) * ranked.n)
