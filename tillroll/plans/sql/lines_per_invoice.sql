WITH per_invoice AS (
  SELECT count(stock_code) AS n FROM clean_lines GROUP BY invoice_no
)
SELECT min(n)::BIGINT AS min_lines, max(n)::BIGINT AS max_lines,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE ((200 * sum(n)::HUGEINT + count(*)) // (2 * count(*))) / 100.0 END::DOUBLE AS avg_lines
FROM per_invoice
