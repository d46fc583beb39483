WITH moments AS (
  SELECT customer_id, invoice_ts, min(upper(trim(country, ' '))) AS country FROM clean_lines
  WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT * FROM moments QUALIFY lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_ts) IS DISTINCT FROM country
)
SELECT customer_id, country, invoice_ts AS valid_from,
  lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS valid_to
FROM starts
