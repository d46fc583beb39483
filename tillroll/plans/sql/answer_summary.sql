WITH per_invoice AS (
  SELECT invoice_no, count(stock_code) AS n_lines, bool_or(is_return) AS has_return,
         bool_or(quantity > 0) AS has_sale,
         (sum(amount) FILTER (WHERE quantity > 0) * 100)::HUGEINT AS cents
  FROM clean_lines GROUP BY invoice_no
), inv AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE has_return) AS n_return,
         min(n_lines) AS min_lines, max(n_lines) AS max_lines, sum(n_lines)::HUGEINT AS sum_lines,
         sum(cents) FILTER (WHERE has_sale) AS sale_cents, count(cents) FILTER (WHERE has_sale) AS n_sale
  FROM per_invoice
), figures AS (
  SELECT n, n_return, min_lines, max_lines,
    CASE WHEN n_sale = 0 THEN NULL
         WHEN sale_cents >= 0 THEN ((2 * sale_cents + n_sale) // (2 * n_sale)) / 100.0
         ELSE -((2 * (-sale_cents) + n_sale) // (2 * n_sale)) / 100.0 END AS avg_ticket,
    CASE WHEN n = 0 THEN NULL ELSE ((200 * sum_lines + n) // (2 * n)) / 100.0 END AS avg_lines,
    CASE WHEN n = 0 THEN NULL
         WHEN 2 * ((10000 * n_return::HUGEINT) % n) > n THEN ((10000 * n_return::HUGEINT) // n + 1) / 100.0
         WHEN 2 * ((10000 * n_return::HUGEINT) % n) = n
           THEN ((10000 * n_return::HUGEINT) // n + ((10000 * n_return::HUGEINT) // n) % 2) / 100.0
         ELSE ((10000 * n_return::HUGEINT) // n) / 100.0 END AS pct
  FROM inv
), top_product AS (
  SELECT coalesce(description, 'NULL') || ' (' || units || ')' AS v FROM (
    SELECT stock_code, description, sum(quantity)::BIGINT AS units FROM sales GROUP BY ALL
    ORDER BY units DESC, stock_code NULLS FIRST, description NULLS FIRST LIMIT 1)
), top_customer AS (
  SELECT customer_id || ' (' || revenue::DECIMAL(38,2)::VARCHAR || ')' AS v FROM (
    SELECT customer_id, sum(amount) AS revenue FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 1)
), top_month AS (
  SELECT coalesce(year_month, 'NULL') || ' (' || revenue::DECIMAL(38,2)::VARCHAR || ')' AS v FROM (
    SELECT year_month, sum(amount) AS revenue FROM sales GROUP BY year_month
    ORDER BY revenue DESC NULLS LAST, year_month NULLS FIRST LIMIT 1)
), countries AS (
  SELECT string_agg(country, ', ' ORDER BY revenue DESC NULLS LAST, country) AS v FROM (
    SELECT country, sum(amount) AS revenue FROM sales WHERE country <> 'United Kingdom' GROUP BY country
    ORDER BY revenue DESC NULLS LAST, country LIMIT 5)
)
SELECT 1 AS question, 'Number of invoices' AS label, (SELECT n FROM figures)::VARCHAR AS value
UNION ALL SELECT 2, 'Number of known customers', (SELECT count(DISTINCT customer_id) FROM clean_lines)::VARCHAR
UNION ALL SELECT 3, 'Gross sales revenue', coalesce((SELECT sum(amount) FROM sales)::DECIMAL(38,2)::VARCHAR, 'NULL')
UNION ALL SELECT 4, 'Best-selling product by units', coalesce((SELECT v FROM top_product), 'NULL')
UNION ALL SELECT 5, 'Customer with the highest sales revenue', coalesce((SELECT v FROM top_customer), 'NULL')
UNION ALL SELECT 6, 'Top foreign countries by sales revenue', coalesce((SELECT v FROM countries), '')
UNION ALL SELECT 7, 'Mean sales value per invoice', coalesce((SELECT avg_ticket FROM figures)::DECIMAL(38,2)::VARCHAR, 'NULL')
UNION ALL SELECT 8, 'Product lines per invoice (min, max, mean)',
  (SELECT coalesce(min_lines::VARCHAR, 'NULL') || ', ' || coalesce(max_lines::VARCHAR, 'NULL') || ', '
          || coalesce(avg_lines::DECIMAL(38,2)::VARCHAR, 'NULL') FROM figures)
UNION ALL SELECT 9, 'Month with the highest sales revenue', coalesce((SELECT v FROM top_month), 'NULL')
UNION ALL SELECT 10, 'Share of invoices with a return',
  (SELECT coalesce(pct::DECIMAL(38,2)::VARCHAR, 'NULL') || '% (' || n_return || ' of ' || n || ')' FROM figures)
