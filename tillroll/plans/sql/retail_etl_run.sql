SELECT 'invoice_count' AS output, 1::BIGINT AS n_rows
UNION ALL SELECT 'customer_count', 1
UNION ALL SELECT 'total_revenue', 1
UNION ALL SELECT 'products_by_units', (SELECT count(*) FROM (SELECT DISTINCT stock_code, description FROM sales))
UNION ALL SELECT 'customers_by_spend', (SELECT count(DISTINCT customer_id) FROM sales)
UNION ALL SELECT 'top_foreign_countries', (SELECT least(5, count(DISTINCT country)) FROM sales WHERE country <> 'United Kingdom')
UNION ALL SELECT 'average_ticket', 1
UNION ALL SELECT 'lines_per_invoice', 1
UNION ALL SELECT 'months_by_revenue', (SELECT count(*) FROM (SELECT DISTINCT year_month FROM sales))
UNION ALL SELECT 'return_rate', 1
UNION ALL SELECT 'top_customers_by_country', (
  SELECT sum(least(3, n)) FROM (SELECT count(DISTINCT customer_id) AS n FROM sales WHERE customer_id IS NOT NULL GROUP BY country))
UNION ALL SELECT 'products_by_revenue', (SELECT count(*) FROM (SELECT DISTINCT stock_code FROM sales))
UNION ALL SELECT 'summary', 10
