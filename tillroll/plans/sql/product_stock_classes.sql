WITH span AS (
  SELECT date_diff('month', min(invoice_ts), max(invoice_ts)) + 1 AS months FROM sales
), monthly AS (
  SELECT stock_code, year_month, sum(quantity) AS units FROM sales WHERE stock_code IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY ALL
), demand AS (
  SELECT stock_code, sqrt(greatest(sum(units * units) / any_value(months) - (sum(units) / any_value(months)) ** 2, 0))
    / (sum(units) / any_value(months)) AS variation
  FROM monthly, span GROUP BY stock_code
), revenue AS (
  SELECT stock_code, sum(amount) AS revenue, greatest(coalesce(sum(amount), 0), 0) AS positive FROM sales WHERE stock_code IS NOT NULL GROUP BY stock_code
), ranked AS (
  SELECT *, sum(positive) OVER (ORDER BY revenue DESC NULLS LAST, stock_code ROWS UNBOUNDED PRECEDING) - positive AS s, sum(positive) OVER () AS t FROM revenue
)
SELECT r.stock_code, r.revenue::DOUBLE AS revenue,
  CASE WHEN positive <= 0 THEN 'C' WHEN 100 * s < 80 * t THEN 'A' WHEN 100 * s < 95 * t THEN 'B' ELSE 'C' END AS value_class,
  variation, CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM ranked r LEFT JOIN demand d ON d.stock_code = r.stock_code
