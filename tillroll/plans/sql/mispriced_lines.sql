WITH priced AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY unit_price) AS place, count(*) OVER (PARTITION BY stock_code) AS n
  FROM clean_lines WHERE unit_price > 0 AND stock_code IS NOT NULL
), typical AS (
  SELECT stock_code, min(unit_price) AS typical_price FROM priced WHERE 2 * place >= n GROUP BY stock_code
)
SELECT p.invoice_no, p.stock_code, p.quantity, p.unit_price, p.amount, t.typical_price,
  TRY_CAST(round(TRY_CAST(TRY_CAST(p.quantity::DOUBLE * t.typical_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) AS typical_amount
FROM priced p JOIN typical t ON t.stock_code = p.stock_code
WHERE p.unit_price::DECIMAL(27,9) > 10 * t.typical_price::DECIMAL(27,9) OR 10 * p.unit_price::DECIMAL(27,9) < t.typical_price::DECIMAL(27,9)
