WITH tidied AS (
  SELECT stock_code, quantity, amount,
    nullif(upper(trim(regexp_replace(nfc_normalize(stock_code), '[ \t\r\n\x{A0}]+', ' ', 'g'))), '') AS product_code,
    nullif(upper(trim(regexp_replace(nfc_normalize(description), '[ \t\r\n\x{A0}]+', ' ', 'g'))), '') AS description
  FROM clean_lines
), counted AS (
  SELECT product_code, description, count(*) AS n FROM tidied WHERE description IS NOT NULL GROUP BY product_code, description
), names AS (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY n DESC, description) AS place FROM counted
)
SELECT t.product_code, any_value(n.description) AS description, count(DISTINCT t.stock_code) AS n_spellings,
  coalesce(sum(t.quantity) FILTER (WHERE t.quantity > 0), 0)::BIGINT AS units,
  coalesce(sum(t.amount) FILTER (WHERE t.quantity > 0), 0)::DOUBLE AS revenue
FROM tidied t LEFT JOIN names n ON n.product_code = t.product_code AND n.place = 1
WHERE t.product_code IS NOT NULL GROUP BY t.product_code
