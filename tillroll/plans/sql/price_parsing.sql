WITH d AS (
  SELECT UnitPrice, count(*)::BIGINT AS n_lines FROM invoice_lines_raw WHERE UnitPrice IS NOT NULL GROUP BY UnitPrice
)
SELECT UnitPrice, CASE WHEN regexp_full_match(UnitPrice, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_price, n_lines FROM d
