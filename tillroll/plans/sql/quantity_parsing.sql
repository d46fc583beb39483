WITH d AS (
  SELECT Quantity, count(*)::BIGINT AS n_lines FROM invoice_lines_raw WHERE Quantity IS NOT NULL GROUP BY Quantity
), p AS (SELECT Quantity, n_lines, CASE WHEN regexp_full_match(Quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q FROM d)
SELECT Quantity, CASE WHEN q > -2147483649.0 AND q < 2147483648.0 THEN trunc(q)::INTEGER END AS quantity_read, n_lines FROM p
