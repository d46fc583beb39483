WITH agg AS (
  SELECT country,
    coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS sold_units,
    coalesce(-sum(quantity) FILTER (WHERE is_return), 0)::BIGINT AS returned_units
  FROM clean_lines WHERE quantity > 0 OR is_return GROUP BY country
)
SELECT country, sold_units, returned_units,
  CASE WHEN sold_units = 0 THEN NULL
       ELSE ((20000 * returned_units::HUGEINT + sold_units) // (2 * sold_units)) / 100.0 END::DOUBLE AS return_unit_pct
FROM agg
