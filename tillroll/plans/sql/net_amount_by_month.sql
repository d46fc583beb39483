SELECT year_month,
  coalesce(sum(amount) FILTER (WHERE quantity > 0), 0)::DOUBLE AS gross,
  coalesce(sum(amount) FILTER (WHERE quantity < 0), 0)::DOUBLE AS returned,
  (coalesce(sum(amount) FILTER (WHERE quantity > 0), 0) + coalesce(sum(amount) FILTER (WHERE quantity < 0), 0))::DOUBLE AS net
FROM clean_lines GROUP BY year_month
