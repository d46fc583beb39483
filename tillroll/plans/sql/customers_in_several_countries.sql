SELECT customer_id, count(*)::BIGINT AS n_countries,
  string_agg(country, '|' ORDER BY country) AS countries
FROM (SELECT DISTINCT customer_id, country FROM clean_lines WHERE customer_id IS NOT NULL AND country IS NOT NULL)
GROUP BY customer_id HAVING count(*) >= 2
