SELECT stock_code, count(*)::BIGINT AS n_descriptions,
  string_agg(description, '|' ORDER BY description) AS descriptions
FROM (SELECT DISTINCT stock_code, description FROM clean_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL)
GROUP BY stock_code HAVING count(*) >= 2
