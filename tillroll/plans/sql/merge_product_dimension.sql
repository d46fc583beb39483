SELECT stock_code, min(description) AS description FROM clean_lines GROUP BY stock_code
