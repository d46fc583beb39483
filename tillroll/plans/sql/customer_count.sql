SELECT count(DISTINCT customer_id)::BIGINT AS n_customers FROM clean_lines
