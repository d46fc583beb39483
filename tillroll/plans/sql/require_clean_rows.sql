SELECT count(*)::BIGINT AS n_clean_rows FROM clean_lines
