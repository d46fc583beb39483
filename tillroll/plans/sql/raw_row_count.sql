SELECT count(*)::BIGINT AS n_rows FROM invoice_lines_raw
