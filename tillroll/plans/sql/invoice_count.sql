SELECT count(*)::BIGINT AS n_invoices FROM (SELECT DISTINCT invoice_no FROM clean_lines)
