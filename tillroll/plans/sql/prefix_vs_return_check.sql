WITH per_invoice AS (
  SELECT invoice_no, bool_or(is_return) AS any_r, bool_and(is_return) AS all_r FROM clean_lines GROUP BY invoice_no
)
SELECT CASE WHEN invoice_no IS NULL THEN 'NULL'
            WHEN invoice_no LIKE 'C%' THEN 'C'
            WHEN invoice_no LIKE 'A%' THEN 'A'
            WHEN regexp_matches(invoice_no, '^[0-9]') THEN 'digit'
            ELSE 'other' END AS prefix_class,
  count(*)::BIGINT AS n_invoices,
  count(*) FILTER (WHERE any_r)::BIGINT AS n_with_return,
  count(*) FILTER (WHERE all_r)::BIGINT AS n_all_return
FROM per_invoice GROUP BY 1
