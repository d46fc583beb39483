WITH per_invoice AS (
  SELECT bool_or(is_return) AS r FROM clean_lines GROUP BY invoice_no
), c AS (
  SELECT count(*) FILTER (WHERE r)::BIGINT AS n_return_invoices, count(*)::BIGINT AS n_invoices FROM per_invoice
), q AS (
  SELECT *, (10000 * n_return_invoices::HUGEINT) // nullif(n_invoices, 0) AS fl,
            (10000 * n_return_invoices::HUGEINT) % nullif(n_invoices, 0) AS rem FROM c
)
SELECT n_return_invoices, n_invoices,
  (CASE WHEN 2 * rem > n_invoices THEN fl + 1
        WHEN 2 * rem = n_invoices THEN fl + fl % 2
        ELSE fl END / 100.0)::DOUBLE AS return_pct
FROM q
