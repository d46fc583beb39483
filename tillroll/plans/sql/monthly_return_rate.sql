WITH per_invoice AS (
  SELECT year_month, bool_or(is_return) AS r FROM clean_lines GROUP BY year_month, invoice_no
), c AS (
  SELECT year_month, count(*) FILTER (WHERE r)::BIGINT AS n_return_invoices, count(*)::BIGINT AS n_invoices
  FROM per_invoice GROUP BY year_month
), q AS (
  SELECT *, (10000 * n_return_invoices::HUGEINT) // n_invoices AS fl,
            (10000 * n_return_invoices::HUGEINT) % n_invoices AS rem FROM c
)
SELECT year_month, n_return_invoices, n_invoices,
  (CASE WHEN 2 * rem > n_invoices THEN fl + 1
        WHEN 2 * rem = n_invoices THEN fl + fl % 2
        ELSE fl END / 100.0)::DOUBLE AS return_pct
FROM q
