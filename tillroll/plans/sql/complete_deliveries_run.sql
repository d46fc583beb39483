WITH files AS (
  SELECT file_name, regexp_replace(file_name, '_resend\.csv$', '.csv') AS delivery, arrived_at,
    coalesce((SELECT max(lines_sent) FROM file_controls c WHERE c.file_name = f.file_name)
      = (SELECT count(*) FROM invoice_lines_raw r WHERE r.source_file = f.file_name), true) AS whole
  FROM invoice_files f
), loaded AS (
  SELECT * FROM files WHERE whole
  QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY arrived_at NULLS LAST, file_name) = 1
)
SELECT d.delivery, d.n_files, l.file_name AS loaded_file,
  (SELECT count(*) FROM clean_lines c WHERE c.source_file = l.file_name) AS n_clean_rows,
  (SELECT sum(amount)::DOUBLE FROM sales s WHERE s.source_file = l.file_name) AS revenue
FROM (SELECT delivery, count(*) AS n_files FROM files GROUP BY delivery) d LEFT JOIN loaded l USING (delivery)
