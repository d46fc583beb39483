WITH ranked AS (
  SELECT file_name, row_number() OVER (
    PARTITION BY regexp_replace(file_name, '_resend\.csv$', '.csv')
    ORDER BY arrived_at NULLS LAST, file_name NULLS LAST) AS n
  FROM invoice_files
)
SELECT r.* FROM invoice_lines_raw r
WHERE r.source_file NOT IN (SELECT file_name FROM ranked WHERE n > 1)
