WITH l AS (
  SELECT source_file, coalesce(CASE WHEN regexp_full_match(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})')
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:00',
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3)::INT, regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1)::INT,
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2)::INT, regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4)::INT,
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5)::INT), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END) AS ts FROM invoice_lines_raw
)
SELECT f.file_name,
  count(l.source_file)::BIGINT AS n_lines,
  count(l.ts)::BIGINT AS n_dated,
  count(*) FILTER (WHERE l.ts < f.period_start)::BIGINT AS n_before,
  count(*) FILTER (WHERE l.ts >= f.period_end)::BIGINT AS n_after
FROM invoice_files f LEFT JOIN l ON l.source_file = f.file_name
GROUP BY f.file_name
