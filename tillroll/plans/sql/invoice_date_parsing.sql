WITH d AS (
  SELECT InvoiceDate, count(*)::BIGINT AS n_lines FROM invoice_lines_raw WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceDate
), p AS (
  SELECT InvoiceDate, n_lines, CASE WHEN regexp_full_match(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})')
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:00',
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3)::INT, regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1)::INT,
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2)::INT, regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4)::INT,
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5)::INT), '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS i FROM d
)
SELECT InvoiceDate, coalesce(s, i)::TIMESTAMP AS invoice_ts, strftime(coalesce(s, i), '%Y-%m') AS year_month,
  CASE WHEN s IS NOT NULL THEN 'M/d/yyyy H:mm' WHEN i IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' END AS pattern,
  n_lines
FROM p
