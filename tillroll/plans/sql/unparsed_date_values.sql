SELECT InvoiceDate, count(*)::BIGINT AS n_lines
FROM invoice_lines_raw
WHERE InvoiceDate IS NOT NULL AND (CASE WHEN regexp_full_match(UnitPrice, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})')
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:00',
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3)::INT, regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1)::INT,
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2)::INT, regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4)::INT,
      regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5)::INT), '%Y-%m-%d %H:%M:%S') END) IS NULL AND (CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END) IS NULL
GROUP BY InvoiceDate
