SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file,
  CASE WHEN UnitPrice IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM invoice_lines_raw WHERE (CASE WHEN regexp_full_match(UnitPrice, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL
