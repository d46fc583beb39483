SELECT 'InvoiceNo' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE InvoiceNo IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'StockCode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE StockCode IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'Description' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE Description IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'Quantity' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE Quantity IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'InvoiceDate' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE InvoiceDate IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'UnitPrice' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE UnitPrice IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'CustomerID' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE CustomerID IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'Country' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE Country IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
UNION ALL
SELECT 'source_file' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE source_file IS NULL)::BIGINT AS n_null FROM invoice_lines_raw
