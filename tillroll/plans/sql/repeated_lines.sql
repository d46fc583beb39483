SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file, count(*)::BIGINT AS n_copies
FROM invoice_lines_raw GROUP BY ALL HAVING count(*) >= 2
