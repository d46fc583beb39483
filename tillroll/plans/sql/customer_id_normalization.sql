SELECT CustomerID,
  CASE WHEN suffix(CustomerID, '.0') THEN left(CustomerID, length(CustomerID) - 2) ELSE CustomerID END AS customer_id,
  count(*)::BIGINT AS n_lines
FROM invoice_lines_raw WHERE CustomerID IS NOT NULL GROUP BY CustomerID
