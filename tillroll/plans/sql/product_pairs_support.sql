WITH items AS (
  SELECT DISTINCT invoice_no, stock_code FROM sales WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), nb AS (SELECT count(DISTINCT invoice_no) AS n FROM items)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*)::BIGINT AS n_invoices,
  count(*) / (SELECT n FROM nb) AS support
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY 1, 2 HAVING count(*) * 1000 >= 5 * (SELECT n FROM nb)
